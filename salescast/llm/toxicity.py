"""Toxicity: averaged subword embeddings under a linear softmax.

A misspelt insult shares most of its character n-grams with the right one, so
it scores high without ever having been seen."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from salescast.llm.subwords import BUCKET_BITS, SubwordScorer, fit_embeddings, score_documents

#: Documents of either label that the model is fitted on, at most.
SAMPLE_DOCUMENTS = 1500
#: Of these, whole texts that the first round fits on, which only has to point at passages.
FIRST_DOCUMENTS = 250
#: Words of a passage, and the rounds in which the passages to learn from are chosen anew.
PASSAGE_WORDS, ROUNDS, DIMENSIONS = 3, 3, 4


def _passages(text: str) -> list[str]:
    words = text.split()
    return [" ".join(words[i : i + PASSAGE_WORDS]) for i in range(0, len(words), PASSAGE_WORDS)] or [""]


def fit(clean: list[str], toxic: list[str], share: float) -> SubwordScorer:
    """Fits on texts of both kinds; ``share`` is how common toxic ones are
    where the model will be used. Without examples of both, every text scores
    its share.

    A long text is toxic for a few words, which an average over all of it
    would hide, so the model judges passages and a text counts as its worst
    one. Only whole texts have labels: each round fits on the passages that the
    round before found worst, in toxic texts and in clean ones alike."""
    prior = float(np.log(max(share, 1e-3) / max(1 - share, 1e-3)))
    if not clean or not toxic:
        return SubwordScorer(np.zeros(1 << BUCKET_BITS), prior)
    texts, labels = [*clean, *toxic], np.repeat([0.0, 1.0], [len(clean), len(toxic)])
    few = np.concatenate((np.arange(len(clean))[:FIRST_DOCUMENTS], len(clean) + np.arange(len(toxic))[:FIRST_DOCUMENTS]))
    model = fit_embeddings([texts[i] for i in few], labels[few], DIMENSIONS)
    cut = [_passages(t) for t in texts]
    random = np.random.default_rng(1)
    for _ in range(ROUNDS):
        learn, marks = [], []
        for parts, label in zip(cut, labels, strict=True):
            odds = model.log_odds(parts)
            worst = np.argsort(-odds)[: 1 if label else 3]
            chosen = worst if label else np.union1d(worst, random.integers(0, len(parts), 3))
            learn += [parts[i] for i in chosen]
            marks += [label] * len(chosen)
        model = fit_embeddings(learn, np.array(marks), DIMENSIONS)
    model.passage = PASSAGE_WORDS
    odds = np.concatenate([model.log_odds(texts[i : i + 50]) for i in range(0, len(texts), 50)])
    # scores are probabilities: a logistic curve through the worst passages' log-odds
    scale, shift = 1.0, 0.0
    center, width = odds.mean(), odds.std() + 1e-9
    x, weight = (odds - center) / width, np.where(labels == 1, share / len(toxic), (1 - share) / len(clean))
    for _ in range(200):
        error = weight * (1 / (1 + np.exp(-np.clip(scale * x + shift, -30, 30))) - labels)
        scale, shift = scale - 5 * (error @ x + 1e-3 * scale), shift - 5 * error.sum()
    model.scale, model.shift = scale / width, shift - scale * center / width
    return model


def score(docs: DataFrame, model: SubwordScorer) -> DataFrame:
    """Rows (doc_id, score): how likely each whole text is toxic, 0 to 1."""
    return score_documents(docs, model)
