"""Language identification by character models with Kneser-Ney smoothing.

One interpolated model per language predicts each letter from those before
it. A text gets the language whose model needs the fewest bits per letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.letters import letters, ngram_hashes, portions
from salescast.session import ship_package

#: Documents of each language that its model is fitted on, at most, and the letters in an n-gram.
SAMPLE_DOCUMENTS, ORDER = 250, 4
UNKNOWN = "und"
_DISCOUNT = 0.75


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Sorted hash arrays of n-grams and of contexts, for each length."""

    def __init__(self, texts: list[str], order: int):
        codes, starts = letters(texts)
        hashes = ngram_hashes(codes, order)
        inside = np.arange(len(codes)) - starts[np.searchsorted(starts, np.arange(len(codes)), side="right") - 1]
        self.order, self.grams, self.contexts = order, [None] * (order + 1), [None] * (order + 1)
        places = np.flatnonzero(inside >= order)  # n-grams that lie within a text
        seen, first, counts = np.unique(hashes[order][places], return_index=True, return_counts=True)
        levels = []
        for n in range(order, 0, -1):
            at = places[first] if n == order else at[first]
            levels.append((n, seen, at, counts))
            if n > 1:  # a shorter n-gram counts once for every letter seen before it
                seen, first, counts = np.unique(hashes[n - 1][at], return_index=True, return_counts=True)
        self.floor = 1.0 / (len(seen) + 1)
        for n, seen, at, counts in reversed(levels):
            context = hashes[n - 1][at - 1] if n > 1 else np.zeros(len(at), np.uint64)
            keys, which = np.unique(context, return_inverse=True)
            total = np.bincount(which, counts)
            left = _DISCOUNT * np.bincount(which) / total
            lower = np.exp(self.log_probability(hashes, at, n - 1)) if n > 1 else self.floor
            self.contexts[n] = keys, np.log(left)
            self.grams[n] = seen, np.log((counts - _DISCOUNT) / total[which] + left[which] * lower)

    def log_probability(self, hashes: list[np.ndarray], at: np.ndarray, order: int | None = None) -> np.ndarray:
        """Natural logarithm of each letter's probability after those before it."""
        out, weight, open_ = np.zeros(len(at)), np.zeros(len(at)), np.arange(len(at))
        for n in range(order or self.order, 0, -1):
            keys, values = self.grams[n]
            place, found = _find(keys, hashes[n][at[open_]])
            out[open_[found]] = weight[open_[found]] + values[place[found]]
            open_ = open_[~found]
            context = hashes[n - 1][at[open_] - 1] if n > 1 else np.zeros(len(open_), np.uint64)
            keys, values = self.contexts[n]
            place, found = _find(keys, context)
            weight[open_[found]] += values[place[found]]
        out[open_] = weight[open_] + np.log(self.floor)
        return out


@dataclass
class LanguageModel:
    """The languages' models, and a table of the longest n-grams that any of
    them has seen with every model's value, which most letters are found in."""

    languages: list[str]
    models: list[KneserNey]
    keys: np.ndarray
    values: np.ndarray
    sharpness: float
    limits: np.ndarray

    def cross_entropy(self, texts: list[str]) -> np.ndarray:
        """Nats per letter under every language; NaN for texts without letters."""
        codes, starts = letters(texts)
        hashes = ngram_hashes(codes, ORDER)
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        at = np.flatnonzero((np.arange(len(codes)) - starts[owner] >= 1) & (codes != 32)) if len(codes) else np.empty(0, np.int64)
        place, found = _find(self.keys, hashes[ORDER][at])
        letters_of = np.bincount(owner[at], minlength=len(texts)).astype(float)
        letters_of[letters_of == 0] = np.nan
        rest, out = at[~found], []
        for k, model in enumerate(self.models):
            value = np.empty(len(at))
            value[found] = self.values[place[found], k]
            value[~found] = model.log_probability(hashes, rest)
            out.append(-np.bincount(owner[at], value, len(texts)) / letters_of)
        return np.stack(out, axis=1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (0 to 1) and acceptance of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        cost = self.cross_entropy([t or "" for t in texts])
        blank = np.isnan(cost[:, 0])
        best = np.argmin(np.where(np.isnan(cost), 0, cost), axis=1)
        lowest = cost[np.arange(len(texts)), best]
        score = 1 / np.exp((lowest[:, None] - cost) * self.sharpness).sum(axis=1)
        names = [UNKNOWN if b else self.languages[k] for k, b in zip(best, blank, strict=True)]
        return names, np.where(blank, 0.0, score), ~blank & (lowest <= self.limits[best])


def fit(texts: dict[str, list[str]]) -> LanguageModel:
    """Fits a model per language. A third of the texts, which the models don't
    learn from at first, calibrate the scores and the limits beyond which a
    text is rejected as being in none of the languages. Without any language,
    the model knows none, and every text is ``und``."""
    languages = sorted(texts)
    if not languages:
        return LanguageModel([], [], np.empty(0, np.uint64), np.empty((0, 0)), 1.0, np.empty(0))
    model = _fit(languages, [[t for i, t in enumerate(texts[x]) if i % 3] or texts[x] for x in languages])
    held = [(t, k) for k, x in enumerate(languages) for i, t in enumerate(texts[x]) if i % 3 == 0]
    cost = np.concatenate([model.cross_entropy([t for t, _ in held[i : i + 50]]) for i in range(0, len(held), 50)])
    label = np.array([k for _, k in held])
    label, cost = label[~np.isnan(cost[:, 0])], cost[~np.isnan(cost[:, 0])]
    own = cost[np.arange(len(label)), label]
    limits = np.array([own[label == k].mean() + 5 * own[label == k].std() + 0.1 if (label == k).any() else np.inf for k in range(len(languages))])
    loss = lambda s: np.log(np.exp((own[:, None] - cost) * s).sum(axis=1)).mean() if len(own) else 0
    sharpness = min((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=loss)
    model = _fit(languages, [texts[x] for x in languages])
    model.sharpness, model.limits = sharpness, limits
    return model


def _fit(languages: list[str], texts: list[list[str]]) -> LanguageModel:
    models = [KneserNey(x, ORDER) for x in texts]
    codes, starts = letters([t for x in texts for t in x])
    hashes = ngram_hashes(codes, ORDER)
    at = np.arange(ORDER, len(codes))
    keys, first = np.unique(hashes[ORDER][at], return_index=True)
    values = np.stack([m.log_probability(hashes, at[first]) for m in models], axis=1)
    return LanguageModel(languages, models, keys, values, 8.0, np.full(len(languages), np.inf))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows (doc_id, lang_pred, score, accepted) for every document. Null texts
    and texts without letters are ``und`` with score 0; texts that fit none of
    the languages keep their best guess, with ``accepted`` false."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in portions(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, shared.value.predict(texts))], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")
