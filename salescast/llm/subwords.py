"""Bags of hashed character n-grams, and linear models on their averages.

Words are taken with a blank on either side, so that an n-gram can mark a
word's beginning or end, and no n-gram reaches over a blank into the next word.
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

SHORTEST, LONGEST, BUCKET_BITS = 3, 5, 18


#: A number of words that no text has: the whole text is one passage.
WHOLE = 1 << 30


def subwords(texts: list[str | None], passage: int = WHOLE) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Cuts texts to passages of so many words. Returns each text's first
    passage and, for each length of n-grams, their passages and buckets."""
    codes, starts = letters([f"{t or ''} " for t in texts], digits=True)
    blank = np.cumsum(codes == 32, dtype=np.int32)
    word = blank - np.repeat(blank[starts[:-1]], np.diff(starts))
    number = word[starts[1:] - 1] // passage + 1
    first = np.concatenate(([0], np.cumsum(number)))
    owner = np.repeat(first[:-1], np.diff(starts)) + word // passage
    hashes = ngram_hashes(codes, LONGEST)

    def grams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for n in range(SHORTEST, LONGEST + 1):
            size = len(codes) - n + 1
            inside = blank[n - 2 : n - 2 + size] == blank[:size]  # only the first and the last letter may be blanks
            hashed = hashes[n][n - 1 :][inside] * np.uint64(0x9E3779B97F4A7C15)
            yield owner[1 : size + 1][inside], (hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)

    return first, grams()


@dataclass
class SubwordScorer:
    """The mean of ``weights`` over a passage's subwords, as a log-odds; a text
    has that of its highest passage, scaled."""

    weights: np.ndarray
    bias: float
    passage: int = WHOLE
    scale: float = 1.0
    shift: float = 0.0

    def passages(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's first passage, and every passage's log-odds."""
        first, grams = subwords(texts, self.passage)
        total, number = np.zeros(first[-1]), np.zeros(first[-1])
        for owner, bucket in grams:
            total += np.bincount(owner, self.weights[bucket], first[-1])
            number += np.bincount(owner, minlength=first[-1])
        return first[:-1], self.bias + total / np.maximum(number, 1)

    def log_odds(self, texts: list[str | None]) -> np.ndarray:
        first, value = self.passages(texts)
        return np.maximum.reduceat(value, first) * self.scale + self.shift if len(first) else np.empty(0)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(texts), -30, 30)))


def fit_embeddings(texts: list[str], labels: np.ndarray, dimensions: int, epochs: int = 12, rate: float = 0.3, seed: int = 0) -> SubwordScorer:
    """Learns vectors of subwords and a softmax over two classes on their
    average, jointly. ``labels`` may be probabilities. As the softmax is linear
    in the average, each subword's part in it folds into a single weight."""
    parts = []
    for start in range(0, len(texts), 40):
        owner, bucket = (np.concatenate(x) for x in zip(*subwords(texts[start : start + 40])[1], strict=True))
        pair, count = np.unique(owner.astype(np.int64) << BUCKET_BITS | bucket, return_counts=True)
        own = pair >> BUCKET_BITS
        parts.append((own + start, (pair & ((1 << BUCKET_BITS) - 1)).astype(np.int32), (count / np.bincount(own, count)[own]).astype(np.float32)))
    owner, bucket, share = (np.concatenate(x) for x in zip(*parts, strict=True))
    common = np.bincount(bucket, minlength=1 << BUCKET_BITS) >= min(3, len(texts) // 10 + 1)  # rarer ones say nothing of other texts
    keep = common[bucket]
    owner, share = owner[keep], share[keep]
    known = np.flatnonzero(common)
    place = (np.cumsum(common) - 1)[bucket[keep]]

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (dimensions, len(known))).astype(np.float32)
    softmax, bias = random.normal(0, 1, (dimensions, 2)).astype(np.float32), np.zeros(2, np.float32)
    state = [np.full_like(x, 1e-10) for x in (vectors, softmax, bias)]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    target = np.stack([1 - labels, labels], axis=1)
    order = random.permutation(len(texts))
    for _ in range(epochs):
        for start in range(0, len(order), 64):
            batch = order[start : start + 64]
            size = first[batch + 1] - first[batch]
            rows = np.repeat(first[batch] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            text, at, part = np.repeat(np.arange(len(batch)), size), place[rows], share[rows]
            mean = np.stack([np.bincount(text, part * v[at], len(batch)) for v in vectors], axis=1)
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - target[batch]) / len(batch)
            back = error @ softmax.T
            moves = [np.stack([np.bincount(at, part * b[text], len(known)) for b in back.T]), mean.T @ error, error.sum(axis=0)]
            for value, move, seen in zip((vectors, softmax, bias), moves, state, strict=True):
                seen += move**2
                value -= rate * move / np.sqrt(seen)
    weights = np.zeros(1 << BUCKET_BITS)
    weights[known] = (softmax[:, 1] - softmax[:, 0]) @ vectors
    return SubwordScorer(weights, float(bias[1] - bias[0]))


def score_documents(docs: DataFrame, model: SubwordScorer) -> DataFrame:
    """Rows (doc_id, score) for every document; null texts count as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in portions(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(shared.value.scores(texts))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
