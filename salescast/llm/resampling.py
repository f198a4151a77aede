"""Drawing documents that resemble a target corpus.

A text's features are its words and runs of words, hashed into buckets. How
much more often a bucket occurs in the target than in the corpus weighs the
documents that hold it, and the highest sums of weight and seeded noise are
drawn, which samples without replacement in proportion to the weights.

Words are runs of letters a to z (upper case counts as lower), digits and
characters beyond ASCII.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.ordering import with_rank
from salescast.session import materialize, ship_package

#: Features are counted in so many buckets.
BUCKETS = 10_000
#: Words in the longest feature.
LONGEST = 2
#: Shorter documents are never drawn.
LEAST_WORDS = 20
#: For each byte what stands in its place: its lower case, or a blank for what separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def word_buckets(text: bytes | None, longest: int = LONGEST) -> tuple[int, np.ndarray]:
    """How many words a UTF-8 text has, and the bucket of each of its features.
    A longer run's checksum goes on from that of the run without its last word."""
    words = (text or b"").translate(_LETTERS).split()
    hashes = list(map(crc32, words))
    found, following = hashes.copy(), [b" " + w for w in words]
    for n in range(1, longest):
        hashes = list(map(crc32, following[n:], hashes))
        found += hashes
    return len(words), np.array(found, np.uint32) % BUCKETS


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = LONGEST) -> dict[int, int]:
    """How many features of all texts fall into each bucket. Tasks count their
    own texts first, so at most a row for each task and bucket is shuffled."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(word_buckets(text.as_py(), longest)[1].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())], ["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket int, n long")
    return {r["bucket"]: r["n"] for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(corpus: dict[int, int], target: dict[int, int]) -> np.ndarray:
    """For each bucket a thousand times the logarithm of its share of the
    target's features over its share of the corpus's, each count raised by one."""
    every, wanted = float(sum(corpus.values()) + BUCKETS), float(sum(target.values()) + BUCKETS)
    return np.array([math.floor(1000 * math.log((target.get(b, 0) + 1) * every / ((corpus.get(b, 0) + 1) * wanted))) for b in range(BUCKETS)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = LONGEST) -> DataFrame:
    """Rows (id, n_words, n_features, weight); the weight is the mean gain of a
    document's features, rounded down, and 0 without any."""
    session = docs.sparkSession
    ship_package(session)
    shared = session.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n_words, buckets = word_buckets(text.as_py(), longest)
                rows.append((n_words, len(buckets), int(shared.value[buckets].sum()) // max(len(buckets), 1)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's n_words, n_features, weight, score and rank among those
    drawn: ``percent`` of the documents with ``LEAST_WORDS`` words or more.

    The score adds Gumbel noise, which depends on seed and id alone, to the
    weight. Equal scores are ranked by id. Documents that aren't drawn have no
    rank. Null texts have no words. Rows with equal id are documents of their
    own that share their noise; a null id is one such id and comes first in
    ties. Both tables' other columns are ignored."""
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    rows = weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    rows = materialize(rows.withColumn("short", (F.col("n_words") < LEAST_WORDS).cast("int")))
    drawn = percent * rows.filter("short = 0").count() // 100
    ranked = with_rank(rows, "short", [F.desc("score"), id_col, "n_features", "weight"])
    rank = F.when((F.col("short") == 0) & (F.col("rank") <= drawn), F.col("rank")).cast("long")
    return ranked.select(id_col, "n_words", "n_features", "weight", "score", rank.alias("rank"))
