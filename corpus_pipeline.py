"""Documents to training data, stage by stage.

Each stage is a function of (spark, docs, sf_dir) that returns what it leaves
of ``docs``; ``run`` writes its result below the shared folder, and the next
stage reads it from there. All but the last return the columns they were given.
Rows with null or empty texts go at the first stage, which they can't pass; null
and repeated ids are kept like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm import mixture, passages, quality, segmentation, simhash
from salescast.session import run_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    measured = quality.measure(docs)
    return quality.judge(measured, quality.language_references(measured)).filter("kept").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates. Rows are told apart
    by a hash of id and text, so null and repeated ids lose nothing."""
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"), F.col("text").alias("text"))
    groups = simhash.near_duplicates(keyed, id_col="key")
    first = groups.filter("component_id = key").select("key").distinct()
    place = F.row_number().over(Window.partitionBy("key", "row.doc_id").orderBy("text"))
    return keyed.join(first, "key").withColumn("place", place).filter("place = 1").select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that repeat across the corpus out of the texts. Texts of
    which nothing is left go; texts without such passages stay as they are."""
    cut = passages.without_repeats(docs).filter("n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their targets."""
    return mixture.repeat_documents(docs, mixture.mix(docs, mixture.word_count("text")))


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every text, as piece ids. Copies of a
    document get segmentations of their own."""
    return segmentation.sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_quality),
    ("SimHash near-dedup", one_of_each),
    ("substring dedup", without_repeated_passages),
    ("mixing sources to target weights", mixed_sources),
    ("SentencePiece encoding and decoding", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
