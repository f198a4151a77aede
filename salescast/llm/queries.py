"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm import fingerprints, language, merges, mixture, passages, quality, resampling, segmentation, simhash, toxicity, weak_labels
from salescast.llm.samples import sample_texts
from salescast.session import materialize


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality counts and whether it is kept."""
    measured = materialize(quality.measure(documents(spark, sf_dir).select("doc_id", "text", "lang")).withColumn("row", F.struct("row.doc_id")))
    judged = quality.judge(measured, quality.language_references(measured))
    return judged.select("row.doc_id", *[c for c in judged.columns if c not in ("row", "lang", "classes", "common")])


def text_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited text."""
    return fingerprints.edited_fingerprints(documents(spark, sf_dir))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    mixed = mixture.mix(documents(spark, sf_dir), mixture.word_count("text"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(documents(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words outside passages that repeat in the corpus."""
    cut = passages.without_repeats(documents(spark, sf_dir).select("doc_id", "text"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def fold(parts: int) -> Column:
    """The part of the documents that a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, by models that never saw a third of them."""
    docs = documents(spark, sf_dir).select("doc_id", "text", "lang")
    labels = docs.filter((fold(3) != 1) & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("label"))
    texts = sample_texts(labels, docs, language.SAMPLE_DOCUMENTS)
    model = language.fit({lang: list(found.values()) for lang, found in texts.items() if found})
    found = language.identify(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw a fifth of the labels."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter((fold(5) != 0) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    texts = sample_texts(labels, docs, toxicity.SAMPLE_DOCUMENTS)
    share = labels.agg(F.avg("label")).first()[0] or 0.0
    model = toxicity.fit(list(texts.get(0, {}).values()), list(texts.get(1, {}).values()), share)
    found = toxicity.score(docs, model)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, by a model learnt from rough rules' votes."""
    return weak_labels.classify(documents(spark, sf_dir))


def text_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, and a digest of the text
    that their pieces decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = segmentation.sample_segmentations(documents(spark, sf_dir), model, decoded=True)
    return found.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def target_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the quarter drawn by it."""
    drawn = resampling.resample(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def text_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    found = merges.encode_texts(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
