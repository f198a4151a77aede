"""Bounded samples of labelled texts to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(labels: DataFrame, docs: DataFrame, most: int) -> dict[object, dict[int, str]]:
    """For each label, up to ``most`` whole texts by document id.

    ``labels`` has doc_id and a non-null label, of which there must be few
    kinds; ``docs`` has doc_id and text. Documents are chosen by a hash of their
    ids, so reruns agree; null and empty texts are left out."""
    rows = labels.select("label", F.struct(F.xxhash64("doc_id").alias("hash"), "doc_id").alias("key"))
    sizes = [x for r in rows.groupBy("label").count().collect() for x in (F.lit(r["label"]), F.lit(r["count"]))]
    if not sizes:
        return {}
    # enough small hashes of every label, before any are put in order
    share = F.pmod("key.hash", F.lit(1 << 40)) / float(1 << 40)
    rows = rows.filter(share * F.element_at(F.create_map(*sizes), F.col("label")) <= 2 * most + 20)
    chosen = rows.groupBy("label").agg(F.slice(F.transform(F.sort_array(F.collect_set("key")), lambda k: k["doc_id"]), 1, most).alias("ids"))
    label = {i: r["label"] for r in chosen.collect() for i in r["ids"]}
    out: dict[object, dict[int, str]] = {x: {} for x in set(label.values())}
    for r in docs.filter(F.col("doc_id").isin(list(label))).select("doc_id", "text").orderBy("doc_id").collect():
        if r["text"]:
            out[label[r["doc_id"]]][r["doc_id"]] = r["text"]
    return out
