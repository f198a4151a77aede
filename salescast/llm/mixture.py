"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm import text
from salescast.llm.ordering import with_rank

#: A source may be repeated this often at most.
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Shares the total of ``source_size`` among the sources by ``weight``.

    No target exceeds ``max_repeats`` times its source's size; what a capped
    source leaves goes to the others by weight until none is above. The level
    at which that ends follows from one pass over the sources in the order in
    which they reach their cap. The table has a row for each source."""
    cap = F.col("source_size") * max_repeats
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    earlier, later = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    rows = sizes.withColumn("cap", cap.cast("double")).withColumn("level", left / F.sum("weight").over(later))
    # the first source that stays under its cap sets the level for all after it
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "source_key", "level"))).over(every)["level"]
    return rows.withColumn("target", F.coalesce(F.least("cap", level * F.col("weight")), "cap")).drop("cap", "level")


def mix(docs: DataFrame, size: Column, weights: DataFrame | None = None, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    ``size`` is an expression on ``docs``, such as its number of words. Each
    document of a source is expected target / size times; the running sum of
    these, in order of size, starts at one random offset per source, and a
    document is taken once for each whole number that the sum passes. Sources
    so come within about one document of their target.

    ``weights`` (source, weight) defaults to 1, 2, 3 and so on in turn over
    the sources by code point, null last. A null source is a source of its own.
    Null sizes count as 0, and documents of size 0 are never taken. Rows with
    equal id are separate documents that share a result when their sizes and
    sources agree. Returns id, source, size, source_size, target, copies."""
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), key.alias("source_key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    ranked = with_rank(rows, "source_key", ["size", F.xxhash64("id", F.lit(seed)), "id"])
    sizes = ranked.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.first("source").alias("source"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sizes = sizes.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))
    else:
        given = weights.select(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"), F.col("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, "source_key")
    targets = source_targets(sizes).drop("source")
    out = ranked.join(targets, "source_key")
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(each * F.col("rank") + offset) - F.floor(each * (F.col("rank") - 1) + offset)
    return out.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", F.when(F.col("size") > 0, copies).otherwise(0).cast("long").alias("copies"))


def word_count(column: str = "text") -> Column:
    """Words of a text: runs of anything but ASCII white space; null has none."""
    return F.size(text.words(F.col(column)))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every row repeated as often as ``mixed`` takes it; rows
    with equal id are all repeated as often as the one taken most."""
    taken = mixed.filter("copies > 0").groupBy(F.col(id_col).alias("__id")).agg(F.max("copies").alias("__copies"))
    rows = docs.select(F.struct("*").alias("__row"), F.col(id_col).alias("__own"))
    rows = rows.join(taken, F.col("__own").eqNullSafe(F.col("__id")))
    return rows.select("__row", F.explode(F.sequence(F.lit(1), "__copies"))).select("__row.*")
