"""Global order without a single sorting task: neighbours and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.session import materialize


def in_blocks(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with a ``block`` number: every row of a block sorts before
    all rows of the next one. The result is checkpointed, because the
    borders come from sampling and must not move when a task is repeated."""
    return materialize(rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id()))


def with_following(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` from the row with the next larger ``key``; the
    last row is followed by the first. ``key`` must be unique and not null.

    Rows are compared inside blocks of neighbouring keys; only the first row
    of every block (one per partition) is ordered globally."""
    blocks = in_blocks(rows.select(key, *[c for c in columns if c != key]), [key])
    here = F.struct(*columns)
    firsts = blocks.groupBy("block").agg(F.min_by(here, key).alias("first"))
    along = Window.orderBy("block")
    everything = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("block", F.coalesce(F.lead("first").over(along), F.first("first").over(everything)).alias("after"))
    inside = F.lead(here).over(Window.partitionBy("block").orderBy(key))
    out = blocks.withColumn("inside", inside).join(firsts, "block")
    follower = F.coalesce("inside", "after")
    return out.select(key, *[c for c in columns if c != key], *[follower[c].alias(f"next_{c}") for c in columns])


def with_rank(rows: DataFrame, group: str, order: list) -> DataFrame:
    """Adds ``rank``, the 1-based position of a row in its ``group`` by
    ``order`` (which must leave no ties). ``group`` must not be null.

    A group that holds most rows is spread over many blocks; each block
    numbers its own rows and adds the count of the blocks before it."""
    blocks = in_blocks(rows, [group, *order])
    counts = blocks.groupBy(group, "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("block", group).orderBy(*order))
    return (
        blocks.withColumn("here", here).join(counts, ["block", group])
        .withColumn("rank", F.col("before") + F.col("here")).drop("before", "here", "block")
    )
