"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b): the smallest
    node that it is connected with. Links may repeat, run either way and join
    a node to itself; null ends are dropped.

    Each round ties every node's larger neighbours to its smallest one, then
    its smaller neighbours; links that form long chains become stars in a
    number of rounds that grows with the logarithm of their length. The
    smallest neighbours are checkpointed before they are joined back, so that
    a node with very many links is split over tasks like any skewed join."""
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    ordered = materialize(ordered)
    state = None
    while True:
        both = ordered.union(ordered.select("v", "u"))
        least = materialize(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = materialize(large)
        least = materialize(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ordered = materialize(small.union(least.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, ordered.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            break
    found = ordered.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.union(ordered.select("v", "v").distinct())
