"""Encoding, correlation pruning and scaling of the modelling rows.

The fitted state is a table: one row per feature with its level, whether the
pruning keeps it, its mean and its deviation. It can be written, reloaded and
applied to new rows. An indicator's mean, deviation and correlations follow from
how often its level occurs, alone and together with others, so the state comes
from ordinary grouped counts, whatever the number of levels.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.operators.history import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from salescast.session import materialize

LABEL_COLUMNS = ["brand", "segment", "category", "channel", "region", "pack_type"]


def _long_levels(rows: DataFrame, columns: list[str]) -> DataFrame:
    return (rows.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("col_idx"), F.lit(c).alias("source_col"), F.col(c).cast("string").alias("level"))
        for i, c in enumerate(columns)])).alias("v"))
        .select("v.*").where(F.col("level").isNotNull()).distinct())


def _numbered(levels: DataFrame) -> DataFrame:
    """Adds ``position``: 1, 2, ... column by column, levels in code-point
    order. Levels are ranked within their column, after all earlier columns'."""
    sizes = levels.groupBy("col_idx").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("col_idx").rowsBetween(Window.unboundedPreceding, -1)  # one row per column
    offsets = sizes.select("col_idx", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("col_idx").orderBy("level"))
    return (levels.withColumn("_rank", rank).join(F.broadcast(offsets), "col_idx")
            .withColumn("position", (F.col("_rank") + F.col("offset")).cast("int")).drop("_rank", "offset"))


def _feature_name() -> Column:
    return F.concat(F.col("source_col"), F.lit("_"), F.col("level"))


def category_vocabulary(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (source column, level): levels sorted in code-point
    order within a column, ``position`` numbering all levels column by
    column, ``feature`` = ``<column>_<level>``."""
    levels = _numbered(_long_levels(rows, columns or CATEGORICAL_FEATURES))
    return levels.select("position", "source_col", "level", _feature_name().alias("feature"))


def label_codes(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Zero-based rank of every distinct value within its column, values
    sorted in code-point order."""
    columns = columns or LABEL_COLUMNS
    levels = _long_levels(rows, columns)
    rank = F.dense_rank().over(Window.partitionBy("source_col").orderBy("level")) - 1
    return levels.select("source_col", F.col("level").alias("value"), rank.cast("int").alias("code"))


def dummies_long(rows: DataFrame, column: str, key: list[str]) -> DataFrame:
    """Boolean indicator per row and level of ``column`` in long form; a null
    value gives false for every level."""
    levels = rows.where(F.col(column).isNotNull()).agg(F.collect_set(column).alias("levels"))
    return (rows.select(*key, F.col(column).alias("_v"), levels.scalar().alias("_levels"))
            .select(*key, "_v", F.explode("_levels").alias("level"))
            .select(*key, "level", F.coalesce(F.col("_v") == F.col("level"), F.lit(False)).alias("flag")))


def correlation_matrix(rows: DataFrame, features: list[str] | list[Column], names: list[str]) -> list[list[float]]:
    """Pearson correlation matrix of the given feature expressions, as a
    k x k list. MLlib aggregates the Gramian across partitions; constant
    features give NaN."""
    cols = [f if isinstance(f, Column) else F.col(f).cast("double") for f in features]
    wide = rows.select(*[c.alias(f"_f{i}") for i, c in enumerate(cols)])
    vec = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(cols))], outputCol="_v",
                          handleInvalid="keep").transform(wide).select("_v")
    m = Correlation.corr(vec, "_v", "pearson").head()[0]
    k = len(names)
    arr = m.toArray()
    return [[float(arr[i][j]) for j in range(k)] for i in range(k)]


def _matrix_frame(spark: SparkSession, names: list[str], matrix: list[list[float]]) -> DataFrame:
    schema = T.StructType([T.StructField("feature_a", T.StringType()), T.StructField("feature_b", T.StringType()),
                           T.StructField("r", T.DoubleType())])
    data = [(a, b, matrix[i][j]) for i, a in enumerate(names) for j, b in enumerate(names)]
    return spark.createDataFrame(data, schema)


def numeric_correlation_matrix(rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Long-form Pearson matrix ``(feature_a, feature_b, r)`` of the numeric
    features, diagonal included."""
    features = features or NUMERIC_FEATURES
    return _matrix_frame(rows.sparkSession, features, correlation_matrix(rows, features, features))


def prune_decisions(names: list[str], matrix: list[list[float]], threshold: float = 0.8) -> list[bool]:
    """kept[j] is false when some earlier feature i < j, kept or not, has
    |r_ij| strictly above ``threshold``; NaN never drops a feature."""
    kept = []
    for j in range(len(names)):
        drop = any((matrix[i][j] == matrix[i][j]) and abs(matrix[i][j]) > threshold for i in range(j))
        kept.append(not drop)
    return kept


STATE_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("column", T.StringType()), T.StructField("source_col", T.StringType()),
    T.StructField("level", T.StringType()), T.StructField("kept", T.BooleanType()),
    T.StructField("mean", T.DoubleType()), T.StructField("scale", T.DoubleType()),
])


def _correlated_levels(combinations: DataFrame, levels: DataFrame, columns: list[str], total: int, threshold: float) -> DataFrame:
    """``node`` (column number, level) of every indicator whose correlation with
    an earlier one is above ``threshold`` in size.

    Levels that occur together are counted. Two that never do correlate
    negatively, and above the threshold only if one of them is in a large part
    of the rows; each column has at most a few such levels."""
    nodes = [F.struct(F.lit(i).alias("col_idx"), F.col(c).alias("level")) for i, c in enumerate(columns)]
    pairs = [F.struct(a.alias("early"), b.alias("late")) for i, a in enumerate(nodes) for b in nodes[i + 1:]]
    empty = F.lit(None).cast(T.ArrayType(T.StructType([T.StructField(x, levels.schema["node"].dataType) for x in ("early", "late")])))
    together = (combinations.select(F.explode(F.array(*pairs) if pairs else empty).alias("pair"), "rows").select("pair.*", "rows")
                .where(F.col("early.level").isNotNull() & F.col("late.level").isNotNull()))
    often = levels.where((F.col("rows") < total) & (F.col("rows") > threshold * (total - F.col("rows")))).select("node").collect()
    for other in (F.struct(F.lit(r.node.col_idx).alias("col_idx"), F.lit(r.node.level).alias("level")) for r in often):
        apart = levels.where(F.col("node") != other).select(
            F.least("node", other).alias("early"), F.greatest("node", other).alias("late"), F.lit(0).cast("long").alias("rows"))
        together = together.unionByName(apart)
    both = together.groupBy("early", "late").agg((F.sum("rows") / total).alias("both"))
    for side in ("early", "late"):
        share = levels.where(F.col("rows") < total).select(F.col("node").alias(side), (F.col("rows") / total).alias(f"{side}_share"))
        both = both.join(share, side)
    a, b = F.col("early_share"), F.col("late_share")
    r = (F.col("both") - a * b) / F.sqrt(a * (1 - a) * b * (1 - b))
    return both.where(F.abs(r) > threshold).select(F.col("late").alias("node")).distinct()


def fit_feature_state(rows: DataFrame, threshold: float = 0.8, columns: list[str] | None = None,
                      numerics: list[str] | None = None) -> DataFrame:
    """Fits vocabulary, pruning and scaling on ``rows`` and returns them as
    one state table ``(position, feature, column, source_col, level, kept,
    mean, scale)``: indicators by vocabulary position, then the numerics.

    ``kept`` is false where some earlier feature, kept or not, correlates above
    ``threshold`` in size; a constant never drops a feature. ``column`` is the
    feature's name in a wide table: names that differ only in case, which Spark
    takes for equal, get their position as a suffix. ``scale`` is the population
    deviation (0 for a constant)."""
    columns, numerics = columns or CATEGORICAL_FEATURES, numerics or NUMERIC_FEATURES
    value = {c: F.col(c).cast("double") for c in numerics}
    stats = rows.agg(F.count(F.lit(1)).alias("n"), *[f(v).alias(f"{k}{i}") for i, v in enumerate(value.values())
                                                      for k, f in (("mean", F.avg), ("scale", F.stddev_pop))]).first()
    total = stats["n"]
    scaled = [F.sum((v - stats[f"mean{i}"]) / stats[f"scale{i}"] if stats[f"scale{i}"] else F.lit(0.0)).alias(f"sum{i}")
              for i, v in enumerate(value.values())]
    combinations = materialize(rows.groupBy(*[F.col(c).cast("string").alias(c) for c in columns]).agg(F.count(F.lit(1)).alias("rows"), *scaled))
    sums = [f"sum{i}" for i in range(len(numerics))]
    nodes = F.explode(F.array(*[F.struct(F.lit(i).alias("col_idx"), F.col(c).alias("level")) for i, c in enumerate(columns)]))
    levels = materialize(combinations.select(nodes.alias("node"), "rows", *sums).where("node.level IS NOT NULL")
                         .groupBy("node").agg(*[F.sum(c).alias(c) for c in ["rows", *sums]]))
    share = F.col("rows") / F.lit(max(total, 1))
    deviation = F.sqrt(share * (1 - share))

    dropped = _correlated_levels(combinations, levels, columns, total, threshold).withColumn("kept", F.lit(False))
    names = F.array(*[F.lit(c) for c in columns])
    indicators = (_numbered(levels.select("node", "node.*", share.alias("mean"), deviation.alias("scale"))).join(dropped, "node", "left")
                  .withColumn("source_col", F.get(names, F.col("col_idx")))
                  .select("position", _feature_name().alias("feature"), "source_col", "level",
                          F.coalesce("kept", F.lit(True)).alias("kept"), "mean", "scale"))

    highest = levels.where(F.col("rows") < total).agg(*[F.max(F.abs(F.col(c) / total / deviation)).alias(c) for c in sums]).first()
    by_numerics = prune_decisions(numerics, correlation_matrix(rows, numerics, numerics), threshold) if total else [True] * len(numerics)
    first = levels.count() + 1
    plain = rows.sparkSession.createDataFrame(
        [(first + i, c, None, None, by_numerics[i] and not (highest[f"sum{i}"] or 0.0) > threshold, stats[f"mean{i}"], stats[f"scale{i}"])
         for i, c in enumerate(numerics)], T.StructType([f for f in STATE_SCHEMA if f.name != "column"]))
    alike = F.count(F.lit(1)).over(Window.partitionBy(F.lower("feature")))
    column = F.when(alike > 1, F.concat_ws("__", "feature", "position")).otherwise(F.col("feature"))
    return indicators.unionByName(plain).withColumn("column", column).select(*STATE_SCHEMA.names)


def level_correlations(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``(a, b, r)``, positions in a fitted state and their correlation, for all
    pairs of features but levels that never occur together, whose correlation
    follows from their shares. Constant features are left out."""
    names = {r.feature: r.position for r in state.where("source_col IS NULL").select("feature", "position").collect()}
    columns = [r[0] for r in state.where("source_col IS NOT NULL").select("source_col").distinct().collect()]
    varying = materialize(state.where("scale > 0").select("position", "source_col", "level", "mean", "scale"))
    numbers = {r.position: r for r in varying.where("source_col IS NULL").collect()}
    numerics = {name: numbers[place] for name, place in names.items() if place in numbers}
    sums = [F.sum((F.col(c).cast("double") - r.mean) / r.scale).alias(f"sum{r.position}") for c, r in numerics.items()]
    combinations = materialize(rows.groupBy(*[F.col(c).cast("string").alias(c) for c in columns]).agg(F.count(F.lit(1)).alias("rows"), *sums))
    total = combinations.agg(F.sum("rows")).first()[0] or 1
    levels = varying.where("level IS NOT NULL")

    node = lambda c: F.struct(F.lit(c).alias("source_col"), F.col(c).alias("level"))
    pairs = F.array(*[F.struct(node(c).alias("one"), node(d).alias("other")) for i, c in enumerate(columns) for d in columns[i + 1:]])
    both = combinations.select(F.explode(pairs).alias("p"), "rows").groupBy("p.one", "p.other").agg((F.sum("rows") / total).alias("both"))
    for side in ("one", "other"):
        of = levels.select(F.struct("source_col", "level").alias(side), F.struct("position", "mean", "scale").alias(f"{side}_state"))
        both = both.join(of, side)
    one, other = F.col("one_state"), F.col("other_state")
    together = both.select(one["position"].alias("x"), other["position"].alias("y"), ((F.col("both") - one["mean"] * other["mean"]) / (one["scale"] * other["scale"])).alias("r"))

    each = F.explode(F.array(*[node(c) for c in columns])).alias("node")
    by_number = F.explode(F.array(*[F.struct(F.lit(p).alias("y"), F.col(f"sum{p}").alias("sum")) for p in numbers])).alias("n")
    with_numbers = combinations.select(each, *[f"sum{p}" for p in numbers]).select("node.*", by_number).groupBy("source_col", "level", "n.y").agg(F.sum("n.sum").alias("sum"))
    with_numbers = with_numbers.join(levels, ["source_col", "level"]).select(F.col("position").alias("x"), "y", (F.col("sum") / total / F.col("scale")).alias("r"))

    matrix = correlation_matrix(rows, list(numerics), list(numerics)) if len(numerics) > 1 else []
    places = [r.position for r in numerics.values()]
    among = [(places[i], places[j], r) for i, row in enumerate(matrix) for j, r in enumerate(row) if i < j]
    found = together.unionByName(with_numbers).unionByName(rows.sparkSession.createDataFrame(among, "x int, y int, r double"))
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "r")


def feature_correlation_matrix(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``(feature_a, feature_b, r)`` for every pair of a fitted state's features,
    kept or not, the one with the lower position first; NaN beside a constant."""
    side = lambda s: state.select(F.col("position").alias(s), F.col("feature").alias(f"feature_{s}"), F.col("mean").alias(f"mean_{s}"), F.col("scale").alias(f"scale_{s}"))
    later = side("b").where("b > 1").withColumn("a", F.explode(F.sequence(F.lit(1), F.col("b") - 1)))
    apart = F.when((F.col("scale_a") > 0) & (F.col("scale_b") > 0), -F.col("mean_a") * F.col("mean_b") / (F.col("scale_a") * F.col("scale_b"))).otherwise(F.lit(float("nan")))
    pairs = later.join(side("a"), "a").join(level_correlations(rows, state), ["a", "b"], "left")
    r = F.coalesce("r", apart)
    return pairs.select("feature_a", "feature_b", F.when(F.isnan(r), r).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"))


def scaled_features(rows: DataFrame, state: DataFrame, keys: list[str], target: str = "avg_weekly_sales") -> DataFrame:
    """``(keys..., features, target)``: the values of all kept features by
    position as one array, scaled as (x - mean) / scale, 0 where scale is 0. A
    level that the state lacks has 0 in all indicators before scaling."""
    sources = [r[0] for r in state.where("source_col IS NOT NULL").select("source_col").distinct().collect()]
    numerics = [r[0] for r in state.where("source_col IS NULL").select("feature").collect()]
    place = F.array_position(F.array(*[F.lit(c) for c in sources + numerics]), F.coalesce("source_col", "feature")) - 1
    kept = state.where("kept").select(F.struct("position", place.cast("int").alias("place"), "level", "mean", "scale").alias("f"))
    texts = F.array(*[F.col(c).cast("string") for c in sources])
    numbers = F.array(*[F.lit(0.0) for _ in sources], *[F.col(c).cast("double") for c in numerics])

    def scaled(f: Column) -> Column:
        hot = F.coalesce(F.get(F.col("_texts"), f["place"]) == f["level"], F.lit(False)).cast("double")
        x = F.when(f["level"].isNotNull(), hot).otherwise(F.get(F.col("_numbers"), f["place"]))
        return F.when(f["scale"] == 0, 0.0).otherwise((x - f["mean"]) / f["scale"])

    return (rows.select(*keys, texts.alias("_texts"), numbers.alias("_numbers"), F.col(target),
                        kept.agg(F.array_sort(F.collect_list("f"))).scalar().alias("_kept"))
            .select(*keys, F.transform("_kept", scaled).alias("features"), target))


def transform_features(rows: DataFrame, state: DataFrame, keys: list[str] | None = None,
                       target: str = "avg_weekly_sales") -> DataFrame:
    """Applies a fitted state: kept features scaled as (x - mean) / scale
    (0 where scale is 0), unseen levels giving all-zero indicators, then the
    unscaled target. Key columns are kept in front when given."""
    keys = keys or []
    entries = state.where("kept").orderBy("position").collect()
    cols = []
    for e in entries:
        if e.source_col is not None:
            raw = F.when(F.col(e.source_col) == F.lit(e.level), F.lit(1.0)).otherwise(F.lit(0.0))
        else:
            raw = F.col(e.feature).cast("double")
        scaled = F.lit(0.0) if not e.scale else (raw - F.lit(e.mean)) / F.lit(e.scale)
        name = e.column if "column" in e.asDict() and e.column else e.feature
        cols.append(scaled.alias(name))
    return rows.select(*keys, *cols, F.col(target))


def random_holdout_split(rows: DataFrame, key: list[str], test_fraction: float = 0.2, seed: int = 42,
                         bucket_bits: int = 16, keep_columns: bool = False) -> DataFrame:
    """Seeded split with exactly ceil(test_fraction * n) test rows whose
    membership depends only on the seed and the row key.

    Each row gets a 64-bit hash of (seed, key); the test rows are the
    smallest hashes. The cut is found without a global sort: rows are
    counted per hash-prefix bucket (at most 2^bucket_bits small rows), the
    bucket holding the cut is located from running counts, and only that one
    bucket's rows are ordered to find the exact threshold (hash, key...).
    Returns ``(key..., split)``, or every input column plus ``split`` with
    ``keep_columns``.
    """
    import math

    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    hashed = rows.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits))
    n = rows.count()
    k_test = math.ceil(test_fraction * n - 1e-9) if n else 0
    # within one prefix bucket every hash has the same sign bit, so the
    # signed order of _h agrees with the unsigned order the buckets follow
    order_cols = ["_b", "_h", *key]
    out_cols = rows.columns if keep_columns else key
    if k_test <= 0:
        return rows.select(*out_cols, F.lit("train").alias("split"))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("c"))
    running = counts.withColumn("cum", F.sum("c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
    edge = running.where(F.col("cum") >= k_test).orderBy("_b").select("_b", "c", "cum").first()
    need = int(k_test - (edge["cum"] - edge["c"]))
    boundary = (hashed.where(F.col("_b") == edge["_b"]).select(*order_cols)
                .orderBy(*order_cols).offset(need - 1).first())
    threshold = F.struct(*[F.lit(boundary[c]).alias(c) for c in order_cols])
    inside = F.struct(*[F.col(c).alias(c) for c in order_cols]) <= threshold
    return hashed.select(*out_cols, F.when(inside, "test").otherwise("train").alias("split"))
