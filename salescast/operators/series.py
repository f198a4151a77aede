"""Weekly series: built from the daily rows, and reshaped for forecasting.

A series is a long table ``(key..., ds, y)``. Every operator here works on
all series at once, partitioned by the series key; the global series is the
one-key case. Positions count rows in ``ds`` order, not calendar weeks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.operators.weekly import HIERARCHY_LEVELS, sku_weekly_rollup

REGRESSORS = ["price_unit", "promotion_flag", "delivery_days", "stock_available"]


# ---------------------------------------------------------------- from daily rows

def series_rollup(daily: DataFrame, exclude: int | None = 2025, strict: bool = True) -> DataFrame:
    """SKU-weeks on the series path: null dates dropped, a malformed date
    stops the job (``strict``), and daily rows of year ``exclude`` removed
    before bucketing."""
    return sku_weekly_rollup(daily, strict=strict, exclude=exclude)


def global_weekly_series(rollup: DataFrame) -> DataFrame:
    """Per week, the unweighted mean of the SKU weekly means."""
    return rollup.groupBy(F.col("date").alias("ds")).agg(F.avg("avg_weekly_sales").alias("y"))


def global_regressor_series(rollup: DataFrame, regressors: list[str] | None = None) -> DataFrame:
    """The global series plus each regressor's mean across the week's
    SKU-weeks, every SKU-week weighing the same."""
    regressors = regressors or REGRESSORS
    return rollup.groupBy(F.col("date").alias("ds")).agg(
        F.avg("avg_weekly_sales").alias("y"), *[F.avg(c).alias(c) for c in regressors])


def densify(series: DataFrame, keys: list[str], ds: str = "ds") -> DataFrame:
    """Fills every missing week between each series' first and last week,
    with the series' other columns null there. Adds ``observed``.

    Every row stands for itself and the empty weeks up to the series' next
    row, so one sorted pass fills all gaps."""
    following = F.lead(ds).over(Window.partitionBy(*keys).orderBy(ds))
    week = F.expr("INTERVAL 7 DAYS")
    weeks = F.when(following > F.date_add(ds, 7), F.sequence(F.col(ds), F.date_sub(following, 7), week)).otherwise(F.array(ds))
    rows = series.withColumn("_weeks", weeks).select("*", F.posexplode("_weeks").alias("_gap", "_week"))
    seen = F.col("_gap") == 0
    others = [F.when(seen, F.col(c)).alias(c) for c in series.columns if c not in (*keys, ds)]
    return rows.select(*keys, F.col("_week").alias(ds), *others, seen.alias("observed"))


def global_weekly_series_dense(global_series: DataFrame) -> DataFrame:
    """The global series with every Sunday from its first to its last week,
    missing weeks null."""
    g = global_series.withColumn("_one", F.lit(1))
    return densify(g, ["_one"]).select("ds", "y")


def sku_weekly_series_dense(rollup: DataFrame) -> DataFrame:
    """Per SKU, every week from its first to its last observed week; y is
    null where no daily rows fell."""
    s = rollup.select("sku", F.col("date").alias("ds"), F.col("avg_weekly_sales").alias("y"))
    return densify(s, ["sku"]).select("sku", "ds", "y", "observed")


def hierarchy_node_series(rollup: DataFrame, levels: list[str] | None = None, whole: bool = False) -> DataFrame:
    """Per (level, member, week): mean of the SKU weekly means of that
    member's SKU-weeks and how many SKU-weeks there were. With ``whole`` the
    global series is a member ``all`` of the level ``global``."""
    levels = levels or HIERARCHY_LEVELS
    top = [F.struct(F.lit("global").alias("level"), F.lit("all").alias("member"))] * whole
    fanned = rollup.select(
        F.col("date").alias("ds"), "avg_weekly_sales",
        F.explode(F.array(*[
            F.struct(F.lit(lv).alias("level"), F.col(lv).alias("member")) for lv in levels
        ], *top)).alias("node"),
    ).select("node.level", "node.member", "ds", "avg_weekly_sales").where(F.col("member").isNotNull())
    return fanned.groupBy("level", "member", "ds").agg(
        F.avg("avg_weekly_sales").alias("y"), F.count(F.lit(1)).alias("n_skus"))


# ---------------------------------------------------------------- positions and splits

def fraction_cut(n: Column, fraction: float) -> Column:
    """floor(fraction * n) in exact integer arithmetic, so 0.66 of 50 is 33
    and not 32 through a rounding slip."""
    fr = Fraction(str(fraction)).limit_denominator(1_000_000)
    return F.floor((n.cast("bigint") * F.lit(fr.numerator)) / F.lit(fr.denominator)).cast("int")


def with_positions(series: DataFrame, key: list[str], ds: str = "ds") -> DataFrame:
    """Adds ``position`` (1-based in ``ds`` order) and ``n`` (series length)."""
    w = Window.partitionBy(*key).orderBy(ds)
    whole = Window.partitionBy(*key)
    return (series.withColumn("position", F.row_number().over(w))
            .withColumn("n", F.count(F.lit(1)).over(whole)))


def chronological_split(series: DataFrame, key: list[str] | None = None, fraction: float = 0.66) -> DataFrame:
    """Marks the first floor(fraction * n) rows of each series 'train' and
    the rest 'test'."""
    key = key or ["series_id"]
    p = with_positions(series, key)
    return p.select(
        *key, "ds", "y", "position",
        F.when(F.col("position") <= fraction_cut(F.col("n"), fraction), "train").otherwise("test").alias("split"))


def holdout_last(series: DataFrame, key: list[str] | None = None, n_test: int = 50) -> DataFrame:
    """Marks the last ``n_test`` rows of each series 'test'."""
    key = key or ["series_id"]
    back = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("ds").desc()))
    return series.select(*key, "ds", "y", F.when(back <= n_test, "test").otherwise("train").alias("split"))


def differences(series: DataFrame, key: list[str] | None = None, max_d: int = 2) -> DataFrame:
    """Differences of order 1..max_d between consecutive rows, in long form
    ``(key..., ds, d, value)``; order d starts at the (d+1)-th row. All
    orders come out of one sorted pass."""
    key = key or ["series_id"]
    w = Window.partitionBy(*key).orderBy("ds")
    out = series.withColumn("_pos", F.row_number().over(w))
    diffs = [F.col("y")]
    lags = [F.col("y")] + [F.lag("y", k).over(w) for k in range(1, max_d + 1)]
    # difference of order d at this row, built from the order d-1 differences
    # at this row and the previous row
    table = [lags]  # table[d][k]: difference of order d, k rows back
    for d in range(1, max_d + 1):
        prev = table[d - 1]
        table.append([prev[k] - prev[k + 1] for k in range(len(prev) - 1)])
        diffs.append(table[d][0])
    for d in range(1, max_d + 1):
        out = out.withColumn(f"_d{d}", diffs[d])
    parts = [F.when(F.col("_pos") > d, F.struct(F.lit(d).alias("d"), F.col(f"_d{d}").alias("value")))
             for d in range(1, max_d + 1)]
    return (out.select(*key, "ds", F.explode(F.array(*parts)).alias("dv"))
            .where(F.col("dv").isNotNull())
            .select(*key, "ds", "dv.d", "dv.value"))


def sequence_windows(series: DataFrame, key: list[str] | None = None, n_steps: int = 4,
                     ds: str = "ds", y: str = "y") -> DataFrame:
    """One row per series row at position > n_steps: the preceding
    ``n_steps`` values oldest first (nulls kept) and the row's own value as
    the label."""
    key = key or ["series_id"]
    w = Window.partitionBy(*key).orderBy(ds)
    return (series
            .withColumn("_pos", F.row_number().over(w))
            .withColumn("features", F.array(*[F.lag(y, k).over(w) for k in range(n_steps, 0, -1)]))
            .where(F.col("_pos") > n_steps)
            .select(*key, ds, "features", F.col(y).alias("label")))
