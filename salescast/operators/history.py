"""Per-SKU history features on the weekly panel.

One window specification (partition by SKU, order by week) is shared by
every feature so the panel is shuffled and sorted once. Offsets count rows,
not calendar weeks, so a lag reaches across a missing week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.dates import season
from salescast.operators.weekly import HIERARCHY_LEVELS

NUMERIC_FEATURES = [
    "price_unit", "promotion_flag", "delivery_days", "stock_available", "delivered_qty",
    "category_avg_sales", "segment_avg_sales", "brand_avg_sales", "lag_1", "lag_4",
    "rolling_mean_4",
]
CATEGORICAL_FEATURES = ["brand", "segment", "category", "channel", "region", "pack_type", "season"]


def lag_features(panel: DataFrame, key: str = "sku", order: str = "date",
                 target: str = "avg_weekly_sales", keep_all: bool = False) -> DataFrame:
    """Adds ``lag_1``, ``lag_4``, ``rolling_mean_4`` (current row and up to
    three before it) and the calendar parts ``year``, ``month`` and
    ``season`` of the week label. Each key's first four rows lack ``lag_4``
    and are dropped unless ``keep_all``."""
    w = Window.partitionBy(key).orderBy(order)
    out = (
        panel
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("lag_1", F.lag(target, 1).over(w))
        .withColumn("lag_4", F.lag(target, 4).over(w))
        .withColumn("rolling_mean_4", F.avg(target).over(w.rowsBetween(-3, 0)))
        .withColumn("year", F.year(order))
        .withColumn("month", F.month(order))
        .withColumn("season", season(F.month(order)))
    )
    if not keep_all:
        out = out.where(F.col("_pos") > 4)
    return out.drop("_pos")


def sku_lag_features(panel: DataFrame) -> DataFrame:
    """History and calendar features of every SKU-week that has four earlier
    rows."""
    return lag_features(panel).select(
        "sku", "date", "avg_weekly_sales", "lag_1", "lag_4", "rolling_mean_4", "year", "month", "season")


def modelling_rows(panel: DataFrame) -> DataFrame:
    """The panel with its history features: every column of the panel plus
    lags, rolling mean and calendar parts, first four rows per SKU dropped."""
    return lag_features(panel)


def leak_free_lag_features(panel: DataFrame, level_tables: dict[str, DataFrame],
                           levels: list[str] | None = None) -> DataFrame:
    """History features that never look at the row's own week: lags, the
    mean of the four previous rows, and each hierarchy level's average for
    the calendar week ending seven days earlier (0 when that week has none).
    ``level_tables`` maps each level to ``(<level>, date, avg_sales)``.
    """
    levels = levels or HIERARCHY_LEVELS
    w = Window.partitionBy("sku").orderBy("date")
    out = (
        panel
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("lag_1", F.lag("avg_weekly_sales", 1).over(w))
        .withColumn("lag_4", F.lag("avg_weekly_sales", 4).over(w))
        .withColumn("prev_mean_4", F.avg("avg_weekly_sales").over(w.rowsBetween(-4, -1)))
        .where(F.col("_pos") > 4)
        .withColumn("_prev_week", F.date_sub("date", 7))
    )
    for lv in levels:
        side = level_tables[lv].select(
            F.col(lv), F.col("date").alias("_prev_week"), F.col("avg_sales").alias(f"prev_{lv}_avg"))
        out = out.join(side, [lv, "_prev_week"], "left")
    return out.select(
        "sku", "date", "avg_weekly_sales", "lag_1", "lag_4", "prev_mean_4",
        *[F.coalesce(F.col(f"prev_{lv}_avg"), F.lit(0.0)).alias(f"prev_{lv}_avg") for lv in levels])


def with_coming_week(panel: DataFrame) -> DataFrame:
    """The panel and, for every SKU, a further row in the week after the panel's
    latest, with the attributes of the SKU's last row and no sales yet."""
    coming = panel.agg(F.date_add(F.max("date"), 7)).scalar()
    last = panel.groupBy("sku").agg(F.max_by(F.struct(*panel.columns), "date").alias("last")).select("last.*")
    return panel.unionByName(last.withColumn("date", coming).withColumn("avg_weekly_sales", F.lit(None).cast("double")))


def panel_preview(panel: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` panel rows in ascending (sku, date) order; planned as
    a per-partition top-k, so only ``n`` rows per task move."""
    return panel.orderBy("sku", "date").limit(n).select(
        "sku", "date", "avg_weekly_sales", "brand", "category_avg_sales")
