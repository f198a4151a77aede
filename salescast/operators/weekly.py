"""Daily-to-weekly rollups: the SKU-week panel and its hierarchy averages.

All of these are single aggregations with map-side partial aggregation, so a
SKU that holds a large share of the daily rows still spreads over its many
(sku, week) keys and is pre-combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.cleaning import nan_to_null
from salescast.functions.dates import parse_day, season, strict_day, week_ending, year_bounds
from salescast.session import materialize

# Measures averaged per SKU-week (units_sold becomes avg_weekly_sales).
MEAN_MEASURES = ["price_unit", "promotion_flag", "delivery_days", "stock_available"]
# Attributes taken from the earliest day of the week.
FIRST_ATTRIBUTES = ["brand", "segment", "category"]
# Attributes taken as the most frequent value of the week.
MODE_ATTRIBUTES = ["channel", "region", "pack_type"]
HIERARCHY_LEVELS = ["category", "segment", "brand"]

PANEL_COLUMNS = [
    "sku", "date", "avg_weekly_sales", "price_unit", "promotion_flag", "delivery_days",
    "stock_available", "delivered_qty", "brand", "segment", "category", "channel",
    "region", "pack_type",
]


def with_sale_day(daily: DataFrame, date_col: str = "date", strict: bool = False) -> DataFrame:
    """Adds ``sale_day`` (a date) parsed from the raw date text and keeps only
    rows where it parsed. Lenient by default; with ``strict`` a non-null date
    that does not parse stops the job with an error quoting it."""
    parser = strict_day if strict else parse_day
    return daily.withColumn("sale_day", parser(F.col(date_col))).where(F.col("sale_day").isNotNull())


def exclude_year(daily: DataFrame, year: int = 2025, date_col: str = "date") -> DataFrame:
    """Rows whose date is null or falls outside ``year``; columns unchanged.

    The date column holds ISO ``yyyy-MM-dd`` text (or a date), so the year is
    removed with two bounds that the Parquet reader can push down. Days just
    before the year stay even when their week closes inside it.
    """
    lo, hi = year_bounds(year)
    c = F.col(date_col)
    return daily.where(c.isNull() | (c < F.lit(lo)) | (c >= F.lit(hi)))


def first_seen(value: str, day: str = "sale_day") -> Column:
    """Non-null value from the earliest day, ties going to the smallest value."""
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), F.struct(F.col(day), v)))


def most_frequent(value: str) -> Column:
    """Most frequent non-null value, ties going to the smallest value."""
    return F.mode(F.col(value), deterministic=True)


def sku_weekly_rollup(daily: DataFrame, date_col: str = "date", strict: bool = False, exclude: int | None = None) -> DataFrame:
    """One row per observed (sku, week): means of the measures, the summed
    delivered quantity, first-seen brand/segment/category and most frequent
    channel/region/pack type. ``date`` is the week's closing Sunday.

    NaN counts as missing; every row counts, repeated rows included. Days of
    year ``exclude`` are left out. With ``strict`` a malformed date stops the
    job, also in a row that is left out for its year or its missing SKU.
    """
    rows = daily.where(F.col(date_col).isNotNull())
    if not strict:
        rows = rows.where(F.col("sku").isNotNull())
    rows = rows.withColumn("sale_day", (strict_day if strict else parse_day)(F.col(date_col)))
    week = week_ending(F.col("sale_day"))
    rows = rows.withColumn("week", week if exclude is None else F.when(F.year("sale_day") != exclude, week))
    aggs = [F.avg(nan_to_null("units_sold")).alias("avg_weekly_sales")]
    aggs += [F.avg(nan_to_null(F.col(c).cast("double"))).alias(c) for c in MEAN_MEASURES]
    aggs.append(F.coalesce(F.sum("delivered_qty"), F.lit(0).cast("bigint")).alias("delivered_qty"))
    aggs += [first_seen(c).alias(c) for c in FIRST_ATTRIBUTES]
    aggs += [most_frequent(c).alias(c) for c in MODE_ATTRIBUTES]
    # groups without a SKU or week go by their number of usable rows: a
    # condition on the week itself would move below the aggregation and parse
    # every date a second time
    usable = F.count(F.when(F.col("sku").isNotNull(), F.col("week")))
    return (
        rows.groupBy("sku", "week").agg(*aggs, usable.alias("usable"))
        .where(F.col("usable") > 0)
        .withColumnRenamed("week", "date")
        .select(*PANEL_COLUMNS)
    )


def hierarchy_partials(daily: DataFrame, date_col: str = "date",
                       levels: list[str] | None = None) -> DataFrame:
    """Partial sums and counts of daily ``units_sold`` per (category,
    segment, brand, week), over rows with a parsed date (the SKU may be
    null). Every level's weekly average is derived from this one small
    aggregate, so the daily rows are scanned and shuffled once for all of
    them."""
    levels = levels or HIERARCHY_LEVELS
    units = nan_to_null("units_sold")
    return (
        daily.where(F.col(date_col).isNotNull())
        .withColumn("date", week_ending(parse_day(F.col(date_col))))
        .groupBy(*levels, "date")
        .agg(F.sum(units).alias("s"), F.count(units).alias("c"))
        .where(F.col("date").isNotNull())
    )


def level_averages(partials: DataFrame, level: str) -> DataFrame:
    """``(<level>, date, avg_sales)``: one level's weekly mean of daily units
    from the shared partials. Null members are kept (they never match a
    join key), so no filter is pushed below the shared aggregate and its
    exchange is reused across levels."""
    return partials.groupBy(level, "date").agg(
        F.when(F.sum("c") > 0, F.sum("s") / F.sum("c")).alias("avg_sales"))


def hierarchy_weekly_averages(daily: DataFrame, date_col: str = "date",
                              levels: list[str] | None = None) -> DataFrame:
    """Mean of daily ``units_sold`` per (level, member, week), each level
    grouped on its own (not a rollup), in long form. Rows with a null SKU
    still count; null members are left out."""
    levels = levels or HIERARCHY_LEVELS
    fine = hierarchy_partials(daily, date_col, levels)
    fanned = fine.select(
        "date", "s", "c",
        F.explode(F.array(*[
            F.struct(F.lit(lv).alias("level"), F.col(lv).alias("member")) for lv in levels
        ])).alias("node"),
    ).select("node.level", "node.member", "date", "s", "c").where(F.col("member").isNotNull())
    return (
        fanned.groupBy("level", "member", "date")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
        .select("level", "member", "date",
                F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("avg_sales"))
    )


def attach_hierarchy(panel: DataFrame, partials: DataFrame,
                     levels: list[str] | None = None) -> DataFrame:
    """Adds ``<level>_avg_sales`` to each SKU-week by an exact match on the
    week and the row's member of that level (many-to-one left joins, so no
    panel row is added or lost). Each level table holds one row per member
    and week; adaptive execution broadcasts it when its measured size is
    small and falls back to a sort-merge join otherwise."""
    levels = levels or HIERARCHY_LEVELS
    out = panel
    for lv in levels:
        side = level_averages(partials, lv).withColumnRenamed("avg_sales", f"{lv}_avg_sales")
        out = out.join(side, [lv, "date"], "left")
    return out


def zero_fill(df: DataFrame) -> DataFrame:
    """Every null becomes 0 in numeric columns and the string '0' in text
    columns (the target included)."""
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("double", "float", "integer", "long", "short", "decimal")]
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.fillna(0, subset=numeric).fillna("0", subset=text)


def weekly_panel(daily: DataFrame, date_col: str = "date", partials: DataFrame | None = None) -> DataFrame:
    """The SKU-week panel with category, segment and brand weekly averages
    attached and gaps zero-filled. ``partials``, if at hand, are those of
    :func:`hierarchy_partials`."""
    rollup = sku_weekly_rollup(daily, date_col)
    if partials is None:
        partials = materialize(hierarchy_partials(daily, date_col))
    cols = PANEL_COLUMNS + [f"{lv}_avg_sales" for lv in HIERARCHY_LEVELS]
    return zero_fill(attach_hierarchy(rollup, partials).select(*cols))


def week_calendar(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per distinct sale day: its closing Sunday and that Sunday's
    year, month and season."""
    days = with_sale_day(daily.select(date_col).where(F.col(date_col).isNotNull()), date_col)
    return (
        days.select(F.col("sale_day").alias("date")).distinct()
        .withColumn("week_end", week_ending(F.col("date")))
        .withColumn("year", F.year("week_end"))
        .withColumn("month", F.month("week_end"))
        .withColumn("season", season(F.col("month")))
    )
