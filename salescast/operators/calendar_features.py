"""Forecast date frames and holiday effect indicators.

The holiday calendar is a small, fixed table (one row per holiday day and a
window of a few days around it), so its expansion to effect days is bounded
by holidays x window length and never grows with the sales data; adaptive
execution broadcasts it into the join with the series by measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.dates import week_ending


def forecast_date_frame(series: DataFrame, key: list[str] | None = None, n_future: int = 50) -> DataFrame:
    """Per series: its training dates (all but the last ``n_future`` rows)
    with ``is_future`` false, then ``n_future`` weekly dates after the last
    training date with ``is_future`` true. Series with ``n_future`` rows or
    fewer give no rows."""
    key = key or ["series_id"]
    back = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("ds").desc()))
    return _with_future(series.select(*key, "ds").withColumn("_back", back).where(F.col("_back") > n_future), key, n_future, [])


def _with_future(train: DataFrame, key: list[str], n_future: int, others: list[str]) -> DataFrame:
    """Training dates, and after the last one (``_back`` is ``n_future`` + 1)
    the weeks to forecast."""
    ahead = F.when(F.col("_back") == n_future + 1, F.sequence(F.lit(0), F.lit(n_future))).otherwise(F.array(F.lit(0)))
    rows = train.select(*key, "ds", *others, F.explode(ahead).alias("_ahead"))
    return rows.select(*key, F.date_add("ds", F.col("_ahead") * 7).alias("ds"), (F.col("_ahead") > 0).alias("is_future"), *others)


def future_regressor_frame(regressor_series: DataFrame, regressors: list[str], n_future: int = 50) -> DataFrame:
    """The forecast frame of one series with every regressor held at its
    mean over all of the series' weeks (test weeks included)."""
    one = Window.partitionBy(F.lit(1))  # a row a week
    rows = regressor_series.select("ds", *[F.avg(c).over(one).alias(c) for c in regressors], F.row_number().over(one.orderBy(F.col("ds").desc())).alias("_back"))
    return _with_future(rows.where(F.col("_back") > n_future), [], n_future, regressors)


def holiday_effect_days(holidays: DataFrame) -> DataFrame:
    """One row per distinct (holiday, offset, day): each holiday row stands
    for the days ``ds + k``, k from ``lower_window`` to ``upper_window``."""
    return (holidays.select("holiday", "ds", "lower_window", "upper_window").distinct()
            .select("holiday", "ds",
                    F.explode(F.sequence(F.col("lower_window"), F.col("upper_window"))).alias("offset"))
            .select("holiday", F.col("offset").cast("int").alias("offset"),
                    F.date_add("ds", F.col("offset")).alias("day"))
            .distinct())


def holiday_indicator_matrix(series: DataFrame, holidays: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Which (holiday, offset) falls exactly on each series date."""
    key = key or ["series_id"]
    eff = holiday_effect_days(holidays)
    return series.select(*key, "ds").join(eff, F.col("ds") == F.col("day")).select(*key, "ds", "holiday", "offset")


def holiday_week_flags(series: DataFrame, holidays: DataFrame, key: list[str] | None = None) -> DataFrame:
    """For each series week, how many distinct effect days of each holiday
    fall in the Monday-to-Sunday week ending on that date."""
    key = key or ["series_id"]
    weeks = (holiday_effect_days(holidays).select("holiday", "day").distinct()
             .groupBy("holiday", week_ending(F.col("day")).alias("week"))
             .agg(F.count(F.lit(1)).cast("int").alias("days")))
    return series.select(*key, "ds").join(weeks, F.col("ds") == F.col("week")).select(*key, "ds", "holiday", "days")
