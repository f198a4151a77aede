"""Incremental refresh of a stored weekly SKU table by daily loads.

A load is the set of daily rows whose ``loaded_at`` falls on one calendar
day. However many loads are pending, one run applies them all:

1. Their rows are combined into partial aggregates per (load day, sku, week) --
   sums and counts, the earliest (day, brand) and per-channel counts -- and
   written as a new slice of the partial-state tables.
2. The slice is committed by appending its load days to the log, as one file.
   Readers only use committed slices, so a run that stops before its commit
   leaves nothing behind that counts, and a re-run of an applied load is skipped.
3. The months whose weeks the committed-but-not-yet-rebuilt slices touch
   are recomputed from all committed partial state and appended to the
   stored table as a new numbered version of those months; logging the
   rebuild commits the version. Readers take, per month, the newest
   committed version. A stop between commit and rebuild is repaired by the
   next run; an unlogged version is never read.

Every write appends; nothing written earlier is deleted or overwritten.

The stored table equals the rollup of all rows loaded so far. Since partial
state is kept by load day, the table can also be read as it was after any load.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salescast.functions.cleaning import nan_to_null
from salescast.functions.dates import week_ending
from salescast.operators.weekly import with_sale_day

STORE_COLUMNS = ["sku", "date", "avg_weekly_sales", "price_unit", "delivered_qty", "brand", "channel"]


def load_day(col: str = "loaded_at"):
    return F.to_date(F.col(col))


def _paths(store_dir: str) -> dict[str, str]:
    return {k: os.path.join(store_dir, k) for k in ("table", "partials", "channels", "log")}


#: Rows of partial state behind what one task writes of a month.
MONTH_ROWS = 2_000_000
LOG_SCHEMA = "slice string, load_day date, event string, version string"


def _log(spark: SparkSession, store_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(_paths(store_dir)["log"])
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def applied_loads(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load days whose partial state is committed."""
    return _log(spark, store_dir).where(F.col("event") == "committed").select("load_day").distinct()


def _partials(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    r = (with_sale_day(rows.where(F.col("date").isNotNull() & F.col("sku").isNotNull()))
         .withColumn("date", week_ending(F.col("sale_day")))
         .withColumn("load_day", load_day()))
    units, price = nan_to_null("units_sold"), nan_to_null("price_unit")
    main = r.groupBy("load_day", "sku", "date").agg(
        F.sum(units).alias("units_sum"), F.count(units).alias("units_cnt"),
        F.sum(price).alias("price_sum"), F.count(price).alias("price_cnt"),
        F.sum("delivered_qty").alias("delivered_sum"),
        F.min(F.when(F.col("brand").isNotNull(), F.struct(F.col("sale_day").alias("day"), F.col("brand")))).alias("first_brand"))
    channels = (r.where(F.col("channel").isNotNull())
                .groupBy("load_day", "sku", "date", "channel").agg(F.count(F.lit(1)).alias("cnt")))
    return main, channels


def _rebuild(spark: SparkSession, paths: dict[str, str], slices: list[str], wanted: Column) -> DataFrame:
    """The weekly table from the committed partial state that is ``wanted``."""
    def committed(path: str) -> DataFrame:
        return (spark.read.parquet(path).where(F.col("slice").isin(slices))
                .withColumn("week_month", F.trunc("date", "month")).where(wanted))
    main, chan = committed(paths["partials"]), committed(paths["channels"])
    m = main.groupBy("week_month", "sku", "date").agg(
        F.when(F.sum("units_cnt") > 0, F.sum("units_sum") / F.sum("units_cnt")).alias("avg_weekly_sales"),
        F.when(F.sum("price_cnt") > 0, F.sum("price_sum") / F.sum("price_cnt")).alias("price_unit"),
        F.coalesce(F.sum("delivered_sum"), F.lit(0)).cast("bigint").alias("delivered_qty"),
        F.min("first_brand").alias("first_brand"))
    c = (chan.groupBy("sku", "date", "channel").agg(F.sum("cnt").alias("cnt"))
         .groupBy("sku", "date").agg(F.min_by("channel", F.struct((-F.col("cnt")).alias("n"), F.col("channel"))).alias("channel")))
    return (m.join(c, ["sku", "date"], "left")
            .select("week_month", "sku", "date", "avg_weekly_sales", "price_unit", "delivered_qty",
                    F.col("first_brand.brand").alias("brand"), "channel"))


def _append_log(spark: SparkSession, paths: dict[str, str], rows: list[tuple]) -> None:
    # one file, so all of the rows count or none
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(paths["log"])


def apply_loads(spark: SparkSession, daily: DataFrame, store_dir: str, days: list) -> list:
    """Applies the loads of ``days`` that are not applied yet, and finishes any
    earlier run that stopped before its rebuild. Returns the days applied."""
    paths = _paths(store_dir)
    log = _log(spark, store_dir).collect()
    done = {r.load_day for r in log if r.event == "committed"}
    todo = sorted(d for d in days if d not in done)
    if todo:
        slice_id = f"{todo[0]}_{todo[-1]}_{uuid.uuid4().hex[:8]}"
        # range bounds on the raw timestamp reach the Parquet reader, so row
        # groups outside these days are skipped
        # (zone-less literals, like the column, so no session time zone
        # can shift the bounds)
        lo = F.lit(f"{todo[0].isoformat()} 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{(todo[-1] + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
        rows = daily.where((F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi) & load_day().isin(todo))
        main, channels = _partials(rows)
        for df, path in ((main, paths["partials"]), (channels, paths["channels"])):
            (df.withColumn("slice", F.lit(slice_id)).sortWithinPartitions("date")
             .write.mode("append").partitionBy("slice").parquet(path))
        _append_log(spark, paths, [(slice_id, d, "committed", None) for d in todo])
        log = _log(spark, store_dir).collect()
    committed = sorted({r.slice for r in log if r.event == "committed"})
    rebuilt = {r.slice for r in log if r.event == "rebuilt"}
    stale = [s for s in committed if s not in rebuilt]
    if stale:
        months = [r[0] for r in spark.read.parquet(paths["partials"]).where(F.col("slice").isin(stale))
                  .select(F.trunc("date", "month")).distinct().collect()]
        versions = {r.version for r in log if r.event == "rebuilt"}
        version = f"{len(versions) + 1:010d}-{uuid.uuid4().hex[:8]}"
        if months:
            fresh = _rebuild(spark, paths, committed, F.col("week_month").isin(months)).withColumn("version", F.lit(version))
            # a month is written by as many tasks as its share of the rows asks for
            parts = 1 + spark.read.parquet(paths["partials"]).count() // (len(months) * MONTH_ROWS)
            (fresh.repartition("week_month", F.pmod(F.hash("sku"), F.lit(parts))).write.mode("append")
             .partitionBy("week_month", "version").parquet(paths["table"]))
        _append_log(spark, paths, [(s, None, "rebuilt", version) for s in stale])
    return todo


def load_days(daily: DataFrame) -> list:
    """The distinct load days in order; one per calendar day, so the list is
    bounded by the length of the loading history."""
    return [r[0] for r in daily.select(load_day().alias("d")).distinct().orderBy("d").collect()]


def refresh(spark: SparkSession, daily: DataFrame, store_dir: str) -> DataFrame:
    """Applies every pending load and returns the stored table."""
    apply_loads(spark, daily, store_dir, load_days(daily))
    return read_store(spark, store_dir)


def read_store(spark: SparkSession, store_dir: str, after: dt.date | None = None) -> DataFrame:
    """The stored table: per month of weeks, the rows of its newest committed
    version. With ``after``, the table as it was after that day's load."""
    log, paths = _log(spark, store_dir).collect(), _paths(store_dir)
    if after is not None:
        committed = sorted({r.slice for r in log if r.event == "committed"})
        return _rebuild(spark, paths, committed, F.col("load_day") <= F.lit(after)).select(*STORE_COLUMNS)
    versions = sorted({r.version for r in log if r.event == "rebuilt" and r.version})
    table = spark.read.parquet(paths["table"]).where(F.col("version").isin(versions))
    newest = table.groupBy("week_month").agg(F.max("version").alias("version"))
    return table.join(newest, ["week_month", "version"]).select(*STORE_COLUMNS)
