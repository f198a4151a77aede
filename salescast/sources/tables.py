"""Declared schemas and readers for the input tables.

Inputs are read with declared schemas, never inferred ones, so a changed
file fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salescast.sources.csv_files import read_daily_text

DAILY_SALES_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("pack_type", T.StringType()),
    T.StructField("price_unit", T.DoubleType()),
    T.StructField("promotion_flag", T.IntegerType()),
    T.StructField("delivery_days", T.IntegerType()),
    T.StructField("stock_available", T.IntegerType()),
    T.StructField("delivered_qty", T.LongType()),
    T.StructField("units_sold", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

DEMAND_SERIES_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType(), False),
    T.StructField("ds", T.DateType(), False),
    T.StructField("y", T.DoubleType()),
])

HOLIDAYS_SCHEMA = T.StructType([
    T.StructField("holiday", T.StringType(), False),
    T.StructField("ds", T.DateType(), False),
    T.StructField("lower_window", T.IntegerType(), False),
    T.StructField("upper_window", T.IntegerType(), False),
])

ORDER_GRID_SCHEMA = T.StructType([
    T.StructField("p", T.IntegerType(), False),
    T.StructField("d", T.IntegerType(), False),
    T.StructField("q", T.IntegerType(), False),
])

SCHEMAS = {
    "daily_sales": DAILY_SALES_SCHEMA,
    "sales_feed_lines": FEED_LINES_SCHEMA,
    "demand_series": DEMAND_SERIES_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "order_grid": ORDER_GRID_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its declared schema.

    Timestamps in the files carry no time zone, so ``loaded_at`` is read as
    ``timestamp_ntz``.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at any kind of path that Spark can read."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sale rows: the Parquet table or, where there is none, the
    headed CSV file or files at ``daily_sales.csv``, which have no ``loaded_at``."""
    csv = os.path.join(data_dir, "daily_sales.csv")
    if not exists(spark, table_path(data_dir, "daily_sales")) and exists(spark, csv):
        return read_daily_text(spark, csv)
    return read_table(spark, data_dir, "daily_sales")


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_series")


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holidays")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_feed_lines")


def order_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_grid")
