"""Dates that must stop a job, wherever their row would have gone."""

import numpy as np
import pytest

from pyspark.sql import functions as F
from salescast.operators import series
from salescast.sources import feed_csv


@pytest.mark.parametrize("date, sku", [("2025-02-30", "A"), ("2025/03/04", "A"), ("oops", None)])
def test_global_series_stops_at_a_malformed_date(spark, small_dir, date, sku):
    daily = spark.read.parquet(f"{small_dir}/daily_sales.parquet").limit(20).withColumn("date", F.lit("2024-03-04"))
    odd = daily.limit(1).withColumn("date", F.lit(date)).withColumn("sku", F.lit(sku).cast("string"))
    assert series.global_weekly_series(series.series_rollup(daily)).count() == 1
    with pytest.raises(Exception, match="malformed date"):
        series.global_weekly_series(series.series_rollup(daily.union(odd))).collect()


def test_strict_parse_stops_even_a_count(spark):
    rows = [("f", 1, "date,sku"), ("f", 2, "2024-02-30,A")]
    with pytest.raises(Exception, match="malformed date"):
        feed_csv.parse_feed_strict(spark.createDataFrame(rows, "file_name string, line_no bigint, line string")).count()
