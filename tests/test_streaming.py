import os

from pyspark.sql import functions as F

from salescast.operators import weekly
from salescast.sources import feed_csv, tables
from salescast.streaming import feed_stream
from tests.compare import assert_same, spark_rows


def _stage_daily(spark, small_dir, dest, n=4):
    daily = tables.daily_sales(spark, small_dir)
    ranked = daily.withColumn("_k", F.ntile(n).over(__import__("pyspark.sql").sql.Window.orderBy("loaded_at")))
    dirs = []
    for i in range(1, n + 1):
        d = os.path.join(dest, f"load-{i}")
        ranked.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(d)
        dirs.append(d)
    return dirs


def test_feed_stream_each_line_once_across_restarts(spark, small_dir, tmp_path):
    lines = tables.feed_lines(spark, small_dir)
    src = str(tmp_path / "src")
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    for i, name in enumerate(reversed(names)):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
        feed_stream.start(spark, src + "/*", table, ck, max_files_per_trigger=1).awaitTermination()
    got = feed_stream.read_table(spark, table)
    want = feed_csv.parse_feed(lines).select(*feed_stream.COLUMNS)
    assert_same(spark_rows(got), spark_rows(want), rel=0)


def test_feed_stream_waits_for_a_late_header(spark, tmp_path):
    # a made-up extract file whose header comes last
    lines = [("f.csv", 1, "units_sold,date,sku"), ("f.csv", 2, "5,2024-03-04,A"), ("f.csv", 3, "6,2024-03-05,B"), ("bad.csv", 1, "sku"), ("bad.csv", 2, "C")]
    src, table, ck = (str(tmp_path / n) for n in ("src", "table", "ck"))
    seen = []
    for part in ([lines[1]], [lines[2], *lines[3:]], [lines[0]]):
        spark.createDataFrame(part, "file_name string, line_no bigint, line string").write.mode("append").parquet(src)
        feed_stream.start(spark, src, table, ck).awaitTermination()
        seen.append(sorted((r.sku, r.units_sold) for r in feed_stream.read_table(spark, table).collect()))
    assert seen == [[], [], [("A", 5.0), ("B", 6.0)]]


def test_feed_stream_spreads_the_lines_of_one_file(spark, tmp_path):
    src, table, ck = (str(tmp_path / n) for n in ("src", "table", "ck"))
    line = "CASE id WHEN 1 THEN 'date,sku,units_sold' ELSE concat('2024-03-04,S', id, ',5') END AS line"
    spark.range(1, 1001, numPartitions=1).selectExpr("'f.csv' AS file_name", "id AS line_no", line).write.parquet(src)
    feed_stream.start(spark, src, table, ck).awaitTermination()
    daily = spark.read.parquet(os.path.join(table, "daily"))
    per_file = [r[0] for r in daily.groupBy(F.input_file_name()).count().select("count").collect()]
    assert sum(per_file) == 999 and len(per_file) > 1 and max(per_file) < 600
