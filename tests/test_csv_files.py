import datetime as dt

import pytest
from pyspark.sql import types as T

from salescast.plans import jobs
from salescast.sources import csv_files, feed_csv

# Made-up extract file for the test, with a quoted comma, tokens and a bad date.
TEXT = """sku,date,brand,units_sold,promotion_flag,delivered_qty
P1,2024-3-5,"Ivasco, Ltd",7.0,1,4
P2,2024-02-30,B,3,0,1
P3,NA,B,3,0,1
P4,2024-03-10,null,N/A,1.0,2
"""


def test_read_daily_csv(spark, tmp_path):
    d = tmp_path / "in"
    d.mkdir()
    (d / "a.csv").write_text(TEXT, encoding="utf-8")
    rows = {r.sku: r for r in csv_files.read_daily_csv(spark, str(d)).collect()}
    assert set(rows) == {"P1", "P4"}
    assert rows["P1"].brand == "Ivasco, Ltd" and rows["P1"].date == dt.date(2024, 3, 5)
    assert rows["P4"].brand is None and rows["P4"].units_sold is None and rows["P4"].promotion_flag == 1
    with pytest.raises(feed_csv.FeedInputMissing):
        csv_files.read_daily_csv(spark, str(tmp_path / "nowhere"))
    (tmp_path / "nodate").mkdir()
    (tmp_path / "nodate" / "b.csv").write_text("sku,units_sold\nQ,1\n", encoding="utf-8")
    with pytest.raises(feed_csv.MissingDateColumn):
        csv_files.read_daily_csv(spark, str(tmp_path / "nodate"))


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    # made-up extracts that order, lack and add columns, one with a byte-order mark and carriage returns
    folder = tmp_path / "data" / "daily_sales.csv"
    (folder / "later").mkdir(parents=True)
    (folder / "a.csv").write_text("date,sku,units_sold,brand\n2024-03-04,A,10,x\n2024-03-05,A,20,x\n", encoding="utf-8")
    (folder / "b.csv").write_text("\ufeffbrand,note,units_sold,date,sku\r\n\"y, z\",n,30,2024-03-06,B\r\n\r\n", encoding="utf-8", newline="")
    (folder / "later" / "c.csv").write_text("sku,date\nC,2024-3-7\nC,oops\n", encoding="utf-8")
    rows = csv_files.read_daily_csv(spark, str(folder)).collect()
    assert sorted((r.sku, r.date.day, r.units_sold, r.brand) for r in rows if r.sku != "C") == [("A", 4, 10.0, "x"), ("A", 5, 20.0, "x"), ("B", 6, 30.0, "y, z")]
    assert [(r.date.day, r.units_sold) for r in rows if r.sku == "C"] == [(7, None)]
    weeks = {r.sku: r for r in jobs.sku_weekly_rollup(spark, str(tmp_path / "data")).collect()}
    assert set(weeks) == {"A", "B", "C"} and weeks["A"].avg_weekly_sales == 15.0
    with pytest.raises(Exception, match="malformed date: 'oops'"):
        jobs.global_weekly_series(spark, str(tmp_path / "data")).collect()


def test_only_the_first_block_has_a_header(spark, tmp_path):
    (tmp_path / "big.csv").write_text("sku,date\n" + "".join(f"S{i},2024-03-04\n" for i in range(20000)), encoding="utf-8")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = csv_files.read_daily_csv(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        assert rows.select("sku").distinct().count() == rows.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_feature_table_round_trip(spark, tmp_path):
    schema = T.StructType([T.StructField("sku", T.StringType()), T.StructField("date", T.DateType()),
                           T.StructField("price_unit", T.DoubleType()), T.StructField("avg_weekly_sales", T.DoubleType())])
    df = spark.createDataFrame([("A", dt.date(2024, 1, 7), -1.25, 10.0), ("B, x", dt.date(2024, 1, 14), 0.5, None)], schema)
    path = str(tmp_path / "features")
    csv_files.write_feature_table(df, path)
    back = csv_files.read_feature_table(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_feature_table_is_compressed_in_files_of_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "FEATURE_FILE_ROWS", 400)
    df = spark.range(0, 1000, numPartitions=1).selectExpr("id", "-0.12345678901234567D AS a", "-0.9876543210987654D AS b")
    path = tmp_path / "features"
    csv_files.write_feature_table(df, str(path))
    files = [f for f in path.iterdir() if f.name.startswith("part-")]
    assert len(files) == 3 and sum(f.stat().st_size for f in files) < 10_000
    assert sorted(csv_files.read_feature_table(spark, str(path), df.schema).collect()) == df.collect()


def test_feature_pipeline_writes_scaled_features_as_csv(spark, small_dir):
    table = jobs.feature_pipeline(spark, small_dir).toPandas()
    state = jobs.feature_state(spark, small_dir).where("kept").toPandas()
    assert set(table.columns) == {"sku", "date", "avg_weekly_sales", *state.column}
    varying = state[state.scale > 0].column
    assert (table[varying].mean().abs() < 1e-6).all() and ((table[varying].std(ddof=0) - 1).abs() < 1e-6).all()
    rows = jobs.modelling_rows(spark, small_dir).select("sku", "date", "avg_weekly_sales").toPandas()
    both = table.merge(rows, on=["sku", "date"])
    assert len(both) == len(rows) == len(table) and (both.avg_weekly_sales_x - both.avg_weekly_sales_y).abs().max() < 1e-9
