import datetime as dt

from pyspark.sql import functions as F

from salescast.functions.dates import parse_day, season, week_ending
from salescast.operators import history, series, weekly
from tests.helpers import daily_frame

D = dt.date
# The dirty daily rows of the worked example: a null brand, a Sunday, a
# week across the year end, an unparseable date and an all-null price.
ROWS = [
    ("2024-12-23", "A", None, "S1", "C1", "web", "north", "single", 2.0, 0, 1, 100, 10, 10.0),
    ("2024-12-29", "A", "B1", "S1", "C1", "shop", "north", "multi", 4.0, 1, 3, 80, None, 20.0),
    ("2024-12-24", "B", "B1", "S1", "C1", "shop", "south", "single", 5.0, 0, 2, 50, None, 60.0),
    ("2024-12-30", "A", "B1", "S1", "C1", "web", "north", "single", 3.0, 0, 2, 70, 5, 30.0),
    ("2025-01-02", "A", "B1", "S1", "C1", "web", "north", "single", 3.0, 0, 2, 60, 5, 50.0),
    ("not-a-date", "A", "B1", "S1", "C1", "web", "north", "single", 3.0, 0, 2, 60, 5, 99.0),
    ("2024-12-10", "B", "B1", "S1", "C1", "shop", "south", "single", None, 0, 2, 50, 7, 8.0),
]


def test_week_ending_and_season(spark):
    df = spark.createDataFrame([(D(2024, 2, 29),), (D(2024, 12, 29),), (D(2024, 12, 30),)], "d date")
    got = df.select(week_ending(F.col("d")).alias("w"), season(F.month(week_ending(F.col("d")))).alias("s")).collect()
    assert [(r.w, r.s) for r in got] == [(D(2024, 3, 3), "Spring"), (D(2024, 12, 29), "Winter"), (D(2025, 1, 5), "Winter")]


def test_parse_day_is_lenient_about_padding_but_rejects_bad_days(spark):
    texts = ["2024-3-5", "2024-03-05 00:00:00", "2024-02-30", "05/03/2024", "not-a-date", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day(F.col("t"))).collect()]
    assert got == [D(2024, 3, 5), D(2024, 3, 5), None, None, None, None]


def test_rollup_worked_example(spark):
    got = {(r.sku, r.date): r for r in weekly.sku_weekly_rollup(daily_frame(spark, ROWS)).collect()}
    assert set(got) == {("A", D(2024, 12, 29)), ("A", D(2025, 1, 5)), ("B", D(2024, 12, 15)), ("B", D(2024, 12, 29))}
    a = got[("A", D(2024, 12, 29))]
    assert (a.avg_weekly_sales, a.price_unit, a.delivered_qty, a.brand, a.channel) == (15.0, 3.0, 10, "B1", "shop")
    a2 = got[("A", D(2025, 1, 5))]
    assert (a2.avg_weekly_sales, a2.delivered_qty, a2.channel) == (40.0, 10, "web")
    b = got[("B", D(2024, 12, 15))]
    assert (b.avg_weekly_sales, b.price_unit, b.delivered_qty) == (8.0, None, 7)
    b2 = got[("B", D(2024, 12, 29))]
    assert (b2.avg_weekly_sales, b2.delivered_qty) == (60.0, 0)


def test_hierarchy_and_global_worked_example(spark):
    daily = daily_frame(spark, ROWS)
    h = {(r.level, r.member, r.date): r.avg_sales for r in weekly.hierarchy_weekly_averages(daily).collect()}
    assert h[("category", "C1", D(2024, 12, 29))] == 30.0
    assert h[("brand", "B1", D(2024, 12, 29))] == 40.0
    r = weekly.sku_weekly_rollup(daily)
    g = {x.ds: x.y for x in series.global_weekly_series(r).collect()}
    assert g[D(2024, 12, 29)] == 37.5
    kept = series.series_rollup(daily.where(F.col("date") != "not-a-date"))
    dense = {x.ds: x.y for x in series.global_weekly_series_dense(series.global_weekly_series(kept)).collect()}
    assert dense == {D(2024, 12, 15): 8.0, D(2024, 12, 22): None, D(2024, 12, 29): 37.5, D(2025, 1, 5): 30.0}


def test_panel_zero_fill_keeps_rows(spark):
    daily = daily_frame(spark, ROWS)
    panel = weekly.weekly_panel(daily)
    assert panel.count() == 4
    b = panel.where((F.col("sku") == "B") & (F.col("date") == D(2024, 12, 15))).first()
    assert b.price_unit == 0.0 and b.brand == "B1"


def test_exclude_year_keeps_null_and_boundary_days(spark):
    daily = daily_frame(spark, ROWS + [(None, "A", "B1", "S1", "C1", "web", "north", "single", 1.0, 0, 1, 1, 1, 1.0)])
    got = sorted((r.date or "") for r in weekly.exclude_year(daily, 2025).collect())
    assert "2025-01-02" not in got and "2024-12-30" in got and "" in got


def test_lag_features_small_case(spark):
    panel = spark.createDataFrame(
        [("A", D(2024, 1, 7) + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate([10, 20, 30, 40, 50, 60])],
        "sku string, date date, avg_weekly_sales double")
    got = [(r.avg_weekly_sales, r.lag_1, r.lag_4, r.rolling_mean_4)
           for r in history.lag_features(panel).orderBy("date").collect()]
    assert got == [(50.0, 40.0, 10.0, 35.0), (60.0, 50.0, 20.0, 45.0)]


def test_rollup_is_independent_of_partitioning(spark, sf_dir):
    from salescast.sources import tables
    daily = tables.daily_sales(spark, sf_dir)
    a = weekly.sku_weekly_rollup(daily)
    b = weekly.sku_weekly_rollup(daily.repartition(7, "loaded_at"))
    from tests.compare import assert_same, spark_rows
    assert_same(spark_rows(a), spark_rows(b), rel=1e-9)


def test_leak_free_features_ignore_the_rows_own_week(spark):
    from salescast.operators.history import leak_free_lag_features
    base = [("A", D(2024, 1, 7) + dt.timedelta(days=7 * i), float(10 * (i + 1)), "b", "s", "c") for i in range(8)]
    cols = "sku string, date date, avg_weekly_sales double, brand string, segment string, category string"
    avgs = spark.createDataFrame(
        [(lv, m, D(2024, 1, 7) + dt.timedelta(days=7 * i), float(i)) for i in range(8)
         for lv, m in (("category", "c"), ("segment", "s"), ("brand", "b"))],
        "level string, member string, date date, avg_sales double")
    changed = [r if r[1] != D(2024, 2, 18) else r[:2] + (999.0,) + r[3:] for r in base]
    avgs2 = avgs.where(F.col("date") != D(2024, 2, 18))
    def tables(av):
        return {lv: av.where(F.col("level") == lv).select(F.col("member").alias(lv), "date", "avg_sales")
                for lv in ("category", "segment", "brand")}
    a = {r.date: r for r in leak_free_lag_features(spark.createDataFrame(base, cols), tables(avgs)).collect()}
    b = {r.date: r for r in leak_free_lag_features(spark.createDataFrame(changed, cols), tables(avgs2)).collect()}
    day = D(2024, 2, 18)
    assert (a[day].lag_1, a[day].lag_4, a[day].prev_mean_4, a[day].prev_brand_avg) == \
        (b[day].lag_1, b[day].lag_4, b[day].prev_mean_4, b[day].prev_brand_avg)
    assert a[day].prev_mean_4 == 45.0 and a[day].prev_brand_avg == 5.0
