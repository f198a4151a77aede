import datetime as dt
import os

import numpy as np

from salescast.operators import backtest
from salescast.plans import jobs
from salescast.session import publish, published
from salescast.sources import tables
from tests.compare import assert_same, spark_rows
from tests.helpers import DAILY_COLUMNS, series_frame


def test_readers_see_the_newest_version(spark):
    first = publish(spark.range(3), "versions_test")
    publish(spark.range(5), "versions_test")
    assert published(spark, "versions_test").count() == 5 and first.count() == 3


def test_best_model_is_refitted_on_the_whole_series(spark):
    rng = np.random.default_rng(1)
    y = {"ar": [10.0], "walk": list(rng.normal(size=12).cumsum()), "mean": list(rng.normal(size=12)), "flat": [4.0] * 12}
    for _ in range(11):
        y["ar"].append(3 + 0.6 * y["ar"][-1] + rng.normal())
    series = series_frame(spark, y["ar"], "ar")
    for name in ("walk", "mean", "flat"):
        series = series.unionByName(series_frame(spark, y[name], name))
    models = {"ar": "arima_1_0_0", "walk": "arima_0_1_0", "mean": "arima_0_0_0", "flat": "arima_1_0_0"}
    board = spark.createDataFrame([(k, m, True) for k, m in models.items()] + [("ar", "arima_0_0_0", False)], "series_id string, model string, is_best boolean")
    found = {(r.series_id, r.step): r for r in backtest.best_model_forecast(series, board, horizon=3).collect()}
    assert len(found) == 12 and found["ar", 2].ds == dt.date(2020, 1, 5) + dt.timedelta(days=7 * 13)
    b, a = np.polyfit(y["ar"][:-1], y["ar"][1:], 1)
    want = y["ar"][-1]
    for step in (1, 2, 3):
        want = a + b * want
        assert np.isclose(found["ar", step].yhat, want)
        assert np.isclose(found["walk", step].yhat, y["walk"][-1]) and np.isclose(found["mean", step].yhat, np.mean(y["mean"]))
        assert found["flat", step].yhat == 4.0


def test_coming_week_is_forecast_from_earlier_weeks(spark, small_dir):
    found = {r.sku: r for r in jobs.next_week_sku_forecast(spark, small_dir).collect()}
    panel = {}
    for r in jobs.weekly_panel_build(spark, small_dir).orderBy("date").collect():
        panel.setdefault(r.sku, []).append(r)
    assert set(found) == {sku for sku, rows in panel.items() if len(rows) >= 4}
    latest = max(rows[-1].date for rows in panel.values())
    train = jobs.leak_free_lag_features(spark, small_dir).toPandas()
    x = np.column_stack([np.ones(len(train)), train[jobs.COMING_WEEK_FEATURES].astype(float)])
    weights = np.linalg.lstsq(x, train.avg_weekly_sales.to_numpy(), rcond=None)[0]
    for sku, r in found.items():
        last = [p.avg_weekly_sales for p in panel[sku][-4:]]
        assert r.date == latest + dt.timedelta(days=7) and (r.lag_1, r.lag_4) == (last[-1], last[0]) and np.isclose(r.prev_mean_4, np.mean(last))
        assert np.isclose(r.prediction, weights @ [1.0, *[r[c] for c in jobs.COMING_WEEK_FEATURES]], atol=1e-6)


def test_extracts_give_the_panel_of_their_rows(spark, small_dir, tmp_path):
    daily = tables.daily_sales(spark, small_dir).where("sku < 'P00-000004' AND pack_type NOT LIKE '%,%'").limit(300).collect()
    lines = []
    for number, part in enumerate((daily[:120], daily[120:])):
        names = [c for c in DAILY_COLUMNS if c != "loaded_at"][:: 1 if number else -1]
        texts = [",".join(names)] + [",".join("" if v is None or v != v else str(v) for v in row) for row in ([r[c] for c in names] for r in part)]
        lines += [(f"f{number}.csv", i + 1, t) for i, t in enumerate(texts)]
    folder = str(tmp_path)
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(os.path.join(folder, "sales_feed_lines.parquet"))
    spark.createDataFrame(daily, tables.DAILY_SALES_SCHEMA).write.parquet(os.path.join(folder, "daily_sales.parquet"))
    assert_same(spark_rows(jobs.extract_weekly_panel(spark, folder)), spark_rows(jobs.weekly_panel_build(spark, folder)))
