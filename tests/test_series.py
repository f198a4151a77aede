import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from salescast.operators import backtest, series
from tests.helpers import series_frame


def test_differences_and_windows_small_case(spark):
    s = series_frame(spark, [10, 20, 30, 40, 50, 60])
    w = [(r.features, r.label) for r in series.sequence_windows(s).orderBy("ds").collect()]
    assert w == [([10.0, 20.0, 30.0, 40.0], 50.0), ([20.0, 30.0, 40.0, 50.0], 60.0)]
    s2 = series_frame(spark, [1, 4, 9, None, 25])
    d = {(r.d, r.ds): r.value for r in series.differences(s2).collect()}
    start = dt.date(2020, 1, 5)
    assert d[(1, start + dt.timedelta(days=7))] == 3.0
    assert d[(2, start + dt.timedelta(days=14))] == 2.0
    assert d[(1, start + dt.timedelta(days=21))] is None
    assert len([k for k in d if k[0] == 2]) == 3


def test_chronological_split_uses_exact_floor(spark):
    for n, n_train in [(10, 6), (50, 33), (357, 235), (100, 66)]:
        s = series_frame(spark, list(range(n)))
        got = series.chronological_split(s).where(F.col("split") == "train").count()
        assert got == n_train, (n, got)


def test_holdout_last(spark):
    s = series_frame(spark, list(range(60)))
    assert series.holdout_last(s, n_test=50).where(F.col("split") == "test").count() == 50
    assert series.holdout_last(series_frame(spark, list(range(30))), n_test=50).where(F.col("split") == "train").count() == 0


def _brute_ar1(y, fraction=0.66):
    n = len(y)
    cut = (n * 66) // 100
    out = []
    for t in range(cut + 1, n + 1):  # 1-based test position
        x = np.array(y[:t - 2])
        z = np.array(y[1:t - 1])
        if len(x) == 0 or np.all(x == x[0]):
            pred = float(np.mean(z)) if len(z) else None
        else:
            b = np.cov(x, z, bias=True)[0, 1] / np.var(x)
            a = z.mean() - b * x.mean()
            pred = a + b * y[t - 2]
        out.append(pred)
    return out


def test_ar1_walk_forward_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    ys = {"ar": [0.0], "flat": [5.0] * 30, "short": [float(v) for v in range(9)], "gap": [1.0] * 12}
    for _ in range(59):
        ys["ar"].append(2 + 0.7 * ys["ar"][-1] + rng.normal())
    ys["gap"][5] = None
    rows = [(k, dt.date(2020, 1, 5) + dt.timedelta(days=7 * i), None if v is None else float(v)) for k, vals in ys.items() for i, v in enumerate(vals)]
    s = spark.createDataFrame(rows, "series_id string, ds date, y double")
    got = {}
    for r in backtest.ar1_walk_forward(s).orderBy("series_id", "step").collect():
        got.setdefault(r.series_id, []).append(r.yhat)
    assert set(got) == {"ar", "flat"}
    for k in got:
        assert np.allclose(got[k], _brute_ar1(ys[k]), rtol=1e-9, atol=1e-9)


def test_forecast_never_depends_on_later_actuals(spark):
    rng = np.random.default_rng(3)
    y = list(rng.normal(size=40).cumsum())
    a = backtest.prediction_log(series_frame(spark, y)).orderBy("model", "step").collect()
    y2 = y[:-1] + [1e6]
    b = backtest.prediction_log(series_frame(spark, y2)).orderBy("model", "step").collect()
    assert [r.yhat for r in a] == [r.yhat for r in b]


def test_parameter_store_reload_gives_same_forecasts(spark, tmp_path):
    rng = np.random.default_rng(5)
    y = [0.0]
    for _ in range(49):
        y.append(1 + 0.5 * y[-1] + rng.normal())
    params = backtest.ar1_parameters(series_frame(spark, y))
    path = str(tmp_path / "params")
    params.write.mode("overwrite").parquet(path)
    again = spark.read.parquet(path)
    f1 = [r.yhat for r in backtest.ar1_forecast(params, horizon=3).orderBy("h").collect()]
    f2 = [r.yhat for r in backtest.ar1_forecast(again, horizon=3).orderBy("h").collect()]
    assert f1 == f2
    p = params.first()
    assert p.n_train == 33 and f1[0] == p.intercept + p.slope * p.last_y


def test_residual_interval_bounds(spark):
    rng = np.random.default_rng(11)
    rows = [("s", i, float(v), 0.0) for i, v in enumerate(rng.normal(size=200))]
    df = spark.createDataFrame(rows, "series_id string, step int, y double, yhat double")
    r = backtest.residual_interval(df).first()
    e = np.sort([x[2] for x in rows])
    rank10 = np.searchsorted(e, r.resid_p10) + 1
    rank90 = np.searchsorted(e, r.resid_p90) + 1
    assert abs(rank10 - 20) <= 0.01 * 200 + 1 and abs(rank90 - 180) <= 0.01 * 200 + 1
    assert r.resid_p10 <= r.resid_p90


def test_leaderboard_tie_goes_to_earlier_model(spark):
    rows = [(m, "s", 1, dt.date(2020, 1, 5), 10.0, 11.0) for m in ["arima_0_0_0", "arima_0_1_0", "arima_1_0_0"]]
    df = spark.createDataFrame(rows, "model string, series_id string, step int, ds date, y double, yhat double")
    best = [r.model for r in backtest.leaderboard(df).where("is_best").collect()]
    assert best == ["arima_1_0_0"]


def test_global_backtest_stops_on_an_empty_week(spark):
    import pytest
    dense = spark.createDataFrame([(dt.date(2024, 1, 7), 1.0), (dt.date(2024, 1, 14), None)], "ds date, y double")
    with pytest.raises(Exception, match="empty week in global series: 2024-01-14"):
        backtest.global_dense_checked(dense).collect()


def test_holiday_expansion_and_week_flags(spark):
    from salescast.operators import calendar_features
    # made-up holidays: a repeated row and a window spanning a week boundary
    hol = spark.createDataFrame(
        [("fair", dt.date(2024, 1, 6), -1, 2), ("fair", dt.date(2024, 1, 6), -1, 2), ("feast", dt.date(2024, 1, 14), 0, 0)],
        "holiday string, ds date, lower_window int, upper_window int")
    s = spark.createDataFrame([("s", dt.date(2024, 1, 7), 1.0), ("s", dt.date(2024, 1, 14), 2.0)],
                              "series_id string, ds date, y double")
    exact = sorted((r.ds, r.holiday, r.offset) for r in calendar_features.holiday_indicator_matrix(s, hol).collect())
    assert exact == [(dt.date(2024, 1, 7), "fair", 1), (dt.date(2024, 1, 14), "feast", 0)]
    weeks = sorted((r.ds, r.holiday, r.days) for r in calendar_features.holiday_week_flags(s, hol).collect())
    assert weeks == [(dt.date(2024, 1, 7), "fair", 3), (dt.date(2024, 1, 14), "fair", 1), (dt.date(2024, 1, 14), "feast", 1)]
