import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from salescast.operators import additive, calendar_features
from salescast.plans import jobs
from salescast.session import published


def test_components_recover_trend_break_wave_and_holidays(spark):
    n = 208
    start = dt.date(2019, 1, 6)
    ds = [start + dt.timedelta(days=7 * i) for i in range(n)]
    t = np.arange(n)
    trend = 100 + 0.5 * t + np.where(t > 120, 1.0 * (t - 120), 0.0)
    wave = 8 * np.sin(2 * np.pi * np.array([(d - additive.EPOCH).days for d in ds]) / 365.25)
    spikes = {ds[i] for i in range(10, n, 52)}
    y = trend + wave + np.array([30.0 if d in spikes else 0.0 for d in ds])
    s = spark.createDataFrame([("s", d, float(v)) for d, v in zip(ds, y)], "series_id string, ds date, y double")
    hol = spark.createDataFrame([("spike", d, 0, 0) for d in sorted(spikes)] + [("spike", ds[-20], 0, 0)],
                                "holiday string, ds date, lower_window int, upper_window int")
    frame = calendar_features.forecast_date_frame(s, n_future=50)
    effects = additive.collect_effects(calendar_features.holiday_effect_days(hol))
    key = ["series_id"]
    out = additive.predict(additive.fit(additive.training_rows(s, key), effects, key), frame, effects, key).toPandas()
    total = out.trend + out.yearly + out.weekly + out.holiday_effect
    assert np.allclose(total, out.yhat)
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()
    fit = out[out.ds.isin(ds[:n - 50])]
    assert np.sqrt(np.mean((fit.yhat.to_numpy() - y[:n - 50]) ** 2)) < 5
    no_hol = out[~out.ds.isin(spikes) & (out.ds != ds[-20])]
    assert np.allclose(no_hol.holiday_effect, 0.0)
    assert out[out.ds.isin(spikes)].holiday_effect.mean() > 15
    assert len(out) == (n - 50) + 50


def test_band_covers_most_weeks_and_regressors_count():
    start, n, ahead = dt.date(2019, 1, 6), 150, 50
    ds = np.array([start + dt.timedelta(days=7 * i) for i in range(n + ahead)])
    inside = []  # made-up series whose trend changes as often and as much as the model expects
    for seed in range(30):
        rng = np.random.default_rng(seed)
        slope = 0.3 + np.cumsum(np.where(rng.random(n + ahead) < 0.2, rng.laplace(0, 0.07, n + ahead), 0.0))
        price = rng.normal(5, 1, (n + ahead, 1))
        y = 100 + np.cumsum(slope) + 3 * (price[:, 0] - 5) + rng.normal(0, 4, n + ahead)
        model = additive.fit_one(ds[:n], y[:n], {}, price[:n])
        out = additive.predict_one(model, ds[n:], {}, price[n:])
        inside.append(((out.yhat_lower <= y[n:]) & (y[n:] <= out.yhat_upper)).mean())
        assert np.corrcoef(out.regressor_effect, price[n:, 0])[0, 1] > 0.99
        assert np.allclose(out.trend + out.yearly + out.weekly + out.holiday_effect + out.regressor_effect, out.yhat)
    assert 0.65 < np.mean(inside) < 0.95


def test_global_forecast_with_and_without_regressors(spark, small_dir):
    some = jobs.global_additive_forecast(spark, small_dir).toPandas()
    assert some.regressor_effect.std() < 1e-9 and some.is_future.sum() == 50 and some.ds.is_unique
    assert published(spark, "global_additive_accuracy").count() == 1
    none = jobs.global_additive_forecast(spark, small_dir, regressors=[]).toPandas()
    assert (none.regressor_effect == 0).all() and len(none) == len(some)


def test_lasso_meets_the_conditions_of_a_minimum():
    rng = np.random.default_rng(8)
    for _ in range(50):
        t = np.linspace(0, 1, 90)[:, None]
        X = np.maximum(t - np.linspace(0, 0.8, 25), 0)  # hinges next to each other are nearly equal
        y = X @ (rng.laplace(0, 3, 25) * (rng.random(25) < 0.3)) + rng.normal(0, 0.1, 90)
        x = additive.lasso(X.T @ X * 100, X.T @ y * 100, 20.0, rng.normal(size=25) * (rng.random(25) < 0.5))
        pull = X.T @ (y - X @ x) * 100
        assert np.abs(pull).max() <= 20.0 * (1 + 1e-6)
        assert np.allclose(pull[x != 0], 20.0 * np.sign(x[x != 0]), rtol=1e-5)


def test_cross_validation(spark, small_dir):
    out = jobs.additive_cross_validation(spark, small_dir).toPandas()
    series = spark.read.parquet(f"{small_dir}/demand_series.parquet").toPandas().sort_values("ds")
    whole = {k: g.reset_index(drop=True) for k, g in series.groupby("series_id") if len(g) >= 200 and g.y.notna().all()}
    want = {(k, g.ds[c - 1], g.ds[c - 1 + i], i) for k, g in whole.items() for c in range(len(g) - 50, 149, -25) for i in range(1, 51)}
    assert set(zip(out.series_id, out.cutoff, out.ds, out.step, strict=True)) == want and len(out) == len(want)
    last = jobs.additive_series_forecast(spark, small_dir).toPandas().merge(out[out.groupby("series_id").cutoff.transform("max") == out.cutoff], on=["series_id", "ds"])
    assert len(last) and np.allclose(last.yhat_x, last.yhat_y)
    assert published(spark, "additive_cross_validation_accuracy").count() == 50


def test_band_holds_four_of_five_held_out_weeks(spark, sf_dir):
    forecast = jobs.additive_series_forecast(spark, sf_dir)
    actual = spark.read.parquet(f"{sf_dir}/demand_series.parquet").select("series_id", "ds", "y")
    ahead = forecast.join(actual, ["series_id", "ds"]).join(forecast.groupBy("series_id").agg(F.max("ds").alias("end")), "series_id").where("ds > date_sub(end, 350)")
    share = ahead.agg(F.avg(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double"))).first()[0]
    assert 0.75 <= share <= 0.85


def test_accuracy_pairs_forecasts_and_actuals_by_date(spark, small_dir):
    got = {r.series_id: r for r in jobs.additive_forecast_accuracy(spark, small_dir).collect()}
    series = spark.read.parquet(f"{small_dir}/demand_series.parquet").toPandas().sort_values("ds")
    forecast = jobs.additive_series_forecast(spark, small_dir).toPandas().set_index(["series_id", "ds"]).yhat
    held_out = series.groupby("series_id").tail(50).set_index(["series_id", "ds"]).y
    both = held_out.to_frame().join(forecast, how="inner").reset_index()
    assert set(got) == set(both.series_id)
    for k, g in both.groupby("series_id"):
        assert got[k].n == len(g) and np.isclose(got[k].mae, (g.y - g.yhat).abs().mean()) and np.isclose(got[k].mse, ((g.y - g.yhat) ** 2).mean())
