"""Jobs: each takes a session and the folder holding the input tables and
returns the result as a DataFrame. They compose the operators and are the
entry points a scheduler or notebook calls."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.metrics import error_metrics
from salescast.operators import additive, arima, backtest, calendar_features, encoding, history, recurrent, regression, series, weekly
from salescast.session import materialize, publish, run_dir
from salescast.streaming import incremental
from salescast.sources import csv_files, feed_csv, model_store, tables


# ---------------------------------------------------------------- weekly panel

def sku_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales rolled up to one row per SKU and week."""
    return weekly.sku_weekly_rollup(tables.daily_sales(spark, data_dir))


def hierarchy_weekly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily units per week for every category, segment and brand."""
    return weekly.hierarchy_weekly_averages(tables.daily_sales(spark, data_dir))


def build_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled SKU-week panel with hierarchy averages, unwritten."""
    return weekly.weekly_panel(tables.daily_sales(spark, data_dir))


def weekly_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the zero-filled SKU-week panel with hierarchy averages, writes
    it as a Parquet table below the shared folder (replacing any earlier
    one) and returns the written table."""
    return publish(build_weekly_panel(spark, data_dir), "weekly_panel")


def exclude_year_rows(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Daily rows outside ``year`` (null dates kept)."""
    return weekly.exclude_year(tables.daily_sales(spark, data_dir), year)


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week end, year, month and season for every sale day."""
    return weekly.week_calendar(tables.daily_sales(spark, data_dir))


def sku_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU lags, rolling mean and calendar parts on the panel."""
    return history.sku_lag_features(build_weekly_panel(spark, data_dir))


def _panel_and_levels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    daily = tables.daily_sales(spark, data_dir)
    partials = materialize(weekly.hierarchy_partials(daily))
    level_tables = {lv: weekly.level_averages(partials, lv) for lv in weekly.HIERARCHY_LEVELS}
    return weekly.weekly_panel(daily, partials=partials), level_tables


def leak_free_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features that never use the row's own week."""
    return history.leak_free_lag_features(*_panel_and_levels(spark, data_dir))


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU and week: average sales next to the SKU's recent weeks (lags,
    rolling mean) and its brand, segment and category weekly averages; the
    rows every model trains on."""
    return history.modelling_rows(build_weekly_panel(spark, data_dir))


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five panel rows in (sku, date) order."""
    return history.panel_preview(build_weekly_panel(spark, data_dir))


# ---------------------------------------------------------------- series from daily rows

def _series_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_rollup(tables.daily_sales(spark, data_dir))


def global_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global weekly series (mean of SKU weekly means), 2025 excluded."""
    return series.global_weekly_series(_series_rollup(spark, data_dir))


def global_weekly_series_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global series with every week present, gaps null."""
    return series.global_weekly_series_dense(global_weekly_series(spark, data_dir))


def global_regressor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global series with weekly means of the extra regressors."""
    return series.global_regressor_series(_series_rollup(spark, data_dir))


def sku_weekly_series_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU dense weekly series, 2025 excluded."""
    return series.sku_weekly_series_dense(_series_rollup(spark, data_dir))


def hierarchy_node_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly series per category, segment and brand node."""
    return series.hierarchy_node_series(_series_rollup(spark, data_dir))


def sku_sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week input windows with next-week labels per SKU."""
    s = _series_rollup(spark, data_dir).select("sku", "date", "avg_weekly_sales")
    return series.sequence_windows(s, ["sku"], ds="date", y="avg_weekly_sales")


# ---------------------------------------------------------------- demand series

def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks each demand series' first 66% of rows (exact floor) 'train', the rest 'test'."""
    return series.chronological_split(tables.demand_series(spark, data_dir))


def holdout_last_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks each demand series' last 50 rows 'test'."""
    return series.holdout_last(tables.demand_series(spark, data_dir))


def series_differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second differences of every demand series between consecutive rows."""
    return series.differences(tables.demand_series(spark, data_dir))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four preceding values (oldest first) and the next value, per demand series row."""
    return series.sequence_windows(tables.demand_series(spark, data_dir))


def ar1_walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward one-step AR(1)-with-constant forecasts of every eligible demand series."""
    return backtest.ar1_walk_forward(tables.demand_series(spark, data_dir))


def random_walk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward forecasts of ARIMA(0,1,0): the previous actual."""
    return backtest.random_walk_walk_forward(tables.demand_series(spark, data_dir))


def running_mean_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward forecasts of ARIMA(0,0,0): the mean of all earlier actuals."""
    return backtest.running_mean_walk_forward(tables.demand_series(spark, data_dir))


def backtest_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2, MSE, RMSE, MAE and MAPE per series of the AR(1) walk-forward backtest."""
    preds = ar1_walk_forward_backtest(spark, data_dir)
    return backtest.series_metrics(preds, ["series_id"])


def backtest_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and forecast per test week for the three closed-form orders."""
    return backtest.prediction_log(tables.demand_series(spark, data_dir))


def closed_form_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and closed-form order: n, R2, RMSE, MAPE and the lowest-MAPE winner."""
    return backtest.leaderboard(backtest_prediction_log(spark, data_dir))


def ar1_parameter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits AR(1) per series on its training rows, writes the parameters
    as a table below the shared folder and returns the reloaded table."""
    return publish(backtest.ar1_parameters(tables.demand_series(spark, data_dir)), "ar1_parameters")


def series_future_forecast(spark: SparkSession, data_dir: str, weeks: int = 50) -> DataFrame:
    """The weeks after each demand series' end, forecast by the model that won
    its backtest, refitted on the whole series; written as a table."""
    s = tables.demand_series(spark, data_dir)
    board = backtest.leaderboard(backtest.prediction_log(s))
    return publish(backtest.best_model_forecast(s, board, horizon=weeks), "series_future_forecast")


def ar1_residual_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th and 90th percentiles of each series' AR(1) backtest residuals."""
    return backtest.residual_interval(ar1_walk_forward_backtest(spark, data_dir))


def sku_ar1_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(1) walk-forward accuracy of every SKU's weekly series."""
    s = _series_rollup(spark, data_dir).select("sku", F.col("date").alias("ds"), F.col("avg_weekly_sales").alias("y"))
    preds = backtest.ar1_walk_forward(s, ["sku"])
    return backtest.series_metrics(preds, ["sku"], ["n", "r2", "rmse", "mape"])


def brand_ar1_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(1) walk-forward accuracy of every hierarchy node's series."""
    nodes = hierarchy_node_series(spark, data_dir).select("level", "member", "ds", "y")
    preds = backtest.ar1_walk_forward(nodes, ["level", "member"])
    return backtest.series_metrics(preds, ["level", "member"], ["n", "r2", "rmse", "mape"])


def global_ar1_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The AR(1) backtest of the dense global series; an empty week stops
    the job."""
    dense = backtest.global_dense_checked(global_weekly_series_dense(spark, data_dir))
    g = dense.withColumn("_one", F.lit(1))
    return backtest.ar1_walk_forward(g, ["_one"]).select("ds", "step", "y", "yhat")


# ---------------------------------------------------------------- forecast frames and holidays

def forecast_date_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per demand series, its training dates and the next 50 weekly dates."""
    return calendar_features.forecast_date_frame(tables.demand_series(spark, data_dir))


def future_regressor_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast frame of the global series with each regressor at its overall mean."""
    return calendar_features.future_regressor_frame(global_regressor_series(spark, data_dir), series.REGRESSORS)


def holiday_indicator_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which (holiday, day offset) falls exactly on each demand series date."""
    return calendar_features.holiday_indicator_matrix(
        tables.demand_series(spark, data_dir), tables.holidays(spark, data_dir))


def holiday_week_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct effect days of each holiday inside each demand series week."""
    return calendar_features.holiday_week_flags(
        tables.demand_series(spark, data_dir), tables.holidays(spark, data_dir))


# ---------------------------------------------------------------- encoding and scaling

def materialized_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling rows written once as a Parquet table below the shared
    folder and read back, so the fits that follow share one computed input
    and a short lineage."""
    path = os.path.join(run_dir(spark, "modelling_rows"), "rows")
    modelling_rows(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted one-hot vocabulary of the seven categorical features of the modelling rows."""
    return encoding.category_vocabulary(modelling_rows(spark, data_dir))


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based code of every value of the categorical panel columns, in code-point order."""
    return encoding.label_codes(build_weekly_panel(spark, data_dir))


def region_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean indicator per SKU-week and region level, in long form."""
    rollup = materialize(sku_weekly_rollup(spark, data_dir).select("sku", "date", "region"))
    return encoding.dummies_long(rollup, "region", ["sku", "date"])


def numeric_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the eleven numeric features."""
    return encoding.numeric_correlation_matrix(materialized_modelling_rows(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of encoded features, indicators
    included: the table behind a heat map and the pruning."""
    rows = materialized_modelling_rows(spark, data_dir)
    return encoding.feature_correlation_matrix(rows, materialize(encoding.fit_feature_state(rows)))


def correlated_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which encoded features survive pruning at |r| > 0.8 against every earlier feature."""
    state = encoding.fit_feature_state(materialized_modelling_rows(spark, data_dir))
    return state.select("position", "feature", "kept")


def standard_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of every feature kept by the pruning."""
    state = encoding.fit_feature_state(materialized_modelling_rows(spark, data_dir))
    return state.where("kept").select("feature", "mean", F.col("scale").alias("std"))


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact-size 80/20 split of the modelling rows by (sku, date)."""
    weeks = sku_weekly_rollup(spark, data_dir).select("sku", "date")
    place = F.row_number().over(Window.partitionBy("sku").orderBy("date"))
    rows = materialize(weeks.withColumn("place", place).where("place > 4").drop("place"))
    return encoding.random_holdout_split(rows, ["sku", "date"])


def feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the encoder, pruning and scaler on the modelling rows, writes the
    state as a table below the shared folder and returns it reloaded."""
    rows = materialized_modelling_rows(spark, data_dir)
    path = os.path.join(run_dir(spark, "feature_state"), "state")
    encoding.fit_feature_state(rows).write.parquet(path)
    return spark.read.parquet(path)


def processed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed feature table: kept features scaled, then the target;
    keys kept in front so each row stays identifiable."""
    rows = materialized_modelling_rows(spark, data_dir)
    state = encoding.fit_feature_state(rows)
    return encoding.transform_features(rows, state, keys=["sku", "date"])


# ---------------------------------------------------------------- regression

def _split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = materialized_modelling_rows(spark, data_dir)
    marked = encoding.random_holdout_split(rows, ["sku", "date"], keep_columns=True)
    return marked.where(F.col("split") == "train"), marked.where(F.col("split") == "test")


def _demand_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train, test = _split_rows(spark, data_dir)
    saved = model_store.save(spark, regression.fit(train, name), f"panel/{name}", data_dir)
    return regression.predict(saved.load(), test, ["sku", "date"])


def linear_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares test predictions on the seeded holdout."""
    return _demand_model(spark, data_dir, "lin_reg")


def forest_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest test predictions on the seeded holdout."""
    return _demand_model(spark, data_dir, "rf_reg")


def boosted_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees test predictions on the seeded holdout."""
    return _demand_model(spark, data_dir, "xgb_reg")


def regression_model_training(spark: SparkSession, data_dir: str,
                              names: list[str] | None = None) -> DataFrame:
    """Writes the feature table, reads it back, trains every named model on
    one split, saves each as the newest version of its name and reports R2, RMSE and
    MAPE per model. Unknown names are rejected before any fit."""
    names = names or list(regression.MODEL_NAMES)
    regression.check_names(names)
    train, test = _split_rows(spark, data_dir)
    train = train.persist()
    test = test.persist()
    n_train, n_test = train.count(), test.count()
    results = []
    for name in names:
        model = regression.fit(train, name)
        model_store.save(spark, model, f"panel/{name}", data_dir)
        preds = regression.predict(model, test, ["sku", "date"])
        results.append(regression.score(preds).select(
            F.lit(name).alias("model"), F.lit(n_train).cast("bigint").alias("n_train"),
            F.lit(n_test).cast("bigint").alias("n_test"), "r2", "rmse", "mape"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    out = publish(out, "regression_leaderboard")
    train.unpersist()
    test.unpersist()
    return out


COMING_WEEK_FEATURES = ["lag_1", "lag_4", "prev_mean_4", "prev_category_avg", "prev_segment_avg", "prev_brand_avg"]


def next_week_sku_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SKU's average sales in the coming week: least squares on earlier
    weeks' sales, fitted to all weeks that have four before them; written as a
    table."""
    panel, level_tables = _panel_and_levels(spark, data_dir)
    rows = materialize(history.leak_free_lag_features(history.with_coming_week(materialize(panel)), level_tables))
    known = F.col("avg_weekly_sales").isNotNull()  # the panel has no gaps, so only the coming week has no sales
    model = regression.fit(rows.where(known), "lin_reg", COMING_WEEK_FEATURES)
    return publish(model.transform(rows.where(~known)).select("sku", "date", *COMING_WEEK_FEATURES, "prediction"), "next_week_forecast")


# ---------------------------------------------------------------- extract files

def _feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tables.table_path(data_dir, "sales_feed_lines")
    if not tables.exists(spark, path):
        raise feed_csv.FeedInputMissing(f"no extract input at {path}")
    return tables.feed_lines(spark, data_dir)


def feed_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses the extract files into typed daily rows (bad or missing dates
    dropped), writes them as a table below the shared folder and returns the
    written table."""
    rows = feed_csv.parse_feed(_feed_lines(spark, data_dir))
    path = os.path.join(run_dir(spark, "feed_ingest"), "daily")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def extract_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel of the extract files' sales: parsed, rolled up, joined
    with their own category, segment and brand averages, and written as a
    table."""
    daily = feed_csv_ingest(spark, data_dir).withColumn("date", F.col("date").cast("string"))
    return publish(weekly.weekly_panel(daily), "extract_weekly_panel")


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: header check and counts of data lines, kept and dropped rows."""
    return feed_csv.validation_report(_feed_lines(spark, data_dir))


def strict_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series-path read of the extract files; a malformed date fails the job
    when the result is evaluated."""
    return feed_csv.parse_feed_strict(_feed_lines(spark, data_dir))


# ---------------------------------------------------------------- incremental refresh

def weekly_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes a stored weekly SKU table from the daily loads, merging them by
    (sku, week), and returns the stored table after the last load. What each
    load day adds is kept apart, so the table can be read as of any of them."""
    return incremental.refresh(spark, tables.daily_sales(spark, data_dir), run_dir(spark, "weekly_upsert"))


# ---------------------------------------------------------------- recurrent network

def _lstm_run(spark: SparkSession, s: DataFrame, key: list[str], name: str) -> DataFrame:
    """Runs the grouped backtest once, writes predictions and weights as a
    table below the shared folder and returns the prediction rows."""
    path = os.path.join(run_dir(spark, name), "results")
    recurrent.backtest(s, key).write.parquet(path)
    return spark.read.parquet(path)


def lstm_walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per demand series LSTM trained on its first 66% of windows, one-step
    forecasts on the rest; weights are kept in the written results table."""
    res = _lstm_run(spark, tables.demand_series(spark, data_dir), ["series_id"], "lstm_backtest")
    return res.where(F.col("weights").isNull()).select("series_id", "ds", "y", "yhat")


def global_lstm_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The LSTM backtest of the dense global weekly series; an empty week
    stops the job."""
    dense = backtest.global_dense_checked(global_weekly_series_dense(spark, data_dir))
    res = _lstm_run(spark, dense.withColumn("_one", F.lit(1)), ["_one"], "global_lstm")
    return res.where(F.col("weights").isNull()).select("ds", "y", "yhat")


# ---------------------------------------------------------------- additive forecast

def _holiday_effects(spark: SparkSession, data_dir: str) -> additive.Effects:
    return additive.collect_effects(calendar_features.holiday_effect_days(tables.holidays(spark, data_dir)))


def additive_series_forecast(spark: SparkSession, data_dir: str, n_future: int = 50) -> DataFrame:
    """Trend, seasonality and holiday forecast per series on its training
    dates and the next ``n_future`` weeks; the fitted models are written as a
    table."""
    s, key = tables.demand_series(spark, data_dir), ["series_id"]
    effects = _holiday_effects(spark, data_dir)
    models = publish(additive.fit(additive.training_rows(s, key, n_future), effects, key), "additive_models")
    return additive.predict(models, calendar_features.forecast_date_frame(s, key, n_future), effects, key).drop("regressor_effect")


def global_additive_forecast(spark: SparkSession, data_dir: str, regressors: list[str] | None = None, n_future: int = 50) -> DataFrame:
    """Additive forecast of the global weekly series with extra regressors held
    at their means, beside the actual values. Writes the fitted model, and its
    accuracy on the last ``n_future`` weeks."""
    names = series.REGRESSORS if regressors is None else regressors
    one = F.lit("global").alias("series_id")
    weeks = materialize(global_regressor_series(spark, data_dir)).select(one, "*")
    held_out = series.holdout_last(weeks, n_test=n_future).where("split = 'test'").select("ds")
    effects = _holiday_effects(spark, data_dir)
    models = publish(additive.fit(weeks.join(held_out, "ds", "left_anti"), effects, ["series_id"], names), "global_additive_model")
    frame = calendar_features.future_regressor_frame(weeks.drop("series_id"), names, n_future).select(one, "*")
    forecast = materialize(additive.predict(models, frame, effects, ["series_id"], names))
    scored = forecast.join(weeks.join(held_out, "ds").where("y IS NOT NULL").select("ds", "y"), "ds")
    publish(backtest.series_metrics(scored, ["series_id"], ["n", "r2", "mae", "mse"]), "global_additive_accuracy")
    out = forecast.join(frame.select("ds", "is_future"), "ds").join(weeks.select("ds", "y"), "ds", "left")
    return out.select("ds", "is_future", "y", "yhat", "yhat_lower", "yhat_upper", "trend", "yearly", "weekly", "holiday_effect", "regressor_effect")


def additive_forecast_accuracy(spark: SparkSession, data_dir: str, n_future: int = 50) -> DataFrame:
    """Accuracy of the additive forecast on each series' held-out weeks:
    forecasts and actuals paired by date (not by position), then R2, MSE,
    RMSE, MAE and MAPE per series."""
    fc = additive_series_forecast(spark, data_dir, n_future)
    held = series.holdout_last(tables.demand_series(spark, data_dir), n_test=n_future).where(F.col("split") == "test")
    paired = fc.join(held.select("series_id", "ds", "y"), ["series_id", "ds"])
    return backtest.series_metrics(paired, ["series_id"])


def additive_cross_validation(spark: SparkSession, data_dir: str, n_future: int = 50) -> DataFrame:
    """Rolling-origin check of the additive forecast: fitted anew at several
    cutoffs of each demand series, it forecasts the ``n_future`` rows after them.
    Accuracy and the share of actual values within the band go to the table
    ``additive_cross_validation_accuracy``, a row for each step."""
    key = ["series_id", "cutoff"]
    rows = materialize(additive.with_cutoffs(tables.demand_series(spark, data_dir), ["series_id"], n_future))
    effects, held_out = _holiday_effects(spark, data_dir), rows.where("step > 0")
    forecast = additive.predict(additive.fit(rows.where("step <= 0"), effects, key), held_out, effects, key)
    out = publish(held_out.join(forecast, [*key, "ds"]).select(*key, "ds", "step", "y", "yhat", "yhat_lower", "yhat_upper"), "additive_cross_validation")
    within = F.avg(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double"))
    publish(out.groupBy("step").agg(*error_metrics(["r2", "mae", "mse"]), within.alias("within_band")), "additive_cross_validation_accuracy")
    return out


# ---------------------------------------------------------------- ARIMA order search

def _orders(spark: SparkSession, data_dir: str) -> list[tuple[int, int, int]]:
    """The (p, d, q) grid from the order table, in (p, d, q) order. It is a
    parameter of the search: each row is a model fitted to every series."""
    rows = tables.order_grid(spark, data_dir).distinct().orderBy("p", "d", "q").collect()
    return [(r.p, r.d, r.q) for r in rows]


def _searched_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global series and those of every category, segment and brand."""
    return series.hierarchy_node_series(_series_rollup(spark, data_dir), whole=True).select("level", "member", "ds", "y")


def arima_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward MSE of every grid order for the global series and every
    category, segment and brand series."""
    nodes = _searched_series(spark, data_dir)
    path = os.path.join(run_dir(spark, "arima_grid"), "scores")
    arima.grid_scores(nodes, _orders(spark, data_dir), ["level", "member"]).write.parquet(path)
    return spark.read.parquet(path)


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best ARIMA order of the global series and of every category, segment and
    brand series by lowest walk-forward MSE (ties to the first order in (p, d, q) order)."""
    return arima.best_order(arima_grid_scores(spark, data_dir), ["level", "member"])


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per demand series: the smallest differencing order whose augmented
    Dickey-Fuller test (constant, lag by AIC) rejects a unit root at 5%."""
    return arima.differencing_orders(tables.demand_series(spark, data_dir))


def differencing_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same question with a constant-and-trend test and a fixed lag of
    trunc((n - 1)^(1/3)), at most two differences."""
    return arima.differencing_orders(tables.demand_series(spark, data_dir), max_d=2, trend="ct", fixed_lag=True)


# ---------------------------------------------------------------- model comparison

MODEL_ORDER = ["lin_reg", "rf_reg", "xgb_reg", "arima", "lstm"]


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole comparison in one call: the three regressors on the seeded
    SKU-week holdout, and ARIMA(1,0,0) and the LSTM backtested on the dense
    global weekly series; one row per model with its scope, test size, R2,
    RMSE and MAPE, the overall winner by lowest MAPE and the winner within
    each scope (the two scopes predict different targets)."""
    reg = regression_model_training(spark, data_dir).select(
        "model", F.lit("sku_week").alias("scope"), F.col("n_test").alias("n"), "r2", "rmse", "mape")
    ar = backtest.series_metrics(global_ar1_backtest(spark, data_dir).withColumn("model", F.lit("arima")),
                                 ["model"], ["n", "r2", "rmse", "mape"])
    nn = backtest.series_metrics(global_lstm_backtest(spark, data_dir).withColumn("model", F.lit("lstm")),
                                 ["model"], ["n", "r2", "rmse", "mape"])
    glob = ar.unionByName(nn).withColumn("scope", F.lit("global")).select("model", "scope", "n", "r2", "rmse", "mape")
    allm = reg.unionByName(glob)
    rank = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    mape_key = F.when(~F.isnan("mape"), F.col("mape")).asc_nulls_last()
    overall = Window.orderBy(mape_key, rank)
    in_scope = Window.partitionBy("scope").orderBy(mape_key, rank)
    return allm.select("model", "scope", F.col("n").cast("bigint").alias("n"), "r2", "rmse", "mape",
                       (F.row_number().over(overall) == 1).alias("best_overall"),
                       (F.row_number().over(in_scope) == 1).alias("best_in_scope"))


def arima_best_order_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward one-step forecasts of the global series and of every
    category, segment and brand series under its own searched order, with that
    order on each row."""
    nodes = _searched_series(spark, data_dir)
    best = arima_order_search(spark, data_dir)
    preds = arima.backtest_orders(nodes, best, ["level", "member"])
    return preds.join(best.select("level", "member", "p", "d", "q"), ["level", "member"])


def hierarchy_arima_forecast(spark: SparkSession, data_dir: str, weeks: int = 50) -> DataFrame:
    """The next ``weeks`` weeks of the global series and of every category,
    segment and brand series by its searched order, with an 80% band; written
    as a table."""
    best = arima_order_search(spark, data_dir)
    return publish(arima.forecast_orders(_searched_series(spark, data_dir), best, ["level", "member"], weeks), "hierarchy_forecast")


def global_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted value per test week of the global series for
    ARIMA(1,0,0) and the LSTM, in one table for charting and audit."""
    ar = global_ar1_backtest(spark, data_dir).select(F.lit("arima").alias("model"), "ds", "y", "yhat")
    nn = global_lstm_backtest(spark, data_dir).select(F.lit("lstm").alias("model"), "ds", "y", "yhat")
    return ar.unionByName(nn)


def feature_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job end to end: modelling rows, fitted encoding, pruning
    and scaling state (written as a Parquet table), the processed table
    written as headed CSV, and that CSV read back with its declared schema."""
    rows = materialized_modelling_rows(spark, data_dir)
    base = run_dir(spark, "feature_pipeline")
    state_path = os.path.join(base, "state")
    encoding.fit_feature_state(rows).write.parquet(state_path)
    processed = encoding.transform_features(rows, spark.read.parquet(state_path), keys=["sku", "date"])
    csv_path = os.path.join(base, "features_csv")
    csv_files.write_feature_table(processed, csv_path)
    return csv_files.read_feature_table(spark, csv_path, processed.schema)
