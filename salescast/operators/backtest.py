"""Walk-forward one-step backtests of the closed-form ARIMA orders.

For a test row at position t (t > floor(fraction * n)) each model is refitted
on all earlier actuals and predicts row t:

* ``arima_1_0_0``: AR(1) with a constant, y_i = a + b y_(i-1), ordinary least
  squares over the pairs (y_(i-1), y_i) with i <= t - 1. When the earlier
  values of those pairs are all equal the slope is undefined and the
  forecast is the mean of the pairs' y_i.
* ``arima_0_1_0``: random walk, the previous actual.
* ``arima_0_0_0``: running mean of all earlier actuals.

None of them needs a per-series solver: the AR(1) fit over a growing prefix
is ``regr_slope``/``regr_intercept`` over a frame from the series start to
the previous row, which Spark evaluates incrementally in one sorted pass.
Changing a later actual can never change an earlier forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.metrics import error_metrics
from salescast.operators.series import fraction_cut

MODEL_ORDER = ["arima_1_0_0", "arima_0_1_0", "arima_0_0_0"]
MIN_ROWS = 10


def eligible(series: DataFrame, key: list[str], min_rows: int = MIN_ROWS) -> DataFrame:
    """Series with no null y and at least ``min_rows`` rows, with positions
    and lengths attached."""
    w = Window.partitionBy(*key).orderBy("ds")
    whole = Window.partitionBy(*key)
    return (series
            .withColumn("n", F.count(F.lit(1)).over(whole))
            .withColumn("_nonnull", F.count("y").over(whole))
            .where((F.col("n") == F.col("_nonnull")) & (F.col("n") >= min_rows))
            .withColumn("position", F.row_number().over(w))
            .drop("_nonnull"))


def _forecasts(series: DataFrame, key: list[str], fraction: float) -> DataFrame:
    w = Window.partitionBy(*key).orderBy("ds")
    past = w.rowsBetween(Window.unboundedPreceding, -1)
    x = F.lag("y", 1).over(w)
    rows = eligible(series, key).withColumn("x", x)
    slope = F.regr_slope("y", "x").over(past)
    intercept = F.regr_intercept("y", "x").over(past)
    pair_mean = F.avg(F.when(F.col("x").isNotNull(), F.col("y"))).over(past)
    cut = fraction_cut(F.col("n"), fraction)
    return (rows
            .withColumn("ar1", F.coalesce(intercept + slope * F.col("x"), pair_mean))
            .withColumn("rw", F.col("x"))
            .withColumn("rm", F.avg("y").over(past))
            .where(F.col("position") > cut)
            .withColumn("step", (F.col("position") - cut).cast("int")))


def ar1_walk_forward(series: DataFrame, key: list[str] | None = None, fraction: float = 0.66) -> DataFrame:
    """AR(1)-with-constant walk-forward forecasts ``(key..., ds, step, y, yhat)``."""
    key = key or ["series_id"]
    return _forecasts(series, key, fraction).select(*key, "ds", "step", "y", F.col("ar1").alias("yhat"))


def random_walk_walk_forward(series: DataFrame, key: list[str] | None = None, fraction: float = 0.66) -> DataFrame:
    key = key or ["series_id"]
    return _forecasts(series, key, fraction).select(*key, "ds", "step", "y", F.col("rw").alias("yhat"))


def running_mean_walk_forward(series: DataFrame, key: list[str] | None = None, fraction: float = 0.66) -> DataFrame:
    key = key or ["series_id"]
    return _forecasts(series, key, fraction).select(*key, "ds", "step", "y", F.col("rm").alias("yhat"))


def prediction_log(series: DataFrame, key: list[str] | None = None, fraction: float = 0.66) -> DataFrame:
    """All three closed-form orders in one long table
    ``(model, key..., step, ds, y, yhat)``, computed from a single sorted
    pass over the series."""
    key = key or ["series_id"]
    f = _forecasts(series, key, fraction)
    models = F.array(
        F.struct(F.lit("arima_1_0_0").alias("model"), F.col("ar1").alias("yhat")),
        F.struct(F.lit("arima_0_1_0").alias("model"), F.col("rw").alias("yhat")),
        F.struct(F.lit("arima_0_0_0").alias("model"), F.col("rm").alias("yhat")),
    )
    return (f.select(*key, "step", "ds", "y", F.explode(models).alias("m"))
            .select(F.col("m.model").alias("model"), *key, "step", "ds", "y", F.col("m.yhat").alias("yhat")))


def series_metrics(predictions: DataFrame, key: list[str], names: list[str] | None = None) -> DataFrame:
    """Error metrics per key over ``(y, yhat)`` rows."""
    return predictions.groupBy(*key).agg(*error_metrics(names))


def leaderboard(predictions: DataFrame, key: list[str] | None = None,
                model_order: list[str] | None = None) -> DataFrame:
    """Per series and model: n, r2, rmse and mape, and ``is_best`` on the
    lowest-MAPE model (ties to the earlier model in ``model_order``; NaN
    never wins)."""
    key = key or ["series_id"]
    model_order = model_order or MODEL_ORDER
    rank_of = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    scored = predictions.groupBy(*key, "model").agg(*error_metrics(["n", "r2", "rmse", "mape"]))
    best = Window.partitionBy(*key).orderBy(
        F.when(~F.isnan("mape"), F.col("mape")).asc_nulls_last(), rank_of, F.col("model"))
    return scored.withColumn("is_best", F.row_number().over(best) == 1).select(
        *key, "model", "n", "r2", "rmse", "mape", "is_best")


def ar1_parameters(series: DataFrame, key: list[str] | None = None, fraction: float = 0.66) -> DataFrame:
    """One AR(1)-with-constant fit per eligible series on its first
    floor(fraction * n) rows: ``(key..., n_train, intercept, slope, last_y)``.
    A constant predictor gives slope 0 and the pairs' mean as intercept."""
    key = key or ["series_id"]
    w = Window.partitionBy(*key).orderBy("ds")
    rows = (eligible(series, key)
            .withColumn("x", F.lag("y", 1).over(w))
            .withColumn("n_train", fraction_cut(F.col("n"), fraction))
            .where(F.col("position") <= F.col("n_train")))
    fit = rows.groupBy(*key).agg(
        F.first("n_train").alias("n_train"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
        F.avg(F.when(F.col("x").isNotNull(), F.col("y"))).alias("_pair_mean"),
        F.max_by("y", "position").alias("last_y"),
    )
    return fit.select(
        *key, F.col("n_train").cast("int").alias("n_train"),
        F.when(F.col("_slope").isNull(), F.col("_pair_mean")).otherwise(F.col("_intercept")).alias("intercept"),
        F.coalesce(F.col("_slope"), F.lit(0.0)).alias("slope"),
        "last_y")


def ar1_forecast(params: DataFrame, key: list[str] | None = None, horizon: int = 1) -> DataFrame:
    """Recursive h-step forecasts from a stored parameter table:
    ``(key..., h, yhat)`` with y_(k+1) = intercept + slope * y_k from
    ``last_y``."""
    key = key or ["series_id"]
    path = F.expr(
        "aggregate(sequence(1, {h}), array(last_y), "
        "(acc, i) -> concat(acc, array(intercept + slope * element_at(acc, -1))))".format(h=horizon))
    return (params.select(*key, F.posexplode(F.slice(path, 2, horizon)).alias("_i", "yhat"))
            .select(*key, (F.col("_i") + 1).alias("h"), "yhat"))


def best_model_forecast(series: DataFrame, board: DataFrame, key: list[str] | None = None, horizon: int = 50) -> DataFrame:
    """``(key..., ds, step, model, yhat)``: the ``horizon`` weeks after each
    series' end, by the model that ``board`` marks as its best, refitted on the
    whole series. All three orders are the recursion a + b y: a random walk has
    a = 0 and b = 1, a mean has b = 0."""
    key = key or ["series_id"]
    whole = series.groupBy(*key).agg(F.max("ds").alias("last_ds"), F.avg("y").alias("mean_y"))
    fits = ar1_parameters(series, key, fraction=1.0).join(whole, key)
    best = board.where("is_best").select(*key, "model").join(fits, key)
    ar, walk = F.col("model") == "arima_1_0_0", F.col("model") == "arima_0_1_0"
    params = (best.withColumn("slope", F.when(ar, F.col("slope")).when(walk, 1.0).otherwise(0.0))
              .withColumn("intercept", F.when(ar, F.col("intercept")).when(walk, 0.0).otherwise(F.col("mean_y"))))
    return ar1_forecast(params, [*key, "last_ds", "model"], horizon).select(
        *key, F.date_add("last_ds", (7 * F.col("h")).cast("int")).alias("ds"), F.col("h").alias("step"), "model", "yhat")


def residual_interval(predictions: DataFrame, key: list[str] | None = None,
                      lower: float = 0.1, upper: float = 0.9, accuracy: int = 10000) -> DataFrame:
    """Approximate residual quantiles per series, a forecast band of
    ``[yhat + resid_p10, yhat + resid_p90]``. ``percentile_approx`` keeps a
    bounded summary per group and always returns an observed residual."""
    key = key or ["series_id"]
    e = F.col("y") - F.col("yhat")
    q = F.percentile_approx(e, [lower, upper], accuracy)
    return predictions.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *key, "n", F.col("_q")[0].alias("resid_p10"), F.col("_q")[1].alias("resid_p90"))


def global_dense_checked(dense: DataFrame) -> DataFrame:
    """Stops the job with an error naming the first empty week when the
    dense global series has a gap; otherwise returns it unchanged."""
    return dense.withColumn(
        "y", F.when(F.col("y").isNull(),
                    F.raise_error(F.concat(F.lit("empty week in global series: "), F.col("ds").cast("string"))))
        .otherwise(F.col("y")).cast("double"))
