"""Additive forecasts per series: piecewise-linear trend + Fourier
seasonality + holiday effects, fitted by penalised least squares.

For each eligible series (no null y, more than the held-out count of rows)
the training rows are all but the last ``n_future``. Following the additive
model of Taylor and Letham (2018):

* time is scaled to [0, 1] over the training span and y by its largest
  absolute training value;
* the trend is ``m + k t + sum_j delta_j (t - s_j)+`` with 25 candidate
  changepoints s_j spread over the first 80% of training rows; a Laplace
  prior of scale 0.05 on delta becomes an L1 penalty;
* yearly terms (Fourier order 10, period 365.25 days) are used when the
  training span reaches 730 days; weekly terms have order 3; every
  (holiday, offset) effect day gets an indicator; all of these carry a
  Gaussian prior of scale 10 (an L2 penalty), and k and m one of scale 5;
* the noise scale is re-estimated from the residuals between passes.

The fit is a small dense problem per series (rows = weeks), solved in NumPy
inside ``applyInPandas``: the terms with a Gaussian prior follow from the trend
changes, which are left as a lasso problem in 25 unknowns.
Extra regressors enter as one linear term each, standardised on the training
rows. ``fit`` returns the models as a table, from which ``predict`` forecasts.

Outputs are in the original scale, and their parts add up to yhat. The 80% band
covers single weeks: noise, and beyond the training rows an uncertainty of the
trend that widens with the distance, from its slope's posterior variance and
from changes as frequent and as large as those found so far. Real series change
more than that, so the band is widened by what it missed of the last
``HOLD_OUTS`` times ``HELD_OUT`` training rows, forecast from the rows before.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.session import spread_groups

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONALITY_SCALE = 10.0
HOLIDAY_SCALE = 10.0
REGRESSOR_SCALE = 10.0
TREND_SCALE = 5.0
YEARLY_ORDER = 10
WEEKLY_ORDER = 3
Z80 = 1.2815515655446004
EPOCH = dt.date(1970, 1, 1)
# Rows that a rolling hold-out forecasts, how many of them widen the band, and the fewest rows that they are forecast from.
HELD_OUT, HOLD_OUTS, LEAST_ROWS = 50, 2, 60


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for i in range(1, order + 1):
        x = 2.0 * np.pi * i * days / period
        cols += [np.sin(x), np.cos(x)]
    return np.stack(cols, axis=1) if cols else np.zeros((len(days), 0))


def changepoints(t_train: np.ndarray, n: int = N_CHANGEPOINTS, span: float = CHANGEPOINT_RANGE) -> np.ndarray:
    hist = int(np.floor(len(t_train) * span))
    n = min(n, max(hist - 1, 0))
    if n <= 0:
        return np.zeros(0)
    idx = np.linspace(0, hist - 1, n + 1).round().astype(int)
    return t_train[idx[1:]]


def design(days: np.ndarray, t: np.ndarray, cps: np.ndarray, yearly: bool,
           holiday_cols: np.ndarray, extra: np.ndarray) -> tuple[np.ndarray, dict[str, slice], np.ndarray, np.ndarray]:
    """Design matrix, the column block of each component, the prior
    precision per column (0 for the L1 block) and the L1 mask."""
    blocks = [("base", np.stack([np.ones_like(t), t], axis=1)),
              ("delta", np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((len(t), 0))),
              ("yearly", fourier(days, 365.25, YEARLY_ORDER) if yearly else np.zeros((len(t), 0))),
              ("weekly", fourier(days, 7.0, WEEKLY_ORDER)),
              ("holiday", holiday_cols), ("regressor", extra)]
    scales = {"base": TREND_SCALE, "delta": None, "yearly": SEASONALITY_SCALE,
              "weekly": SEASONALITY_SCALE, "holiday": HOLIDAY_SCALE, "regressor": REGRESSOR_SCALE}
    X = np.concatenate([b for _, b in blocks], axis=1)
    where, prec, l1 = {}, [], []
    pos = 0
    for name, b in blocks:
        where[name] = slice(pos, pos + b.shape[1])
        pos += b.shape[1]
        s = scales[name]
        prec += [0.0 if s is None else 1.0 / s ** 2] * b.shape[1]
        l1 += [s is None] * b.shape[1]
    return X, where, np.array(prec), np.array(l1, dtype=bool)


def lasso(A: np.ndarray, b: np.ndarray, penalty: float, start: np.ndarray) -> np.ndarray:
    """The minimum of x A x / 2 - b x + penalty |x|. With every unknown's sign
    settled, or the unknown 0, it solves a linear system; on the way there the
    first to change its sign stays at 0, and from there the one that pulls
    hardest is let go."""
    x, sign = start.copy(), np.sign(start)
    A = A + np.eye(len(A)) * 1e-12 * np.trace(A)
    for _ in range(40 * len(x)):
        on = np.flatnonzero(sign)
        goal = np.zeros(len(x))
        goal[on] = np.linalg.solve(A[np.ix_(on, on)], b[on] - penalty * sign[on])
        turned = on[sign[on] * goal[on] <= 0]
        if len(turned):
            share = x[turned] / (x[turned] - goal[turned] + 1e-300 * sign[turned])
            first = int(share.argmin())
            x += share[first] * (goal - x)
            x[turned[first]] = sign[turned[first]] = 0.0
            continue
        x, pull = goal, b - A @ goal
        pull[on] = 0.0
        hardest = int(np.abs(pull).argmax()) if len(x) else 0
        if not len(x) or abs(pull[hardest]) <= penalty * (1 + 1e-9):
            break
        sign[hardest] = np.sign(pull[hardest])
    return x


def fit_map(X: np.ndarray, y: np.ndarray, prec: np.ndarray, l1: np.ndarray, passes: int = 3) -> tuple[np.ndarray, float]:
    """MAP coefficients under Gaussian noise, L2 priors (``prec``) and a
    Laplace prior on the ``l1`` columns; sigma is re-estimated from the
    residuals between passes."""
    xtx, xty = X.T @ X, X.T @ y
    beta = np.linalg.lstsq(xtx + np.diag(prec + 1e-6), xty, rcond=None)[0]
    sigma = max(float(np.std(y - X @ beta)), 1e-3)
    for _ in range(passes):
        H, g = xtx / sigma ** 2 + np.diag(prec), xty / sigma ** 2
        # the other terms at their best are linear in the trend changes
        others = np.linalg.solve(H[~l1][:, ~l1], np.column_stack([H[~l1][:, l1], g[~l1]]))
        across = H[l1][:, ~l1]
        changes = lasso(H[l1][:, l1] - across @ others[:, :-1], g[l1] - across @ others[:, -1], 1.0 / CHANGEPOINT_SCALE, beta[l1])
        beta[l1], beta[~l1] = changes, others[:, -1] - others[:, :-1] @ changes
        sigma = max(float(np.std(y - X @ beta)), 1e-3)
    return beta, sigma


Effects = dict[tuple[str, int], set]


def _columns(model: dict, ds: np.ndarray, effects: Effects, extra: np.ndarray) -> tuple:
    """The design of a fitted or half-fitted model on the dates ``ds``; a
    regressor's missing values count as its training mean."""
    days = np.array([(d - EPOCH).days for d in ds], dtype=float)
    found = [effects.get((name, offset), ()) for name, offset in model["holidays"]]
    holidays = np.array([[float(d in days_) for days_ in found] for d in ds]).reshape(len(ds), len(found))
    extra = np.nan_to_num((extra - np.array(model["means"])) / np.array(model["deviations"]), nan=0.0)
    t = (days - model["start"]) / model["span"]
    return t, design(days, t, np.array(model["changepoints"]), model["yearly"], holidays, extra)


def fit_one(ds: np.ndarray, y: np.ndarray, effects: Effects, extra: np.ndarray) -> dict:
    """Fits one series on ascending dates; ``extra`` has a column for each
    regressor. The model holds plain numbers and lists only."""
    days = np.array([(d - EPOCH).days for d in ds], dtype=float)
    span = max(days[-1] - days[0], 1.0)
    known = np.isfinite(extra)
    means = np.where(known, extra, 0.0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
    deviations = np.sqrt(np.where(known, (extra - means) ** 2, 0.0).sum(axis=0) / np.maximum(known.sum(axis=0), 1))
    model = {
        "start": days[0], "span": span, "changepoints": changepoints((days - days[0]) / span).tolist(), "yearly": bool(days[-1] - days[0] >= 730),
        "holidays": sorted(k for k, found in effects.items() if any(d in found for d in ds)),
        "means": means.tolist(), "deviations": np.where(deviations > 0, deviations, 1.0).tolist(),
    }
    t, (X, where, prec, l1) = _columns(model, ds, effects, extra)
    scale = float(np.max(np.abs(y))) or 1.0
    beta, sigma = fit_map(X, y / scale, prec, l1)
    # the posterior's variance, the Laplace prior taken as a Gaussian of equal variance
    spread = np.linalg.inv(X.T @ X / sigma**2 + np.diag(np.where(l1, 0.5 / CHANGEPOINT_SCALE**2, prec)))
    free = len(y) - float(np.trace(spread @ X.T @ X)) / sigma**2
    noise = float(np.sum((y / scale - X @ beta) ** 2)) / max(free, 1.0)
    end, slope = X[-1], np.zeros(X.shape[1])  # the last row whole: a level can be the intercept's or a constant wave's
    slope[1 : where["delta"].stop] = 1.0
    # how far a change of the trend is expected to be from 0, squared, and how many come in a time as long as the training's
    delta = beta[where["delta"]] ** 2 + np.diag(spread)[where["delta"]]
    unknown = float(np.var(X[:, where["regressor"]] @ beta[where["regressor"]]))  # forecasts don't know a week's regressors
    return model | {
        "scale": scale, "beta": beta.tolist(),
        "variance": [noise + unknown + float(end @ spread @ end), 2 * float(end @ spread @ slope), float(slope @ spread @ slope), float(delta.sum()) / CHANGEPOINT_RANGE / 3],
    }


def widening(ds: np.ndarray, y: np.ndarray, effects: Effects, extra: np.ndarray) -> float:
    """How many times wider the band has to be to hold 80% of each hold-out,
    at least 1. The plain band counts as one more hold-out that it fits."""
    found = []
    for k in range(1, HOLD_OUTS + 1):
        end = len(ds) - HELD_OUT * k
        if end < LEAST_ROWS:
            break
        after = slice(end, end + HELD_OUT)
        ahead = predict_one(fit_one(ds[:end], y[:end], effects, extra[:end]), ds[after], effects, np.full_like(extra[after], np.nan))
        found.append(np.abs(y[after] - ahead["yhat"]) / np.maximum(ahead["yhat_upper"] - ahead["yhat"], 1e-12))
    if not found:
        return 1.0
    return max(1.0, math.sqrt((1 + len(found) * float(np.quantile(np.concatenate(found), 0.8)) ** 2) / (1 + len(found))))


def predict_one(model: dict, ds: np.ndarray, effects: Effects, extra: np.ndarray) -> pd.DataFrame:
    """The parts of a fitted model's forecast on any dates."""
    t, (X, where, _, _) = _columns(model, ds, effects, extra)
    beta, scale = np.array(model["beta"]), model["scale"]
    part = {name: X[:, at] @ beta[at] * scale for name, at in where.items()}
    yhat = np.sum(list(part.values()), axis=0)
    ahead = np.maximum(t - 1.0, 0.0)
    wide = model.get("widening", 1.0) * Z80 * scale * np.sqrt(np.maximum(np.polynomial.polynomial.polyval(ahead, model["variance"]), model["variance"][0]))
    return pd.DataFrame({"ds": ds, "yhat": yhat, "yhat_lower": yhat - wide, "yhat_upper": yhat + wide, "trend": part["base"] + part["delta"],
                         "yearly": part["yearly"], "weekly": part["weekly"], "holiday_effect": part["holiday"], "regressor_effect": part["regressor"]})


def collect_effects(effect_days: DataFrame) -> Effects:
    """The holiday effect calendar ``(holiday, offset, day)`` as a lookup. Its
    size is that of a calendar; every holiday is a feature of the model."""
    rows = effect_days.distinct().collect()
    out: Effects = {}
    for r in rows:
        out.setdefault((r.holiday, int(r.offset)), set()).add(r.day)
    return out


def training_rows(series: DataFrame, key: list[str], n_future: int = 50) -> DataFrame:
    """All but the last ``n_future`` rows of each series without a null y."""
    back = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("ds").desc()))
    gaps = F.count_if(F.col("y").isNull()).over(Window.partitionBy(*key))
    return series.withColumn("_back", back).withColumn("_gaps", gaps).where((F.col("_back") > n_future) & (F.col("_gaps") == 0)).drop("_back", "_gaps")


def fit(rows: DataFrame, effects: Effects, key: list[str], regressors: list[str] | None = None) -> DataFrame:
    """One model per series as JSON text: (key..., model). Rows with a null y
    are left out; ``regressors`` names further columns of ``rows``."""
    extra = regressors or []

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        told = pdf["ds"].to_numpy(), pdf["y"].to_numpy(float), effects, pdf[extra].to_numpy(float)
        model = fit_one(*told) | {"widening": widening(*told)}
        return pdf[key].head(1).assign(model=json.dumps(model))

    rows = rows.where(F.col("y").isNotNull()).select(*key, "ds", "y", *extra)
    schema = T.StructType([*rows.select(*key).schema.fields, T.StructField("model", T.StringType())])
    return spread_groups(rows, key).groupBy(*key).applyInPandas(one, schema)


def predict(models: DataFrame, frame: DataFrame, effects: Effects, key: list[str], regressors: list[str] | None = None) -> DataFrame:
    """Forecasts of fitted models on the dates of ``frame``, which also has the
    regressors that they were fitted with. Series without a model are left out."""
    extra = regressors or []

    def one(model: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        if model.empty or pdf.empty:
            return pd.DataFrame(columns=names)
        pdf = pdf.sort_values("ds")
        out = predict_one(json.loads(model["model"].iloc[0]), pdf["ds"].to_numpy(), effects, pdf[extra].to_numpy(float))
        return out.assign(**{k: pdf[k].iloc[0] for k in key})[names]

    values = ["yhat", "yhat_lower", "yhat_upper", "trend", "yearly", "weekly", "holiday_effect", "regressor_effect"]
    schema = T.StructType([*frame.select(*key, "ds").schema.fields, *[T.StructField(c, T.DoubleType()) for c in values]])
    names = schema.names
    left, right = spread_groups(models, key), spread_groups(frame.select(*key, "ds", *extra), key)
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(one, schema)


def with_cutoffs(series: DataFrame, key: list[str], ahead: int = 50, every: int = 25, first: int = 150) -> DataFrame:
    """The rows of each series up to ``ahead`` rows after each of its cutoffs,
    once for each: ``cutoff`` is the date of the last row to train on, and
    ``step`` counts the rows after it (0 or less before).

    The last cutoff is ``ahead`` rows before the series' end, others lie every
    ``every`` rows before it, down to row ``first``. Shorter series and those
    with a null y are left out."""
    whole = Window.partitionBy(*key)
    rows = series.select(*key, "ds", "y", F.row_number().over(whole.orderBy("ds")).alias("_row"), F.count("*").over(whole).alias("_n"), F.count("y").over(whole).alias("_known"))
    rows = rows.where("_n = _known").drop("_known")
    last = F.col("_n") - ahead - F.col("_row")
    cutoffs = rows.where((last >= 0) & (last % every == 0) & (F.col("_row") >= first)).select(*key, F.col("ds").alias("cutoff"), F.col("_row").alias("_cutoff"))
    step = (F.col("_row") - F.col("_cutoff")).cast("int")
    return rows.join(cutoffs, key).where(step <= ahead).select(*key, "cutoff", "ds", step.alias("step"), "y")
