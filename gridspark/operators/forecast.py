"""Next-day demand forecasting on the daily frame.

Ordinary least squares is fitted from sufficient statistics: one aggregation
gives, per series, the means and the centred cross-products of the design,
and a small solve per series (``applyInPandas`` on one row per series) turns
them into coefficients. The minimum-norm solution is taken when the design is
rank-deficient. Predictions are plain column expressions.

Inherited semantics, kept on purpose: evaluation is one step ahead, so test
rows use the actual demand of earlier days and the observed weather of the
same day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.calendar import calendar_features
from gridspark.operators.metrics import forecast_errors
from gridspark.session import ship_package

# Forecast features, in model order.
FEATURES = ("month", "weekday", "weekend", "lag1", "lag7", "roll7", "temp", "hdd")
WEATHER_FEATURES = ("temp", "hdd")
CALENDAR_AND_LAGS = ("month", "weekday", "weekend", "lag1", "lag7", "roll7")
CUTOFF = dt.date(2025, 7, 1)
SEED = 42
# Relative eigenvalue below which a direction of the centred design counts as absent.
RANK_TOLERANCE = 1e-12


def split(frame: DataFrame, cutoff: dt.date = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Chronological split: train before ``cutoff``, test from it on."""
    c = F.lit(cutoff)
    return frame.where(F.col("date") < c), frame.where(F.col("date") >= c)


def least_squares(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Coefficients from centred cross-products; those of least norm where columns depend on each other.

    Rank is judged on columns scaled to unit length, so it doesn't depend on
    the units of the features.
    """
    scale = np.sqrt(np.diag(xtx))
    scale = np.where(scale > 0, scale, 1.0)
    vals, vecs = np.linalg.eigh(xtx / np.outer(scale, scale))
    keep = vals > RANK_TOLERANCE * max(vals.max(initial=0.0), 0.0)
    beta = (vecs[:, keep] / vals[keep]) @ (vecs[:, keep].T @ (xty / scale)) / scale
    free = vecs[:, ~keep] / scale[:, None]
    if free.size:
        basis = np.linalg.qr(free)[0]
        beta = beta - basis @ (basis.T @ beta)
    return beta


def _solver(features: Sequence[str], by: Sequence[str]):
    p = len(features)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        for i in range(p):
            xty[i] = row[f"xy_{i}"]
            for j in range(i, p):
                xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
        mean_x = np.array([row[f"mx_{i}"] for i in range(p)])
        beta = least_squares(xtx, xty)
        intercept = float(row["my"] - mean_x @ beta)
        out = {b: [row[b]] for b in by}
        out.update({"n_train": [int(row["n"])], "intercept": [intercept], "coefficients": [beta.tolist()]})
        return pd.DataFrame(out)

    return solve


def ols_fit(train: DataFrame, features: Sequence[str] = FEATURES, target: str = "mwh", by: Sequence[str] = ()) -> DataFrame:
    """Least-squares coefficients with an intercept, per ``by`` group.

    Returns ``by..., n_train, intercept, coefficients`` (array in feature order).
    """
    ship_package(train.sparkSession)
    by = list(by)
    p = len(features)
    x = [F.col(f).cast("double") for f in features]
    data = train.select(*by, *[c.alias(f"x{i}") for i, c in enumerate(x)], F.col(target).cast("double").alias("y"))
    means = data.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f"x{i}").alias(f"mx_{i}") for i in range(p)], F.avg("y").alias("my")
    )
    centred = (data.join(F.broadcast(means), by) if by else data.crossJoin(F.broadcast(means))).select(
        *by, *[(F.col(f"x{i}") - F.col(f"mx_{i}")).alias(f"c{i}") for i in range(p)], (F.col("y") - F.col("my")).alias("cy")
    )
    sums = centred.groupBy(*by).agg(
        *[F.sum(F.col(f"c{i}") * F.col(f"c{j}")).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)],
        *[F.sum(F.col(f"c{i}") * F.col("cy")).alias(f"xy_{i}") for i in range(p)],
    )
    stats = sums.join(means, by) if by else sums.crossJoin(means)
    by_fields = [f for f in train.schema.fields if f.name in by]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in by_fields]
        + [
            T.StructField("n_train", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        ]
    )
    group = stats.groupBy(*by) if by else stats.groupBy(F.lit(0).alias("_one"))
    out = group.applyInPandas(_solver(features, by), schema)
    return out


def ols_predict(df: DataFrame, model: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = (),
                out: str = "forecast") -> DataFrame:
    """Add ``out`` = intercept + coefficients . features, joining the (small) model on ``by``."""
    by = list(by)
    joined = df.join(F.broadcast(model), by) if by else df.crossJoin(F.broadcast(model))
    pred = F.col("intercept")
    for i, f in enumerate(features):
        pred = pred + F.col("coefficients")[i] * F.col(f).cast("double")
    return joined.withColumn(out, pred).drop("intercept", "coefficients", "n_train")


def backtest_linear(frame: DataFrame, cutoff: dt.date = CUTOFF, features: Sequence[str] = FEATURES,
                    by: Sequence[str] = ()) -> DataFrame:
    """Fit on rows before the cutoff, forecast the rows from it on."""
    train, test = split(frame, cutoff)
    model = ols_fit(train, features, by=by)
    return ols_predict(test, model, features, by)


def naive_forecasts(frame: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Errors of 'yesterday' (lag1) and 'last_week' (lag7) on the test period."""
    _, test = split(frame, cutoff)
    long = test.select("date", "mwh", "lag1", "lag7").unpivot(["date", "mwh"], ["lag1", "lag7"], "lag", "forecast")
    long = long.withColumn("baseline", F.when(F.col("lag") == "lag1", "yesterday").otherwise("last_week"))
    return forecast_errors(long, by=["baseline"]).select("baseline", "n_days", "n_skipped", "mae", "rmse", "mape")


def _tree_pipeline(estimator, features: Sequence[str]) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), estimator])


def forest_regressor(trees: int = 300, seed: int = SEED) -> RandomForestRegressor:
    """Random-forest regression: every feature considered at each split, grown deep."""
    return RandomForestRegressor(
        featuresCol="features", labelCol="mwh", numTrees=trees, featureSubsetStrategy="all", maxDepth=30,
        maxBins=64, minInstancesPerNode=1, seed=seed, maxMemoryInMB=1024, cacheNodeIds=True,
    )


def boosted_regressor(rounds: int = 100, seed: int = SEED) -> GBTRegressor:
    """Gradient-boosted trees: rate 0.1, trees of depth 5 (at most 32 leaves), 20 rows per leaf."""
    return GBTRegressor(
        featuresCol="features", labelCol="mwh", maxIter=rounds, stepSize=0.1, maxDepth=5,
        minInstancesPerNode=20, maxBins=255, seed=seed, cacheNodeIds=True,
    )


def backtest_model(frame: DataFrame, estimator, cutoff: dt.date = CUTOFF, features: Sequence[str] = FEATURES) -> DataFrame:
    train, test = split(frame, cutoff)
    model: PipelineModel = _tree_pipeline(estimator, features).fit(train).copy()
    return model.transform(test).withColumnRenamed("prediction", "forecast").drop("features")


def compare_forecasts(frame: DataFrame, cutoff: dt.date = CUTOFF, trees: int = 300, rounds: int = 100) -> DataFrame:
    """MAE, RMSE and MAPE of both baselines and the linear, forest and boosted models."""
    naive = naive_forecasts(frame, cutoff).select(F.col("baseline").alias("model"), "mae", "rmse", "mape")
    rows = [naive]
    fits = {
        "linear": lambda: backtest_linear(frame, cutoff),
        "forest": lambda: backtest_model(frame, forest_regressor(trees), cutoff),
        "boosted": lambda: backtest_model(frame, boosted_regressor(rounds), cutoff),
    }
    # the three models are fitted concurrently; each fit is small
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        preds = dict(zip(fits, pool.map(lambda f: f(), fits.values())))
    for name, p in preds.items():
        rows.append(forecast_errors(p).select(F.lit(name).alias("model"), "mae", "rmse", "mape"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def weather_ablation(frame: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Errors of the linear model without and with the two weather features."""
    without = forecast_errors(backtest_linear(frame, cutoff, CALENDAR_AND_LAGS)).select(
        F.lit("without_weather").alias("variant"), "mae", "rmse", "mape"
    )
    with_w = forecast_errors(backtest_linear(frame, cutoff, FEATURES)).select(
        F.lit("with_weather").alias("variant"), "mae", "rmse", "mape"
    )
    return without.unionByName(with_w)


def zone_forecasts(zone_frame: DataFrame, cutoff: dt.date = CUTOFF, min_train: int = 9) -> DataFrame:
    """One least-squares model per zone; zones with fewer than ``min_train`` train rows get none."""
    train, test = split(zone_frame, cutoff)
    model = ols_fit(train, FEATURES, by=["zone"]).where(F.col("n_train") >= min_train)
    return ols_predict(test, model, FEATURES, ["zone"]).select("zone", "date", "mwh", "forecast")


def next_day_forecast(analytic: DataFrame, frame: DataFrame, daily: DataFrame, weather: DataFrame, as_of: dt.date) -> DataFrame:
    """Demand of the day after ``as_of`` from a linear model of all days up to it, with its features.

    ``frame`` and ``daily`` are the forecast frame and the daily demand; their later
    rows play no part. The target day's stored weather stands in for a weather
    forecast, each zone weighted by its analytic rows on the last day with demand. No
    row comes back if there is nothing to fit or no weighted zone has a temperature.
    """
    target = as_of + dt.timedelta(days=1)
    known = daily.where(F.col("date") <= F.lit(as_of))
    last = known.orderBy(F.col("date").desc()).limit(7).agg(
        F.array_sort(F.collect_list(F.struct("date", "mwh"))).alias("days")
    )
    mwh = F.transform("days", lambda d: d["mwh"])
    lags = last.where(F.size("days") == 7).select(
        F.element_at("days", -1)["date"].alias("last_day"),
        F.element_at(mwh, -1).alias("lag1"),
        F.element_at(mwh, 1).alias("lag7"),
        (F.aggregate(mwh, F.lit(0.0), lambda a, b: a + b) / 7).alias("roll7"),
    )
    zones = (
        analytic.join(F.broadcast(lags.select(F.col("last_day").alias("date"))), "date")
        .where(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(F.count("*").alias("rows"))
    )
    mean = lambda c: F.sum(F.col(c).cast("double") * F.col("rows")) / F.sum("rows")
    observed = (
        weather.where((F.col("date") == F.lit(target)) & F.col("temp_mean").isNotNull())
        .join(zones, "zone")
        .agg(mean("temp_mean").alias("temp"), mean("hdd").alias("hdd"))
        .where("temp is not null")
    )
    day = calendar_features(lags.crossJoin(observed).withColumn("date", F.lit(target)))
    day = day.withColumns({"weekend": F.col("weekend").cast("int")})
    model = ols_fit(frame.where(F.col("date") <= F.lit(as_of)), FEATURES)
    return ols_predict(day, model, out="forecast_mwh").select("date", "forecast_mwh", *FEATURES)
