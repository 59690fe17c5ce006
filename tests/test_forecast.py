import datetime as dt

import numpy as np
import pytest

from gridspark.operators import forecast as fc


def frame(spark, x, y, zone=None):
    cols = [f"f{i}" for i in range(x.shape[1])]
    rows = []
    for i in range(len(y)):
        row = [dt.date(2024, 1, 1) + dt.timedelta(days=i), float(y[i])] + [float(v) for v in x[i]]
        rows.append(tuple(([zone] if zone else []) + row))
    schema = ("zone string, " if zone else "") + "date date, mwh double, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema), cols


def sklearn_like(x, y):
    """Least squares with an intercept; minimum-norm coefficients on the centred design."""
    xm, ym = x.mean(axis=0), y.mean()
    beta, *_ = np.linalg.lstsq(x - xm, y - ym, rcond=None)
    return ym - xm @ beta, beta


def test_ols_matches_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 4)) * [1, 10, 100, 0.1] + [0, 5, 500, 0]
    y = 3 + x @ np.array([0.5, -2.0, 0.01, 7.0]) + rng.normal(size=200)
    df, cols = frame(spark, x, y)
    model = fc.ols_fit(df, cols).first()
    b0, beta = sklearn_like(x, y)
    assert model.intercept == pytest.approx(b0, rel=1e-6)
    assert np.allclose(model.coefficients, beta, rtol=1e-6)


def test_ols_minimum_norm_when_rank_deficient(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(50, 2))
    x = np.column_stack([base[:, 0], base[:, 1], 2 * base[:, 0]])
    y = 1 + x[:, 0] + x[:, 1] + rng.normal(size=50) * 0.1
    df, cols = frame(spark, x, y)
    model = fc.ols_fit(df, cols).first()
    b0, beta = sklearn_like(x, y)
    assert np.allclose(model.coefficients, beta, atol=1e-8)
    assert model.intercept == pytest.approx(b0, abs=1e-8)


def test_prediction_is_intercept_plus_dot(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(30, 2))
    y = 2 + x @ np.array([1.0, -1.0])
    df, cols = frame(spark, x, y)
    pred = fc.ols_predict(df, fc.ols_fit(df, cols), cols).orderBy("date").collect()
    assert np.allclose([r.forecast for r in pred], y, atol=1e-9)


def test_zone_with_too_few_train_rows_gets_no_forecast(spark):
    rows = []
    for zone, n_train in (("A", 30), ("B", 5)):
        for i in range(n_train + 10):
            d = dt.date(2025, 7, 1) - dt.timedelta(days=n_train) + dt.timedelta(days=i)
            rows.append((zone, d, float(i % 7 + i), float(d.month), float(d.weekday()), float(d.weekday() >= 5),
                         float(i), float(i + 1), float(i + 2), float(i % 5), float(i % 3)))
    df = spark.createDataFrame(
        rows, "zone string, date date, mwh double, month double, weekday double, weekend double, lag1 double, "
              "lag7 double, roll7 double, temp double, hdd double")
    out = fc.zone_forecasts(df).collect()
    assert {r.zone for r in out} == {"A"}
    assert len(out) == 10
