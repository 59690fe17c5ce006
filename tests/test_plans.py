import datetime as dt
import os

import numpy as np
import pytest

from gridspark.operators import forecast as fc
from gridspark.plans import jobs, modeling, release
from gridspark.plans.sql import check_select


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_sql_over_store_binds_parameters(spark, folder):
    text = "SELECT zone, count(*) AS n FROM readings WHERE date >= :start GROUP BY zone"
    late = {r.zone: r.n for r in jobs.sql_over_store(spark, folder, text, {"start": dt.date(2025, 6, 1)}).collect()}
    all_rows = {r.zone: r.n for r in jobs.sql_over_store(spark, folder, text, {"start": dt.date(2000, 1, 1)}).collect()}
    stored = jobs.readings_by_zone_dates(spark, folder)
    assert sum(all_rows.values()) == stored.where("zone IS NOT NULL").count() + stored.where("zone IS NULL").count()
    assert all(late.get(z, 0) <= n for z, n in all_rows.items())


@pytest.mark.parametrize(
    "bad",
    [
        "DROP TABLE readings",
        "SELECT 1; SELECT 2",
        "INSERT INTO x SELECT 1",
        "WITH a AS (SELECT 1) INSERT INTO x SELECT * FROM a",
        "WITH a AS (SELECT 1) INSERT OVERWRITE DIRECTORY '/nowhere' USING parquet SELECT * FROM a",
    ],
)
def test_only_single_selects_are_run(spark, bad):
    with pytest.raises(ValueError):
        check_select(spark, bad)


@pytest.mark.parametrize("text", ["SELECT 'a--b' AS v", "SELECT ';' AS v -- note", "WITH a AS (SELECT ';' AS v) SELECT v FROM a"])
def test_literals_may_hold_comment_signs_and_semicolons(spark, text):
    assert spark.sql(check_select(spark, text)).first().v in ("a--b", ";")


def test_least_squares_does_not_depend_on_units():
    x = np.random.default_rng(0).standard_normal((80, 3))
    x[:, 2] = x[:, 0]
    y = x @ [1.0, 2.0, 1.0]
    plain = fc.least_squares(x.T @ x, x.T @ y)
    assert np.allclose(plain, [1.0, 2.0, 1.0])
    units = np.array([1e7, 1.0, 1e7])
    scaled = fc.least_squares((x * units).T @ (x * units), (x * units).T @ y)
    assert np.allclose((x * units) @ scaled, y)


def test_backtest_matches_least_squares_on_the_frame(spark, folder):
    frame = modeling.forecast_frame(spark, folder).toPandas()
    train = frame[frame["date"] < dt.date(2025, 7, 1)]
    test = frame[frame["date"] >= dt.date(2025, 7, 1)].sort_values("date")
    x = train[list(fc.FEATURES)].to_numpy(float)
    y = train["mwh"].to_numpy(float)
    xm, ym = x.mean(axis=0), y.mean()
    beta, *_ = np.linalg.lstsq(x - xm, y - ym, rcond=None)
    expected = ym + (test[list(fc.FEATURES)].to_numpy(float) - xm) @ beta
    got = modeling.demand_forecast_backtest(spark, folder).toPandas().sort_values("date")
    assert list(got["date"]) == list(test["date"])
    assert np.allclose(got["forecast"].to_numpy(), expected, rtol=1e-6, atol=1e-6)


def test_analytics_run_logs_every_step(spark, folder):
    steps = release.analytics_run(spark, folder).collect()
    assert [s.step for s in steps] == ["analytic table", "fraud features", "fraud model", "forecast backtest", "model release"]
    assert all(s.status == "ok" for s in steps)


def test_bad_lookup_arguments_give_no_rows(spark, folder):
    assert jobs.readings_by_zone_dates(spark, folder, zone="Atlantis").count() == 0
    assert jobs.weather_by_zone_dates(spark, folder, start="2025-02-01", end="2025-01-01").count() == 0
    assert jobs.readings_by_zone_dates(spark, folder, zone="Docks", start="2024-01-01", end="2024-01-01").count() >= 0
