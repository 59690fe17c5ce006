import datetime as dt
import random

import numpy as np
import pytest

from gridspark.operators import reports
from gridspark.operators.stats import exact_median

ANALYTIC = ("meter_id string, date date, kwh double, zone string, customer_type string, heating_type string, "
            "hdd double, temp_mean double, month int, weekend boolean")


def analytic_rows(spark, rows):
    return spark.createDataFrame(rows, ANALYTIC)


def test_exact_median_matches_numpy_with_ties_and_skew(spark):
    rng = random.Random(3)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 7), ("d", 2000), ("e", 3001)):
        for i in range(n):
            # a third of group e repeats one value
            v = 0.0 if g == "e" and i % 3 == 0 else round(rng.uniform(-50, 500), 2)
            rows.append((g, v))
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.median, r.n) for r in exact_median(df, ["g"], "v").collect()}
    for g in "abcde":
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g][1] == len(vals)
        assert got[g][0] == pytest.approx(float(np.median(vals)), abs=1e-9)


def test_global_exact_median(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 9, 3, 3, 8]], "v double")
    row = exact_median(df, [], "v").first()
    assert row.median == 4.0 and row.n == 6


def test_approx_median_rank_is_within_one_percent(spark):
    rng = random.Random(5)
    vals = [rng.expovariate(0.1) for _ in range(20000)]
    rows = [(None, dt.date(2024, 1, 1), v, "Z", "residentiel", None, 0.0, 0.0, 1, False) for v in vals]
    out = reports.approx_median_by(analytic_rows(spark, rows), "zone").first()
    s = sorted(vals)
    rank = s.index(out.median_kwh)
    assert abs(rank - len(s) / 2) <= 0.01 * len(s)
    assert out.n_rows == len(vals)


def test_peak_hour_sums_type_means(spark):
    curve = spark.createDataFrame(
        [(8, "residentiel", 5.0, 3), (19, "industriel", 6.0, 1)], "hour int, customer_type string, mean_kwh double, n_rows long"
    )
    row = reports.peak_hour(curve).first()
    assert (row.hour, row.load) == (19, 6.0)


def test_peak_hour_earliest_wins_ties(spark):
    curve = spark.createDataFrame([(20, "a", 2.0, 1), (7, "a", 2.0, 1)], "hour int, customer_type string, mean_kwh double, n_rows long")
    assert reports.peak_hour(curve).first().hour == 7


def test_uplift_uses_unweighted_monthly_means(spark):
    monthly = spark.createDataFrame(
        [(12, 30.0), (1, 10.0), (2, 20.0), (6, 10.0), (7, 10.0), (8, 10.0), (3, 99.0)], "month int, mean_kwh double"
    )
    row = reports.winter_summer_uplift(monthly).first()
    assert row.uplift_pct == pytest.approx(100.0)


def test_monthly_seasonality_keeps_empty_months_null(spark):
    rows = [("m", dt.date(2024, 1, d), float(d), "Z", "residentiel", None, 0.0, 0.0, 1, False) for d in range(1, 5)]
    out = {r.month: r for r in reports.monthly_seasonality(spark, analytic_rows(spark, rows)).collect()}
    assert len(out) == 12
    assert out[1].mean_kwh == 2.5 and out[1].n_rows == 4
    assert out[2].mean_kwh is None and out[2].n_rows == 0


def test_cold_sensitivity_needs_eleven_days(spark):
    def rows(n, hdd):
        return [("m", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i), "Z", "gaz", "gaz", hdd(i), 0.0, 1, False)
                for i in range(n)]

    assert reports.cold_sensitivity(analytic_rows(spark, rows(10, lambda i: float(i)))).count() == 0
    const = reports.cold_sensitivity(analytic_rows(spark, rows(11, lambda i: 3.0))).first()
    assert const.n_days == 11 and const.correlation is None
    linear = reports.cold_sensitivity(analytic_rows(spark, rows(11, lambda i: 2.0 * i))).first()
    assert linear.correlation == pytest.approx(1.0)


def test_incidents_per_year_floor_divides_distinct_rows(spark):
    rows = [("INC-%d" % i, "coupure_breve") for i in range(5)] + [("INC-0", "coupure_breve")]
    df = spark.createDataFrame(rows, "incident_id string, type string")
    row = reports.incidents_per_year(df, 2).first()
    assert (row.n_incidents, row.per_year) == (5, 2)


def test_complaint_kpis(spark):
    rows = [(1, "email"), (2, "email"), (5, "Email"), (None, "chat")]
    df = spark.createDataFrame(rows, "satisfaction int, channel string")
    row = reports.complaint_kpis(df).first()
    assert row.pct_dissatisfied == pytest.approx(50.0)
    assert row.mean_satisfaction == pytest.approx(8 / 3)
    assert (row.top_channel, row.top_channel_count) == ("email", 2)


def test_channel_ranks_are_distinct(spark):
    rows = [("b",), ("a",), ("a ",), ("b",), ("a",)]
    out = {r.channel: r.rank for r in reports.complaints_by_channel(spark.createDataFrame(rows, "channel string")).collect()}
    assert out == {"a": 1, "b": 2, "a ": 3}
