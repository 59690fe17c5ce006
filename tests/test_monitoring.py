"""Alerts, availability, hourly load, weather adjustment and pseudonyms on small made-up rows."""

import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.operators import alerts, forecast, load_profile, quality, weather

D = dt.date(2024, 1, 1)
day = lambda n: D + dt.timedelta(days=n)


def test_an_alert_marks_the_start_of_each_fall(spark):
    # a and b stay level; c falls from its 101st reading on, recovers and falls again.
    level = {"a": [10] * 160, "b": [20] * 160, "c": [10] * 100 + [1] * 20 + [10] * 20 + [0] * 20, "d": [10] * 96}
    readings = spark.createDataFrame(
        [(m, day(i), float(v)) for m, values in level.items() for i, v in enumerate(values)], "meter_id string, date date, kwh double"
    )
    meters = spark.createDataFrame([(m, "residentiel") for m in level], "meter_id string, customer_type string")
    cases = spark.createDataFrame([("c", day(50)), ("c", day(110)), ("c", day(130))], "meter_id string, detected_on date")
    found = sorted(map(tuple, alerts.drop_alerts(readings, meters, cases).collect()))
    # Four of seven readings at a tenth give (3 * 10 + 4) / 7 over 10 = 0.486, the first value below one half.
    assert found[0] == ("c", day(103), pytest.approx(3.4 / 7), 1.0, 0.485714, day(110), 7)
    # Then 2 * 10 / 7 over a mean of 8, as the first fall now counts among the 90 readings before.
    assert [(f[1], f[5]) for f in found[1:]] == [(day(144), None)]


def test_availability_adds_up(spark):
    meters = spark.createDataFrame([("a", None), ("b", day(1)), ("c", None)], "meter_id string, installed_on date")
    ends = spark.createDataFrame([(1, "c", day(0))], "termination_id long, meter_id string, last_supply_day date")
    rows = [
        ("a", day(0), "1", day(1)), ("a", day(0), "1", day(1)), ("a", day(1), "x", day(2)), ("a", day(1), "2", day(3)),
        ("b", day(0), "1", day(1)), ("b", day(1), "0", day(2)), ("c", day(1), "4", day(2)), ("z", day(0), "4", day(1)),
    ]
    delivered = spark.createDataFrame(rows, "meter_id string, date date, kwh string, delivered_on date")
    supply = quality.supply_periods(meters, ends, D, day(2))
    got = [tuple(r) for r in quality.daily_availability(spark, delivered, supply, D, day(2)).orderBy("date").collect()]
    assert got == [(day(0), 2, 1, 0, 1, 0.5), (day(1), 2, 1, 1, 0, 0.5), (day(2), 2, 0, 0, 2, 0.0)]
    nobody = quality.daily_availability(spark, delivered, supply.limit(0), D, D).first()
    assert tuple(nobody) == (D, 0, 0, 0, 0, None)


def test_hourly_load_falls_back_and_keeps_energy(spark):
    meters = spark.createDataFrame(
        [("a", "N", "residentiel"), ("b", "N", "industriel"), ("c", "S", "professionnel")], "meter_id string, zone string, customer_type string"
    )
    at = lambda d, h: dt.datetime(2024, 1, 1 + d, h)
    hourly = spark.createDataFrame(
        [("a", at(0, 8), 1.0), ("a", at(0, 8), 1.0), ("a", at(0, 20), 3.0), ("a", at(0, 9), -1.0), ("a", at(0, 9), float("nan")),
         ("b", at(1, 3), 0.0), ("z", at(0, 1), 9.0)],
        "meter_id string, ts timestamp_ntz, kwh double",
    )
    readings = spark.createDataFrame(
        [("a", day(0), 400.0), ("b", day(1), 800.0), ("c", day(5), 1200.0)], "meter_id string, date date, kwh double"
    )
    got = {tuple(r)[:3]: r["mwh"] for r in load_profile.zone_hourly_load(readings, meters, hourly).collect()}
    assert len(got) == 72
    assert {k: v for k, v in got.items() if v} == {
        ("N", day(0), 8): 0.1, ("N", day(0), 20): 0.3,  # its own profile
        ("N", day(1), 8): 0.2, ("N", day(1), 20): 0.6,  # no energy sampled for the type: all types together
        ("S", day(5), 8): pytest.approx(0.3), ("S", day(5), 20): pytest.approx(0.9),  # no weekend sampled: all days
    }
    even = load_profile.zone_hourly_load(readings, meters, hourly.limit(0)).where("zone = 'S'").collect()
    assert [r["mwh"] for r in even] == [pytest.approx(0.05)] * 24


def test_slopes_match_least_squares(spark):
    r = np.random.default_rng(2)
    rows = []
    for m in "ab":
        for i in range(0, 700, 3):
            hdd = round(float(r.uniform(0, 17)), 1)
            rows.append((m, day(i), round(5 + (2 if m == "a" else -0.4) * hdd + float(r.normal()), 2), 17 - hdd, hdd))
    rows += [("c", day(i), float(i), 10.0, 7.0) for i in range(3)] + [("c", day(9), 1.0, None, 0.0)]
    analytic = spark.createDataFrame(rows, "meter_id string, date date, kwh double, temp_mean double, hdd double")
    stored = spark.createDataFrame([(10.0, 7.0), (14.0, 3.0), (None, 0.0)], "temp_mean double, hdd double")
    got = {(x["meter_id"], x["year"]): x for x in weather.weather_adjusted_energy(analytic, stored).collect()}
    for m in "ab":
        data = np.array([(x[4], x[2], x[1].year) for x in rows if x[0] == m])
        slope, _ = np.linalg.lstsq(np.column_stack([data[:, 0], np.ones(len(data))]), data[:, 1], rcond=None)[0]
        for year in (2024, 2025):
            own = data[data[:, 2] == year]
            row = got[(m, year)]
            assert row["n_days"] == len(own) and row["slope"] == pytest.approx(slope)
            assert row["adjusted_kwh"] == pytest.approx(own[:, 1].mean() + slope * (5 - own[:, 0].mean()))
    assert tuple(got[("c", 2024)]) == ("c", 2024, 3, 1.0, 7.0, None, None)


def test_next_day_forecast_ignores_later_days(spark):
    days = [(day(i), 10.0 + i % 7 + 0.5 * (i % 3), 5.0 + i % 11, 12.0 - i % 11) for i in range(60)]
    columns = "date date, mwh double, temp double, hdd double"

    def forecast_of(rows):
        from gridspark.functions.calendar import calendar_features
        from gridspark.operators.features import forecast_frame

        daily = calendar_features(spark.createDataFrame(rows, columns)).withColumn("weekend", F.col("weekend").cast("int"))
        analytic = spark.createDataFrame([(day(40), "N"), (day(40), "N"), (day(40), "S"), (day(40), "W"), (day(41), "S")], "date date, zone string")
        stored = spark.createDataFrame(
            [(day(41), "N", 6.0, 11.0), (day(41), "S", 3.0, 14.0), (day(41), "W", None, 0.0), (day(42), "N", 9.0, 8.0)],
            "date date, zone string, temp_mean double, hdd double",
        )
        return forecast.next_day_forecast(analytic, forecast_frame(daily), daily, stored, day(40)).collect()

    known = forecast_of(days)
    assert known == forecast_of(days[:41] + [(d, 999.0, 0.0, 0.0) for d, *_ in days[41:]])
    row = known[0]
    last = [d[1] for d in days[34:41]]
    assert (row["date"], row["lag1"], row["lag7"], row["roll7"]) == (day(41), last[-1], last[0], pytest.approx(sum(last) / 7))
    assert (row["temp"], row["hdd"]) == (5.0, 12.0)
    assert forecast_of(days[:5]) == []
