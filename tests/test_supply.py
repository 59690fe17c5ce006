"""Expected supply days and incident impact on small hand-computed rows."""

import datetime as dt

from gridspark.operators import quality, reports

D = dt.date


def test_expected_days_follow_the_latest_termination(spark):
    meters = spark.createDataFrame(
        [("a", D(2024, 1, 3)), ("b", None), ("c", D(2024, 1, 9)), ("d", None)], "meter_id string, installed_on date"
    )
    ends = spark.createDataFrame(
        [(1, "a", D(2024, 1, 4)), (2, "a", D(2024, 1, 6)), (3, "b", D(2024, 1, 2)), (4, "b", None), (5, "c", D(2024, 1, 5))],
        "termination_id long, meter_id string, last_supply_day date",
    )
    readings = spark.createDataFrame(
        [("a", D(2024, 1, 3)), ("a", D(2024, 1, 7)), ("c", D(2024, 1, 9))], "meter_id string, date date"
    )
    out = quality.meter_expected_days(meters, readings, ends, D(2024, 1, 1), D(2024, 1, 10))
    got = {r[0]: tuple(r)[3:] for r in out.collect()}
    assert got == {"a": (4, 1, 3, 1, 0.25), "b": (10, 0, 10, 0, 0.0), "c": (0, 0, 0, 1, None), "d": (10, 0, 10, 0, 0.0)}


def test_incident_impact_counts_repeats_once_and_keeps_quiet_months(spark):
    at = dt.datetime(2024, 1, 31, 23, 59)
    incidents = spark.createDataFrame(
        [("i", at, 10, "N", 3), ("i", at, 10, "N", 3), ("j", at, None, "N", 2), ("k", at, 5, "S", 1)],
        "incident_id string, started_at timestamp_ntz, duration_min int, zone string, meters_affected int",
    )
    readings = spark.createDataFrame(
        [("N", D(2024, 1, 1), 500.0), ("N", D(2024, 1, 2), 1500.0), ("N", D(2024, 2, 1), 0.0), (None, D(2024, 1, 1), 9.0)],
        "zone string, date date, kwh double",
    ).selectExpr("zone", "date", "cast(kwh as decimal(8,2)) as kwh")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.incident_impact(incidents, readings).collect()}
    assert got == {
        ("N", D(2024, 1, 1)): (2, 5, 30, 1, 2.0, 1000.0),
        ("N", D(2024, 2, 1)): (0, 0, 0, 0, 0.0, None),
        ("S", D(2024, 1, 1)): (1, 1, 5, 0, None, None),
    }
