"""Stuck registers on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from gridspark.operators.registers import stuck_registers

day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_runs_of_equal_readings(spark):
    # a stands still twice, over a gap in its readings; b always; c never long enough; z isn't a stored meter.
    level = {
        "a": [1, 2] + [0] * 3 + [None] + [0] * 2 + [3, 4] + [4] * 3,
        "b": [7] * 6,
        "c": [5, 5, 5, 6, 6, 6, 5, 5],
        "z": [0] * 9,
    }
    rows = [(m, day(i), Decimal(v)) for m, values in level.items() for i, v in enumerate(values) if v is not None]
    readings = spark.createDataFrame(rows + [("c", day(20), None)], "meter_id string, date date, kwh decimal(8,2)")
    meters = spark.createDataFrame([(m, "Docks", "industriel") for m in "abcd"], "meter_id string, zone string, customer_type string")
    found = sorted(tuple(r)[:1] + tuple(r)[3:] for r in stuck_registers(readings.repartition(3), meters, least=4).collect())
    assert found == [
        ("a", day(2), day(7), 5, Decimal(0), pytest.approx(2.0), False),
        ("a", day(9), day(12), 4, Decimal(4), pytest.approx(2.0), True),
        ("b", day(0), day(5), 6, Decimal(7), None, True),
    ]
    assert stuck_registers(readings.limit(0), meters).count() == 0
