"""Drift, fraud losses, customer records and suspect files against plain Python. All rows are made up."""

import datetime as dt
import math
import statistics

import numpy as np
import pytest

from gridspark.operators import dossiers, drift, losses
from gridspark.sources.schemas import DELIVERED

D = dt.date(2024, 1, 1)
day = lambda n: D + dt.timedelta(days=n)


def stability(reference, current):
    """Index of two lists that may hold None, by sorting."""
    known = sorted(v for v in reference if v is not None)
    cuts = sorted({next(v for v in known if 10 * sum(w <= v for w in known) >= i * len(known)) for i in range(1, 10)}) if known else []
    place = lambda v: None if v is None else sum(c < v for c in cuts)
    total = 0.0
    for b in {*map(place, reference), *map(place, current)}:
        p, q = (max(sum(place(v) == b for v in part) / len(part), 0.0001) for part in (reference, current))
        total += (q - p) * math.log(q / p)
    return total


def test_drift_matches_sorted_values(spark):
    r = np.random.default_rng(5)
    columns = {
        "spread": ([float(round(v, 3)) for v in r.normal(size=300)], [float(round(v, 3)) for v in r.normal(0.5, 1, 250)]),
        "few": ([float(v) for v in r.integers(0, 3, 300)], [float(v) for v in r.integers(0, 5, 250)]),
        "gaps": ([None] * 100 + [1.0] * 200, [None] * 10 + [2.0] * 240),
        "none": ([None] * 300, [1.0] * 250),
    }
    schema = ", ".join(f"{c} double" for c in columns)
    frames = [spark.createDataFrame(list(zip(*[v[i] for v in columns.values()])), schema) for i in (0, 1)]
    got = {row["feature"]: row for row in drift.feature_drift(*frames, list(columns)).collect()}
    for name, (reference, current) in columns.items():
        assert got[name]["psi"] == pytest.approx(stability(reference, current)), name
        assert (got[name]["n_reference"], got[name]["n_current"]) == (300, 250)
    assert {row["psi"] for row in drift.feature_drift(frames[0], frames[0], list(columns)).collect()} == {0.0}
    empty = drift.feature_drift(frames[0], frames[1].limit(0), list(columns)).collect()
    assert [(row["psi"], row["n_current"]) for row in empty] == [(None, 0)] * 4


def test_losses_start_with_the_best_split(spark):
    r = np.random.default_rng(7)
    used = {m: [round(float(v), 2) for v in r.uniform(8, 12, 80)] for m in ("a", "b", "c")}
    used["f"] = [10.0 + i % 3 for i in range(40)] + [2.0 + i % 2 for i in range(40)]
    used["g"] = [5.0] * 27  # too short for two sides
    readings = spark.createDataFrame([(m, day(i), v) for m, vs in used.items() for i, v in enumerate(vs)], "meter_id string, date date, kwh double")
    meters = spark.createDataFrame([(m, "residentiel") for m in used], "meter_id string, customer_type string")
    cases = spark.createDataFrame(
        [("f", day(70), "bypass", "confirme"), ("f", day(75), "bypass", "confirme"), ("f", day(9), "bypass", "suspecte"),
         ("g", day(60), "bypass", "confirme"), ("z", day(60), "bypass", "confirme"), ("c", day(60), "bypass", "suspecte")],
        DELIVERED["fraud_cases"],
    )
    got = {row["meter_id"]: row for row in losses.fraud_energy_loss(readings, meters, cases, 0.5).collect()}
    assert set(got) == {"f", "g"} and tuple(got["g"])[1:] == (day(60), None, None, None, None)

    peers = [statistics.median([used["a"][i], used["b"][i]]) for i in range(70)]
    levels = [round(used["f"][i] / peers[i], 6) for i in range(70)]
    gap = lambda i: round(i * (70 - i) / 70 * (statistics.fmean(levels[:i]) - statistics.fmean(levels[i:])) ** 2, 6)
    start = max(range(14, 57), key=lambda i: (gap(i), -i))
    expected = sum(peers[start:]) * statistics.fmean(levels[:start])
    lost = expected - sum(used["f"][start:70])
    assert start == 40 and got["f"]["onset"] == day(40) and got["f"]["detected_on"] == day(70)
    assert tuple(got["f"])[3:] == (pytest.approx(expected), pytest.approx(lost), pytest.approx(lost / 2))


def test_records_hold_everything_on_a_customer_once(spark):
    customers = spark.createDataFrame([("C1", "x"), ("C2", None), ("C3", "z")], "customer_id string, town string")
    meters = spark.createDataFrame([("M2", "C1", 6), ("M1", "C1", 9), ("M3", "C2", 6), ("M4", "C9", 6)], "meter_id string, customer_id string, kva int")
    hourly = spark.createDataFrame(
        [("M1", 2.0)] * 50 + [("M1", None), ("M2", float("nan")), ("M2", 1.0), ("M4", 1.0), ("m1", 1.0)], "meter_id string, kwh double"
    )
    complaints = spark.createDataFrame([(2, "C2", "é"), (1, "C2", None), (3, None, "y")], "complaint_id long, customer_id string, message string")
    got = {row["customer_id"]: row for row in dossiers.customer_records(customers, meters, complaints, hourly=hourly).collect()}
    lists = lambda c: [[tuple(x) for x in got[c][name]] for name in ("meters", "hourly", "complaints")]
    assert str(lists("C1")) == str([[("M1", 9), ("M2", 6)], [("M1", None), ("M1", 2.0), ("M2", 1.0), ("M2", float("nan"))], []])
    assert lists("C2") == [[("M3", 6)], [], [(1, None), (2, "é")]] and lists("C3") == [[], [], []]
    few = dossiers.customer_records(customers.where("customer_id = 'C2'"), meters, complaints, hourly=hourly).collect()
    assert few == [got["C2"]]


def test_suspects_are_compared_with_all_other_meters(spark):
    r = np.random.default_rng(3)
    types = {f"M{i}": "residentiel" if i < 8 else "industriel" if i < 13 else "professionnel" for i in range(14)}
    rows = [(m, day(40 * k), float(r.integers(1, 6)), k == 1) for m in types for k in range(3) if (m, k) != ("M3", 2)]
    readings = spark.createDataFrame(rows, "meter_id string, date date, kwh double, imputed boolean")
    meters = spark.createDataFrame(list(types.items()), "meter_id string, customer_type string")
    suspects = spark.createDataFrame([(i, m, 0.5) for i, m in enumerate(types)], "rank int, meter_id string, score double")
    ends = spark.createDataFrame([(2, "M1", day(5)), (9, "M1", day(3)), (10, "M2", None)], "termination_id long, meter_id string, last_supply_day date")
    cases = spark.createDataFrame(
        [("M1", day(9), "b", "clos")] * 2 + [("M1", day(9), "a", "confirme"), ("M1", day(2), "c", "clos")],
        "meter_id string, detected_on date, fraud_type string, status string",
    )
    got = {row["meter_id"]: row for row in dossiers.suspect_files(suspects, readings, meters, ends, cases).collect()}
    assert set(got) == set(types)
    for m, row in got.items():
        expected = []
        for own in (x for x in rows if x[0] == m):
            others = [x[2] for x in rows if x[1] == own[1] and x[0] != m and types[x[0]] == types[m]]
            expected.append((own[1].replace(day=1), own[2], statistics.median(others) if others else None, int(own[3])))
        assert [tuple(x) for x in row["months"]] == expected
    assert [tuple(x) for x in got["M1"]["past_cases"]] == [(day(2), "c", "clos"), (day(9), "a", "confirme"), (day(9), "b", "clos")]
    assert got["M1"]["last_supply_day"] == day(3) and got["M2"]["last_supply_day"] is None and got["M0"]["past_cases"] == []
