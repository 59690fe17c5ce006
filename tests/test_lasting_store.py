"""A store that later deliveries continue: CSV text, keyed loads and late corrections. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridspark.plans import ingest, jobs
from gridspark.sources import readers
from gridspark.sources.schemas import DELIVERED
from gridspark.sources.sinks import csv_sink
from gridspark.sources.store import MonthlyTable, Store

D = dt.date(2024, 3, 1)
ODD_TOWNS = [' outer ', 'say "hi", ok', "two\nlines", "cr\r\nlf", "back\\slash", '"', "tab\t", "l'été", "#5", "", None]


def customers(spark, n=2):
    rows = [(f"CLI-{i:06d}", "particulier", "Town", "01000", D, 1, 50) for i in range(n)]
    return spark.createDataFrame(rows, DELIVERED["customers"])


def meters(spark, n=2):
    rows = [(f"PDL-{i:06d}", f"CLI-{i:06d}", "Docks", "residentiel", 6, None, "ancien", None, "actif") for i in range(n)]
    return spark.createDataFrame(rows, DELIVERED["meters"])


def readings(spark, rows):
    made = [(f"PDL-{m:06d}", D + dt.timedelta(days=d), kwh, "Docks", D, seq) for seq, (m, d, kwh) in enumerate(rows)]
    return spark.createDataFrame(made, DELIVERED["daily_readings"])


def test_text_survives_comma_separated_files(spark, scratch_dir):
    rows = [(f"CLI-{i}", "particulier", town, "01000", D, None, i) for i, town in enumerate(ODD_TOWNS)]
    csv_sink(spark.createDataFrame(rows, DELIVERED["customers"]), f"{scratch_dir}/customers.csv")
    back = readers.delivered(spark, scratch_dir, "customers", "csv")
    assert {r["floor_area_m2"]: r["town"] for r in back.collect()} == {i: town or None for i, town in enumerate(ODD_TOWNS)}


def delivery(spark, folder, rows, n=2):
    csv_sink(customers(spark, n), f"{folder}/customers.csv")
    csv_sink(meters(spark, n), f"{folder}/meters.csv")
    csv_sink(spark.createDataFrame([(D, "Docks", 4.0, None, None, 1)], DELIVERED["weather"]), f"{folder}/weather.csv")
    csv_sink(readings(spark, rows), f"{folder}/daily_readings.csv")


def test_later_deliveries_continue_the_store(spark, scratch_dir):
    first, second, store = f"{scratch_dir}/1", f"{scratch_dir}/2", f"{scratch_dir}/store"
    delivery(spark, first, [(0, 0, "10"), (0, 1, "20"), (1, 0, "n/a"), (2, 0, "1")])
    delivery(spark, second, [(0, 1, "99"), (0, 2, "ERR"), (2, 0, "7"), (0, 40, "5")], n=3)
    appended = lambda report: {r["table"]: r["rows_appended"] for r in report.collect()}
    assert appended(jobs.ingest_delivery(spark, first, store))["daily_readings"] == 3
    assert appended(jobs.ingest_delivery(spark, second, store)) == {"customers": 1, "meters": 1, "weather": 0, "daily_readings": 3}
    assert set(appended(jobs.ingest_delivery(spark, second, store)).values()) == {0}
    stored = Store(spark, store).read("readings", details=True).collect()
    got = {(r["meter_id"][-1], (r["date"] - D).days): (float(r["kwh"]), r["imputed"], r["load"]) for r in stored}
    # The gap of the second delivery is filled from its own values (99 and 5), never from stored ones.
    assert got == {
        ("0", 0): (10.0, False, 1), ("0", 1): (20.0, False, 1), ("1", 0): (10.33, True, 1),
        ("0", 2): (52.0, True, 2), ("2", 0): (7.0, False, 2), ("0", 40): (5.0, False, 2),
    }
    quarantine = Store(spark, store).read_quarantine("readings").collect()
    assert [(r["raw_kwh"], r["rules"]) for r in quarantine] == [("1", ["unknown_meter"])]
    assert Store(spark, store).reports().groupBy("load").count().count() == 3


@pytest.fixture()
def filled(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    rows = readings(spark, [(0, 0, "10"), (0, 1, "x"), (0, 40, "30"), (0, 0, "11"), (0, 0, "bad"), (0, 1, "7.005"), (0, 40, "1" * 30)])
    ingest.load_customers(spark, store, customers(spark))
    ingest.load_meters(spark, store, meters(spark))
    ingest.load_daily_readings(spark, store, rows)
    return store, rows


def test_corrections_rewrite_only_their_months(spark, scratch_dir, filled):
    store, rows = filled
    april = lambda: [path for path in store.read("readings").inputFiles() if "month_start=2024-04" in path]
    untouched = april()
    assert untouched
    restated = ingest.apply_late_corrections(spark, store, rows, f"{scratch_dir}/restated").collect()
    got = {(r["date"] - D).days: (r["kwh"], r["stored_kwh"], r["source_seq"], r["changed"]) for r in restated}
    assert got == {
        0: (Decimal("11.00"), Decimal("10.00"), 3, True),
        1: (Decimal("7.01"), Decimal("20.00"), 5, True),
        40: (Decimal("30.00"), Decimal("30.00"), 2, False),
    }
    assert sorted(float(r["kwh"]) for r in store.read("readings").collect()) == [7.01, 11.0, 30.0]
    assert april() == untouched
    again = ingest.apply_late_corrections(spark, store, rows, f"{scratch_dir}/again")
    assert again.where("changed").count() == 0 and again.count() == 3
    # Later loads go on in the version that is in force, for old and for new months.
    ingest.load_daily_readings(spark, store, readings(spark, [(0, 0, "99"), (0, 3, "4"), (0, 70, "5")]))
    assert sorted(float(r["kwh"]) for r in store.read("readings").collect()) == [4.0, 5.0, 7.01, 11.0, 30.0]


def test_a_stopped_correction_leaves_the_old_readings(spark, scratch_dir, filled, monkeypatch):
    store, rows = filled
    before = sorted(map(tuple, store.read("readings").collect()))

    def stop(self, manifest):
        raise RuntimeError("stopped")

    monkeypatch.setattr(Store, "_switch", stop)
    with pytest.raises(RuntimeError):
        ingest.apply_late_corrections(spark, store, rows, f"{scratch_dir}/restated")
    assert sorted(map(tuple, Store(spark, store.root).read("readings").collect())) == before


def test_means_come_from_delivered_values(spark):
    from gridspark.operators.cleaning import clean_daily_readings

    rows = readings(spark, [(0, 0, "1.004"), (0, 1, "1.004"), (0, 2, "1.007"), (0, 3, "bad"), (1, 0, "9" * 25), (1, 1, "2" * 400)])
    got = {(r["meter_id"][-1], (r["date"] - D).days): float(r["kwh"]) for r in clean_daily_readings(rows).collect()}
    assert got[("0", 3)] == 1.01
    # A number beyond the column's range counts in full and stays too large for the store; one without end is invalid.
    assert got[("1", 0)] == got[("1", 1)] == 9999999999.99
    huge = clean_daily_readings(readings(spark, [(0, 0, "20000000000"), (1, 0, "1"), (2, 0, None), (3, 0, "1")]))
    assert huge.where(F.col("imputed")).first()["kwh"] == Decimal("6666666667.33")


def test_archived_readings_leave_the_store_and_stay_away(spark, filled):
    store, rows = filled
    ingest.load_daily_readings(spark, store, readings(spark, [(1, 0, "3"), (1, 40, "4"), (1, 80, "5")]))
    energy = lambda: sum(r["kwh"] for r in store.read("readings").collect())
    archived = lambda: sum(r["total_kwh"] for r in store.read_archive().collect())
    total = energy()
    with pytest.raises(ValueError):
        ingest.archive_old_readings(store, dt.date(2024, 4, 2))
    april, may = dt.date(2024, 4, 1), dt.date(2024, 5, 1)
    first = {(r["meter_id"][-1], r["month"]): (r["n_readings"], float(r["total_kwh"])) for r in ingest.archive_old_readings(store, april).collect()}
    assert first == {("0", D): (2, 30.0), ("1", D): (1, 3.0)}
    assert energy() + archived() == total and store.read("readings").where(F.col("date") < april).count() == 0
    assert ingest.archive_old_readings(store, april).count() == 0
    ingest.load_daily_readings(spark, store, readings(spark, [(0, 0, "10"), (0, 2, "9"), (0, 41, "1")]))
    assert energy() + archived() == total + 1
    later = ingest.archive_old_readings(store, may).collect()
    assert {r["month"] for r in later} == {april} and energy() + archived() == total + 1
    ingest.archive_old_readings(store, april)
    assert store.keep_from() == may


def test_a_stopped_archive_keeps_all_energy(spark, filled, monkeypatch):
    store, _ = filled
    before = sorted(map(tuple, store.read("readings").collect()))
    monkeypatch.setattr(Store, "_switch", lambda self, manifest: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        ingest.archive_old_readings(store, dt.date(2024, 4, 1))
    again = Store(spark, store.root)
    assert sorted(map(tuple, again.read("readings").collect())) == before and again.read_archive() is None


def test_a_refreshed_table_equals_a_new_one(spark, scratch_dir, filled, monkeypatch):
    store, _ = filled
    weather = lambda days: spark.createDataFrame([(D + dt.timedelta(days=d), "Docks", 4.0, None, None, d) for d in days], DELIVERED["weather"])
    table = MonthlyTable(spark, f"{scratch_dir}/analytic")
    refresh = lambda t=table: [tuple(r) for r in ingest.refresh_analytic_table(spark, store, t).collect()]
    stored = lambda t=table: sorted(map(str, t.read().drop("month_start").collect()))
    april, may = dt.date(2024, 4, 1), dt.date(2024, 5, 1)
    assert refresh() == []
    ingest.load_weather(spark, store, weather([0, 1]))
    assert refresh() == [(D, 2, 2, True)]
    # New readings without weather change nothing; weather for stored readings adds their month.
    ingest.load_daily_readings(spark, store, readings(spark, [(1, 5, "3"), (1, 70, "4")]))
    assert refresh() == [(D, 2, 0, False)]
    march = table.read(["2024-03-01"]).inputFiles()
    ingest.load_weather(spark, store, weather([40, 70]))
    before = stored()
    with monkeypatch.context() as stop:
        stop.setattr(MonthlyTable, "_switch", lambda self, manifest: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh()
    assert stored() == before
    assert refresh() == [(D, 2, 0, False), (april, 1, 1, True), (may, 1, 1, True)]
    assert table.read(["2024-03-01"]).inputFiles() == march
    assert refresh() == [(D, 2, 0, False), (april, 1, 0, False), (may, 1, 0, False)]
    new = MonthlyTable(spark, f"{scratch_dir}/new")
    refresh(new)
    assert stored() == stored(new)
