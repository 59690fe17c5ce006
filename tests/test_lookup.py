import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridspark.operators import lookup
from gridspark.plans import jobs

D = dt.date(2024, 1, 1)
SCHEMA = "meter_id string, date date, kwh decimal(8,2), zone string"


def stored(spark):
    rows = [
        ("A", D, Decimal("9.00"), "Docks"),
        ("A", D + dt.timedelta(days=2), Decimal("9.00"), "Docks"),
        ("B", D + dt.timedelta(days=1), Decimal("4.50"), "Docks"),
        ("C", D, Decimal("1.00"), "Lac-Nord"),
        ("D", D, Decimal("2.00"), None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_zone_stats_latest_date_wins_peak_ties(spark):
    out = {r.zone: r for r in lookup.zone_stats(spark, stored(spark)).collect()}
    assert out["Docks"].max_date == D + dt.timedelta(days=2)
    assert out["Docks"].total_kwh == Decimal("22.50")
    assert out["Quai-Sud"].total_kwh == Decimal("0.00") and out["Quai-Sud"].mean_kwh is None
    assert len(out) == 8
    with pytest.raises(ValueError):
        lookup.zone_stats(spark, stored(spark), "docks")


def test_global_stats_of_empty_table(spark):
    row = lookup.global_stats(spark.createDataFrame([], SCHEMA)).first()
    assert (row.total_kwh, row.mean_kwh, row.n_readings) == (Decimal("0.00"), None, 0)


def test_filter_bounds_are_inclusive_and_checked(spark):
    df = stored(spark)
    assert lookup.filter_zone_dates(df, "Docks", D, D).count() == 1
    assert lookup.filter_zone_dates(df, None, D + dt.timedelta(days=1), None).count() == 2
    with pytest.raises(ValueError):
        lookup.filter_zone_dates(df, "Atlantis")
    with pytest.raises(ValueError):
        lookup.filter_zone_dates(df, None, D + dt.timedelta(days=1), D)


def test_pages_cover_every_row_once(spark):
    df = stored(spark)
    pages = [lookup.paginate(df, ["meter_id", "date"], skip, 2).collect() for skip in (0, 2, 4, 6)]
    positions = [r.position for page in pages for r in page]
    assert positions == [1, 2, 3, 4, 5]
    keys = [(r.meter_id, r.date) for page in pages for r in page]
    assert keys == sorted(keys)
    with pytest.raises(ValueError):
        lookup.paginate(df, ["meter_id"], 0, 1001)
    with pytest.raises(ValueError):
        lookup.paginate(df, ["meter_id"], -1, 10)


def test_monthly_zone_stats_add_up_to_the_zone_totals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    months = jobs.zone_reading_stats_by_month(spark, folder)
    totals = {r.zone: r[1] for r in months.groupBy("zone").agg(F.sum("total_kwh")).collect()}
    peaks = {r.zone: r[1] for r in months.groupBy("zone").agg(F.max("max_kwh")).collect()}
    for row in jobs.zone_reading_stats(spark, folder).collect():
        assert totals.get(row.zone, 0) == row.total_kwh and peaks.get(row.zone) == row.max_kwh


def test_pages_together_return_every_row_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for page, key in ((jobs.customers_page, "customer_id"), (jobs.meters_page, "meter_id")):
        rows, skip = [], 0
        while part := page(spark, folder, skip=skip, limit=5).collect():
            rows += part
            skip += 5
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        assert [r[key] for r in rows] == sorted({r[key] for r in rows})
    last = jobs.weather_page(spark, folder, skip=5000, limit=3).collect()
    everything = sorted((r.date, r.zone) for r in jobs.weather_by_zone_dates(spark, folder).collect())
    assert [(r.date, r.zone) for r in last] == everything[5000:5003]


def test_deep_pages_of_filtered_rows_equal_the_sorted_rows(spark, data_root, monkeypatch):
    folder, asked = f"{data_root}/sf0.001", {"zone": "Docks", "start": "2024-02-10"}
    rows = jobs.readings_by_zone_dates(spark, folder, **asked).collect()
    want = sorted((r.meter_id, r.date, r.kwh) for r in rows)
    found = lambda skip: [tuple(r)[:4] for r in jobs.readings_page(spark, folder, **asked, skip=skip, limit=7).collect()]
    near = found(20)
    monkeypatch.setattr(jobs, "TOP_ROWS", 10)
    assert near == found(20) == [(21 + i, *want[20 + i]) for i in range(7)]
    assert found(len(want) - 2) == [(len(want) - 1 + i, *want[i - 2]) for i in range(2)]
    assert found(len(want)) == [] and jobs.readings_page(spark, folder, zone="Docks", skip=20, limit=1).first().date < dt.date(2024, 2, 10)
