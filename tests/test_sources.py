import datetime as dt
import json
import os
from decimal import Decimal
from pathlib import Path

from gridspark.sources import readers, sinks
from gridspark.sources.schemas import DELIVERED
from gridspark.sources.sinks import csv_sink, json_sink


def test_csv_scan_uses_the_declared_schema(spark, scratch_dir):
    # made-up export lines: a quoted town, an empty household size, a postal code with a leading zero
    text = (
        "customer_id,segment,town,postal_code,joined_on,household_size,floor_area_m2\n"
        'CLI-000001,particulier,"Saint-Jean, le Haut",01234,2020-05-01,,75\n'
        "CLI-000002,petit_pro,Town,75001,,3,\n"
    )
    path = os.path.join(scratch_dir, "customers.csv")
    with open(path, "w") as f:
        f.write(text)
    df = readers.delivered(spark, scratch_dir, "customers", fmt="csv")
    assert df.schema == DELIVERED["customers"]
    rows = {r.customer_id: r for r in df.collect()}
    assert rows["CLI-000001"].postal_code == "01234"
    assert rows["CLI-000001"].town == "Saint-Jean, le Haut"
    assert rows["CLI-000001"].household_size is None
    assert rows["CLI-000002"].joined_on is None and rows["CLI-000002"].household_size == 3


def test_energy_text_stays_text_on_csv(spark, scratch_dir):
    text = "meter_id,date,kwh,zone,delivered_on,seq\nPDL-1,2024-01-01, 12.50 ,Docks,2024-01-02,1\nPDL-1,2024-01-02,\"1,5\",Docks,2024-01-03,2\n"
    with open(os.path.join(scratch_dir, "daily_readings.csv"), "w") as f:
        f.write(text)
    rows = readers.delivered(spark, scratch_dir, "daily_readings", fmt="csv").orderBy("seq").collect()
    assert [r.kwh for r in rows] == [" 12.50 ", "1,5"]


def test_csv_and_json_sinks_round_trip(spark, scratch_dir):
    rows = [("PDL-1", dt.date(2024, 1, 1), Decimal("1.50"), None), ("PDL-2", dt.date(2024, 1, 2), None, "Docks")]
    df = spark.createDataFrame(rows, "meter_id string, date date, kwh decimal(8,2), zone string")
    csv_sink(df, os.path.join(scratch_dir, "csv"))
    back = spark.read.schema(df.schema).option("header", True).csv(os.path.join(scratch_dir, "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    json_sink(df, os.path.join(scratch_dir, "json"))
    lines = []
    for name in sorted(os.listdir(os.path.join(scratch_dir, "json"))):
        if name.endswith(".json"):
            with open(os.path.join(scratch_dir, "json", name)) as f:
                lines += [json.loads(x) for x in f if x.strip()]
    by_id = {x["meter_id"]: x for x in lines}
    assert by_id["PDL-1"]["zone"] is None and "zone" in by_id["PDL-1"]
    assert by_id["PDL-2"]["kwh"] is None and by_id["PDL-1"]["date"] == "2024-01-01"
    assert by_id["PDL-1"]["kwh"] == 1.5


def test_large_csv_exports_come_in_many_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_ROWS_PER_FILE", 10)
    sinks.csv_sink(spark.range(95).coalesce(1), f"{scratch_dir}/out")
    assert len(list(Path(scratch_dir, "out").glob("*.csv"))) == 10
    assert spark.read.option("header", True).csv(f"{scratch_dir}/out").distinct().count() == 95
