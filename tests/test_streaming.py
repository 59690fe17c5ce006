import datetime as dt
import os
from pathlib import Path

import pytest

from gridspark.plans import ingest
from gridspark.sources.schemas import DELIVERED
from gridspark.sources.store import Store
from gridspark.streaming.deliveries import (
    load_deliveries,
    read_stream_table,
    start_stream,
    stream_daily_deliveries,
    withdraw_deliveries,
)

D = dt.date(2024, 5, 1)


def deliveries(spark):
    """Made-up deliveries: late rows, a re-sent correction, a rejected first arrival later fixed."""
    rows = [
        ("PDL-000001", D, "10", "Docks", D + dt.timedelta(days=1), 1),
        ("PDL-000001", D + dt.timedelta(days=1), "bad", "Docks", D + dt.timedelta(days=2), 2),
        ("PDL-000001", D + dt.timedelta(days=1), "12", "Docks", D + dt.timedelta(days=2), 3),
        ("PDL-000001", D, "11", "Docks", D + dt.timedelta(days=5), 4),  # correction of a stored key
        ("PDL-000002", D, "5", "docks", D + dt.timedelta(days=1), 5),  # rejected zone
        ("PDL-000002", D, "6", "Docks", D + dt.timedelta(days=3), 6),  # later valid re-send
        ("PDL-000002", D + dt.timedelta(days=2), None, "Docks", D + dt.timedelta(days=3), 7),
        ("PDL-000002", D + dt.timedelta(days=3), "7", "Docks", D + dt.timedelta(days=5), 8),
    ]
    return spark.createDataFrame(rows, DELIVERED["daily_readings"])


def prepared_store(spark, root):
    store = Store(spark, root)
    customers = spark.createDataFrame([("CLI-000001", "particulier", "T", "01000", None, 1, 50)], DELIVERED["customers"])
    meters = spark.createDataFrame(
        [("PDL-000001", "CLI-000001", "Docks", "residentiel", 6, "gaz", "ancien", None, "actif"),
         ("PDL-000002", "CLI-000001", "Docks", "residentiel", 6, "gaz", "ancien", None, "actif")],
        DELIVERED["meters"],
    )
    ingest.load_customers(spark, store, customers)
    ingest.load_meters(spark, store, meters)
    return store


def test_stream_matches_loading_deliveries_one_by_one(spark, scratch_dir):
    data = deliveries(spark)
    landing = f"{scratch_dir}/landing"
    data.repartition("delivered_on").write.partitionBy("delivered_on").parquet(landing)

    one_trigger = stream_daily_deliveries(spark, landing, prepared_store(spark, f"{scratch_dir}/a"))
    per_file = stream_daily_deliveries(spark, landing, prepared_store(spark, f"{scratch_dir}/b"), max_files_per_trigger=1)
    a = sorted(map(tuple, one_trigger.collect()))
    b = sorted(map(tuple, per_file.collect()))
    assert a == b

    sequential = prepared_store(spark, f"{scratch_dir}/c")
    for day in sorted({r.delivered_on for r in data.collect()}):
        ingest.load_daily_readings(spark, sequential, data.where(data.delivered_on == day))
    expected = sorted((r.meter_id, r.date, r.kwh, r.zone) for r in sequential.read("readings").collect())
    assert [row[:4] for row in a] == expected

    got = {(r[0], r[1]): (float(r[2]), r[4]) for r in a}
    assert got[("PDL-000001", D)] == (10.0, D + dt.timedelta(days=1))
    assert got[("PDL-000002", D)] == (6.0, D + dt.timedelta(days=3))
    assert got[("PDL-000002", D + dt.timedelta(days=2))] == (6.0, D + dt.timedelta(days=3))


def test_restart_appends_nothing_twice(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    deliveries(spark).repartition("delivered_on").write.partitionBy("delivered_on").parquet(landing)
    store = prepared_store(spark, f"{scratch_dir}/s")
    first = stream_daily_deliveries(spark, landing, store).count()
    again = stream_daily_deliveries(spark, landing, store).count()
    assert first == again == 5


def test_deliveries_load_in_order_whatever_the_age_and_number_of_files(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    deliveries(spark).repartition(8).write.partitionBy("delivered_on").parquet(landing)
    files = sorted(Path(landing).rglob("*.parquet"))
    assert len(files) > 5
    for age, path in enumerate(files):  # the latest delivery arrives first
        os.utime(path, (1_700_000_000 - 60 * age,) * 2)
    results = []
    for name, most in (("one", None), ("each", 1), ("three", 3)):
        store = prepared_store(spark, f"{scratch_dir}/{name}")
        results.append(sorted(map(tuple, stream_daily_deliveries(spark, landing, store, most).collect())))
    assert results[0] == results[1] == results[2]
    assert {(r[0], r[1]): float(r[2]) for r in results[0]}[("PDL-000001", D)] == 10.0


def test_a_run_stopped_before_its_load_is_continued(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    deliveries(spark).write.partitionBy("delivered_on").parquet(landing)
    store = prepared_store(spark, f"{scratch_dir}/s")
    start_stream(spark, landing, store, f"{store.root}/_stream_checkpoint").awaitTermination()
    assert read_stream_table(spark, store).count() == 0
    assert stream_daily_deliveries(spark, landing, store).count() == 5


def test_a_withdrawn_delivery_leaves_what_the_others_report(spark, scratch_dir):
    data = deliveries(spark)
    store = prepared_store(spark, f"{scratch_dir}/s")
    load_deliveries(spark, store, data)
    rows = lambda s: sorted(map(tuple, read_stream_table(spark, s).collect()))
    on = lambda n: D + dt.timedelta(days=n)
    with pytest.raises(ValueError):
        withdraw_deliveries(spark, store, data, on(2), on(1))
    # The first delivery gives way to a correction, the third one's estimate has no successor.
    for number, (first, last) in enumerate([(1, 1), (3, 4), (5, 5)]):
        changed = {(r[0], r[1]): tuple(r)[2:] for r in withdraw_deliveries(spark, store, data, on(first), on(last)).collect()}
        if number == 0:
            assert changed == {("PDL-000001", D): (10, on(1), 11, "Docks", on(5))}
        elif number == 1:
            assert changed == {("PDL-000002", D): (6, on(3), None, None, None), ("PDL-000002", on(2)): (6, on(3), None, None, None)}
        left = data.where(~data.delivered_on.isin([on(1), on(3), on(5)][: number + 1]))
        fresh = prepared_store(spark, f"{scratch_dir}/{number}")
        load_deliveries(spark, fresh, left)
        assert rows(store) == rows(fresh)
        assert withdraw_deliveries(spark, store, data, on(first), on(last)).count() == 0
        load_deliveries(spark, store, data)
        assert rows(store) == rows(fresh)
