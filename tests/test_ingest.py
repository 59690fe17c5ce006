import datetime as dt

from pyspark.sql import functions as F

from gridspark.operators import quality
from gridspark.plans import ingest
from gridspark.sources.schemas import DELIVERED
from gridspark.sources.store import Store

D = dt.date(2024, 3, 1)


def inputs(spark):
    customers = spark.createDataFrame(
        [
            ("CLI-000001", "particulier", "Town", "01234", D, 2, 80),
            ("CLI-000001", "particulier", "Town", "01234", D, 2, 80),  # identical repeat
            ("CLI-000002", "petit_pro", "Town", "01234", None, None, None),
            ("CLI-000003", "particulier", "Town", "01234", D, 8, 80),  # household size out of range
        ],
        DELIVERED["customers"],
    )
    meters = spark.createDataFrame(
        [
            ("PDL-000001", "CLI-000001", "Docks", "residentiel", 6, None, "communicant", None, "actif"),
            ("PDL-000002", "CLI-000002", "Lac-Nord", "professionnel", 36, "gaz", "ancien", D, "actif"),
            ("PDL-000003", "CLI-000003", "Docks", "residentiel", 6, "gaz", "ancien", D, "actif"),  # owner rejected
            ("PDL-000004", "CLI-000002", "Docks", "residentiel", 7, "gaz", "ancien", D, "actif"),  # bad kva
        ],
        DELIVERED["meters"],
    )
    weather = spark.createDataFrame(
        [
            (D, "Docks", 5.0, 1.0, 9.0, 1),
            (D, "Docks", 6.0, 1.0, 9.0, 9),  # later revision, ignored
            (D, "Lac-Nord", None, 3.0, None, 2),
            (D, "Nowhere", 5.0, 1.0, 9.0, 3),
            (D + dt.timedelta(days=1), "Docks", 5.0, 9.0, 1.0, 4),  # min above max
        ],
        DELIVERED["weather"],
    )
    readings = spark.createDataFrame(
        [
            ("PDL-000001", D, "10.5", "Docks", D, 1),
            ("PDL-000001", D, "99", "Docks", D, 5),  # later arrival, collapsed
            ("PDL-000001", D + dt.timedelta(days=1), "NaN", "Docks", D, 2),
            ("PDL-000002", D, "1000000.00", "Lac-Nord", D, 3),  # too large
            ("PDL-000003", D, "4", "Docks", D, 4),  # meter not stored
            ("PDL-000002", D + dt.timedelta(days=1), "3", "lac-nord", D, 6),  # zone spelled wrong
        ],
        DELIVERED["daily_readings"],
    )
    return {"customers": customers, "meters": meters, "weather": weather, "daily_readings": readings}


def report(df):
    return {r.table: (r.rows_read, r.rows_collapsed, r.rows_rejected, r.rows_skipped, r.rows_appended) for r in df.collect()}


def test_nightly_ingest_counts_and_rerun(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    data = inputs(spark)
    first = report(ingest.nightly_ingest(spark, store, data))
    assert first["customers"] == (4, 1, 1, 0, 2)
    assert first["meters"] == (4, 0, 2, 0, 2)
    assert first["weather"] == (5, 1, 2, 0, 2)
    assert first["daily_readings"] == (6, 1, 3, 0, 2)
    for r in first.values():
        assert r[0] == sum(r[1:])
    quarantined = store.read_quarantine("readings").collect()
    rules = sorted(tuple(r.rules) for r in quarantined)
    assert rules == [("kwh",), ("unknown_meter",), ("zone",)]
    before = {t: sorted(map(tuple, store.read(t).collect())) for t in ("customers", "meters", "weather", "readings")}
    second = report(ingest.nightly_ingest(spark, store, data))
    assert all(r[4] == 0 for r in second.values())
    assert second["daily_readings"][3] == 2
    after = {t: sorted(map(tuple, store.read(t).collect())) for t in ("customers", "meters", "weather", "readings")}
    assert before == after
    stored = {(r.meter_id, r.date): r.kwh for r in store.read("readings").collect()}
    assert float(stored[("PDL-000001", D)]) == 10.5
    assert float(stored[("PDL-000001", D + dt.timedelta(days=1))]) == 10.5
    weather = {r.zone: r for r in store.read("weather").collect()}
    assert float(weather["Docks"].temp_mean) == 5.0 and float(weather["Docks"].hdd) == 12.0
    assert float(weather["Lac-Nord"].hdd) == 0.0


def test_changed_value_under_stored_key_is_ignored(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    data = inputs(spark)
    ingest.nightly_ingest(spark, store, data)
    later = spark.createDataFrame([("PDL-000001", D, "77", "Docks", D + dt.timedelta(days=3), 50)], DELIVERED["daily_readings"])
    result = ingest.load_daily_readings(spark, store, later)
    assert (result.rows_skipped, result.rows_appended) == (1, 0)
    assert float(store.read("readings").where(F.col("date") == D).where("meter_id = 'PDL-000001'").first().kwh) == 10.5


def test_batch_means_never_use_stored_rows(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    ingest.nightly_ingest(spark, store, inputs(spark))
    batch = spark.createDataFrame(
        [("PDL-000002", D + dt.timedelta(days=5), "10", "Lac-Nord", D, 100),
         ("PDL-000002", D + dt.timedelta(days=6), None, "Lac-Nord", D, 101)],
        DELIVERED["daily_readings"],
    )
    ingest.load_daily_readings(spark, store, batch)
    got = {r.date: float(r.kwh) for r in store.read("readings").where("meter_id = 'PDL-000002'").collect()}
    assert got[D + dt.timedelta(days=6)] == 10.0


def test_cascade_delete_is_consistent_and_idempotent(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    ingest.nightly_ingest(spark, store, inputs(spark))
    out = {r.table: (r.rows_before, r.rows_removed, r.rows_after) for r in
           ingest.cascade_delete(spark, store, ["CLI-000001", "CLI-000001", "CLI-999999"]).collect()}
    assert out == {"customers": (2, 1, 1), "meters": (2, 1, 1), "readings": (2, 2, 0)}
    again = {r.table: r.rows_removed for r in ingest.cascade_delete(spark, store, ["CLI-000001"]).collect()}
    assert again == {"customers": 0, "meters": 0, "readings": 0}
    assert store.read("weather").count() == 2
    empty = {r.table: r.rows_removed for r in ingest.cascade_delete(spark, store, []).collect()}
    assert set(empty.values()) == {0}


def test_null_values_pass_business_rules(spark):
    weather = spark.createDataFrame([(D, "Docks", 1.0, None, 3.0, 1), (D, "Docks", 1.0, 5.0, 3.0, 2)], DELIVERED["weather"])
    empty_c = spark.createDataFrame([], DELIVERED["customers"])
    empty_m = spark.createDataFrame([], DELIVERED["meters"])
    readings = spark.createDataFrame([], "meter_id string, date date, kwh decimal(12,2), zone string")
    out = quality.rule_violations(empty_c, empty_m, weather, readings).collect()
    assert [(r.row_id, r.rule, r.value) for r in out] == [("2", "temp_order", "5.0>3.0")]


def test_missing_heating_type_fails_only_the_export_contract(spark, scratch_dir):
    store = Store(spark, f"{scratch_dir}/store")
    ingest.nightly_ingest(spark, store, inputs(spark))
    assert store.read("meters").where("meter_id = 'PDL-000001'").count() == 1
    out = quality.export_contract_violations(
        store.read("customers"), store.read("meters"), store.read("weather"), store.read("readings")
    ).collect()
    fields = {(r.table, r.row_id, r.field) for r in out}
    assert ("meters", "PDL-000001", "heating_type") in fields
    assert ("meters", "PDL-000001", "installed_on") in fields
    assert ("customers", "CLI-000002", "joined_on") in fields


def test_duplicate_keys_count_versions(spark):
    rows = [("A", D, "1", "Z", D, 1), ("A", D, "1", "Z", D, 2), ("A", D, "2", "Z", D, 3), ("B", D, "1", "Z", D, 4)]
    df = spark.createDataFrame(rows, DELIVERED["daily_readings"])
    out = quality.duplicate_keys_of(df, "daily_readings", ["meter_id", "date"], ["seq", "delivered_on"]).collect()
    assert [(r.key_value, r.n_rows, r.n_versions) for r in out] == [("A|2024-03-01", 3, 2)]


def test_extreme_values_are_quarantined_and_never_stop_a_load(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    tables = inputs(spark)
    ingest.nightly_ingest(spark, store, tables).collect()
    temperatures = [-999.0, -9999.0, 12000.0, 4.0]
    weather = spark.createDataFrame(
        [(D + dt.timedelta(days=9 + i), "Docks", t, None, None, 100 + i) for i, t in enumerate(temperatures)],
        DELIVERED["weather"],
    )
    ingest.load_weather(spark, store, weather)
    rejected = store.read_quarantine("weather").where(F.col("date") >= D + dt.timedelta(days=9))
    assert [r.rules for r in rejected.orderBy("date").collect()] == [["hdd"], ["hdd", "temp_mean"], ["temp_mean"]]
    assert store.read("weather").where(F.col("date") >= D + dt.timedelta(days=9)).count() == 1


def test_valid_energy_is_never_replaced(spark):
    from gridspark.functions.values import LARGEST_ENERGY, as_energy, parse_kwh

    texts = ["1.25", "99999999999", "1" * 25, "1" * 60, "x"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(as_energy(parse_kwh("t"))).collect()]
    assert [str(v) for v in got] == ["1.25", *[str(LARGEST_ENERGY)] * 3, "None"]


def test_a_truncated_manifest_leaves_the_previous_tables_in_force(spark, scratch_dir):
    from gridspark.sources import fs

    store = Store(spark, scratch_dir)
    ingest.nightly_ingest(spark, store, inputs(spark)).collect()
    store.replace_tables({"customers": store.read("customers").limit(1)})
    fs.write_text(spark, f"{scratch_dir}/_manifests/{2:012d}.json", '{"customers": ')
    assert store.read("customers").count() == 1


def test_a_large_month_is_written_by_several_tasks(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    days = spark.range(40000).selectExpr(
        "concat('PDL-', lpad(id, 6, '0')) AS meter_id", "date'2024-03-05' AS date", "id % 7 AS kwh", "'Docks' AS zone"
    )
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        store.append("readings", days)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    stored = store.read("readings", with_partition=True)
    assert stored.count() == 40000 and len(stored.inputFiles()) > 1
