import contextlib
import datetime as dt
import io
import os

import pytest

from gridspark.operators import features as feat
from gridspark.operators import alerts, cleaning, corrections, lookup, marts, quality, registers
from gridspark.plans.workspace import Workspace
from gridspark.streaming.deliveries import earliest_valid

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


@pytest.fixture(scope="module")
def store(spark, data_root):
    return Workspace(spark, os.path.join(data_root, "sf0.001")).store()


def test_lookup_filters_reach_the_scan_and_prune_months(store):
    plan = plan_text(lookup.stored_readings_by_zone_dates(store, "Docks", dt.date(2024, 3, 5), dt.date(2024, 4, 10)))
    assert "PartitionFilters: [isnotnull(month_start" in plan
    assert "EqualTo(zone,Docks)" in plan
    assert "GreaterThanOrEqual(date,2024-03-05)" in plan
    assert "ReadSchema: struct<meter_id:string,date:date,kwh:decimal(8,2),zone:string>" in plan


def test_analytic_table_broadcasts_dimensions_and_stays_in_the_jvm(store):
    plan = plan_text(marts.analytic_table(store.read("readings"), store.read("meters"), store.read("customers"),
                                          store.read("weather")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_fraud_features_shuffle_readings_once_by_meter(store):
    plan = plan_text(feat.meter_profile(marts.readings_with_meter(store.read("readings"), store.read("meters"))))
    assert plan.count("Exchange hashpartitioning(meter_id") == 1
    assert "SinglePartition" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_delivered_rows_are_dealt_by_key_before_they_are_sorted(spark):
    raw = spark.createDataFrame([], "meter_id string, date date, kwh string, zone string, seq bigint")
    stored = spark.createDataFrame([], "meter_id string, date date, kwh decimal(8,2), zone string")
    plan = plan_text(cleaning.first_arrival(raw, ["meter_id", "date"]))
    assert plan.count("Exchange") == 1 and plan.rindex("Exchange") > plan.rindex("Aggregate")
    plan = plan_text(corrections.restated_readings(stored, raw))
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_valid_readings_of_deliveries_are_sorted_only_after_the_shuffle(spark):
    schema = "meter_id string, date date, kwh decimal(12,2), zone string, delivered_on date, rules array<string>"
    plan = plan_text(earliest_valid(spark.createDataFrame([], schema)))
    assert plan.count("Exchange") == 1 and plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_means_of_one_batch_follow_from_totals_per_meter_and_zone(spark):
    day_numbers = spark.range(4)
    kept = day_numbers.selectExpr("'A' as meter_id", "'Docks' as zone", "if(id > 0, double(id), null) as value")
    fills = cleaning.imputation_fills(kept)
    assert "Range" in plan_text(kept) and "Range" not in plan_text(fills)
    assert [(row.meter_id, row.zone, float(row.fill)) for row in fills.collect()] == [("A", "Docks", 2.0)]


def test_stuck_registers_hold_no_group_for_every_reading(spark):
    readings = spark.createDataFrame([], "meter_id string, date date, kwh decimal(8,2)")
    meters = spark.createDataFrame([], "meter_id string, zone string, customer_type string")
    assert "Aggregate" not in plan_text(registers.stuck_registers(readings, meters))


def test_drops_add_up_each_reading_once(spark):
    readings = spark.createDataFrame([], "meter_id string, date date, kwh decimal(8,2)")
    meters = spark.createDataFrame([], "meter_id string, customer_type string")
    sums = [line for line in plan_text(alerts.recent_drops(readings, meters)).splitlines() if "sum(" in line and "Window" in line]
    assert sums and all("unboundedpreceding$(), currentrow$()" in line for line in sums)


def test_delivered_rows_are_sorted_by_day_before_text(spark):
    raw = spark.createDataFrame([], "meter_id string, date date, kwh string, seq bigint")
    assert "Sort [date" in plan_text(cleaning.first_arrival(raw, ["meter_id", "date"]))


def test_problems_are_gathered_for_broken_rows_only(spark):
    readings = spark.createDataFrame([], "meter_id string, date date, kwh decimal(12,2), zone string")
    for rows in (
        quality._schema_checks(readings, "readings", readings["meter_id"], []),
        quality._violations(readings, "readings", readings["meter_id"], [("kwh", readings["kwh"] < 0, readings["kwh"])]),
    ):
        plan = rows._jdf.queryExecution().analyzed().toString()
        assert plan.index("Generate") < plan.index("Filter")
