"""Insert-only loading of delivered tables into the store.

Each load classifies every delivered row once - collapsed (identical repeat
or later arrival of a kept key), rejected (with the rules it broke), skipped
(key already stored) or new - and writes that classification to a staging
folder. The new rows are appended from the staged copy, so the rows compared
with the store are exactly the rows appended, and a rerun after a stop
appends nothing twice. Rejected rows go to the quarantine.

Loads run in dependency order: customers, meters, weather, readings.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.values import heating_degree_days
from gridspark.operators.cleaning import clean_readings_with_levels, first_arrival
from gridspark.operators.corrections import restated_readings
from gridspark.operators.marts import analytic_table
from gridspark.operators.quality import (
    broken,
    customer_load_rules,
    flag_conflicts,
    meter_load_rules,
    reading_load_rules,
    weather_load_rules,
)
from gridspark.sources.schemas import DELIVERED, KEYS, STORED, TEMPERATURE
from gridspark.sources.sinks import written
from gridspark.sources.store import PARTITION_COLUMN, MonthlyTable, Store

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("rows_collapsed", T.LongType(), False),
        T.StructField("rows_rejected", T.LongType(), False),
        T.StructField("rows_skipped", T.LongType(), False),
        T.StructField("rows_appended", T.LongType(), False),
    ]
)

STATUS_REJECTED = "rejected"
STATUS_SKIPPED = "skipped"
STATUS_NEW = "new"


@dataclass
class LoadResult:
    """What one load did; ``appended`` holds the rows written by this run."""

    table: str
    rows_read: int
    rows_collapsed: int
    rows_rejected: int
    rows_skipped: int
    rows_appended: int
    appended: DataFrame
    staged: DataFrame

    def report_row(self) -> tuple:
        return (self.table, self.rows_read, self.rows_collapsed, self.rows_rejected, self.rows_skipped, self.rows_appended)


def _status(rules_col: str, stored_col: str) -> F.Column:
    return (
        F.when(F.size(rules_col) > 0, STATUS_REJECTED)
        .when(F.col(stored_col), STATUS_SKIPPED)
        .otherwise(STATUS_NEW)
    )


def _stored_flag(df: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    marks = stored.select(*keys).distinct().withColumn("_stored", F.lit(True))
    return df.join(marks, keys, "left").withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False)))


def _finish(spark: SparkSession, store: Store, table: str, report_name: str, classified: DataFrame,
            observation: Observation, columns: list[str], details: tuple[str, ...] = ()) -> LoadResult:
    """Stage the classification, quarantine rejects, append new rows and count.

    The counts per status are observed while the staging copy is written, so
    no extra pass over the classified rows is needed. ``details`` are further
    columns that go to the store and the quarantine but aren't part of the result.
    """
    run_id = uuid.uuid4().hex[:12]
    staging = store.staging_path(table, run_id)
    status = Observation()
    observed = classified.select(*columns, *details, "_rules", "_status").observe(
        status,
        *[F.count_if(F.col("_status") == s).alias(s) for s in (STATUS_NEW, STATUS_REJECTED, STATUS_SKIPPED)],
    )
    observed.write.mode("overwrite").parquet(staging)
    rows_read = int(observation.get["rows_read"])
    counts = {k: int(v) for k, v in status.get.items()}
    staged = spark.read.parquet(staging)
    n_new, n_rejected, n_skipped = counts[STATUS_NEW], counts[STATUS_REJECTED], counts[STATUS_SKIPPED]
    if n_rejected:
        rejected = staged.where(F.col("_status") == STATUS_REJECTED)
        store.quarantine(table, rejected.select(*columns, *details, F.col("_rules").alias("rules")), run_id)
    new = staged.where(F.col("_status") == STATUS_NEW)
    if n_new:
        store.append(table, new.select(*columns, *details))
    kept = n_new + n_rejected + n_skipped
    return LoadResult(report_name, rows_read, rows_read - kept, n_rejected, n_skipped, n_new, new.select(*columns), staged)


def _observed(df: DataFrame, name: str, *more: F.Column) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows_read"), *more), obs


def load_customers(spark: SparkSession, store: Store, delivered: DataFrame) -> LoadResult:
    """Validate delivered customers and append the new valid ones.

    Identical repeats count once; two different rows with one customer_id are
    both rejected; customers already stored are skipped even if changed.
    """
    cols = [f.name for f in DELIVERED["customers"].fields]
    raw, obs = _observed(delivered.select(*cols), "customers")
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_multiplicity"))
    checked = flag_conflicts(distinct, ["customer_id"]).withColumn("_rules", broken(customer_load_rules()))
    classified = _stored_flag(checked, store.read("customers"), ["customer_id"]).withColumn(
        "_status", _status("_rules", "_stored")
    )
    return _finish(spark, store, "customers", "customers", classified, obs, cols)


def load_meters(spark: SparkSession, store: Store, delivered: DataFrame) -> LoadResult:
    """Validate delivered meters against rules and stored customers; append new valid meters."""
    cols = [f.name for f in DELIVERED["meters"].fields]
    raw, obs = _observed(delivered.select(*cols), "meters")
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_multiplicity"))
    customers = store.read("customers").select("customer_id").distinct().withColumn("_customer_known", F.lit(True))
    checked = (
        flag_conflicts(distinct, ["meter_id"])
        .join(customers, "customer_id", "left")
        .withColumn("_customer_known", F.coalesce(F.col("_customer_known"), F.lit(False)))
        .withColumn("_rules", broken(meter_load_rules()))
    )
    classified = _stored_flag(checked, store.read("meters"), ["meter_id"]).withColumn(
        "_status", _status("_rules", "_stored")
    )
    return _finish(spark, store, "meters", "meters", classified, obs, cols)


def prepare_weather(delivered: DataFrame) -> DataFrame:
    """First report per (date, zone) with heating degree-days; temperatures still doubles."""
    kept = first_arrival(delivered.select(*[f.name for f in DELIVERED["weather"].fields]), ["date", "zone"])
    return kept.withColumn("hdd", heating_degree_days("temp_mean"))


def load_weather(spark: SparkSession, store: Store, delivered: DataFrame) -> LoadResult:
    """Keep the first report per (date, zone), add degree-days, validate and append new days."""
    raw, obs = _observed(delivered, "weather")
    kept = prepare_weather(raw).withColumn("_rules", broken(weather_load_rules()))
    stored_cols = [f.name for f in STORED["weather"].fields]
    typed = kept.withColumns({c: F.col(c).try_cast(TEMPERATURE) for c in ("temp_mean", "temp_min", "temp_max")})
    classified = (
        _stored_flag(typed, store.read("weather"), list(KEYS["weather"]))
        .withColumn("_status", _status("_rules", "_stored"))
        .withColumn("_multiplicity", F.lit(1))
    )
    return _finish(spark, store, "weather", "weather", classified, obs, stored_cols)


def classify_readings(store: Store, cleaned: DataFrame, months: list) -> DataFrame:
    """Classify each row of a batch of delivered readings that was cleaned with its levels.

    The stored keys compared with are restricted to the months the batch
    touches, so the anti join prunes the store's month folders. Readings past
    their retention date are skipped.
    """
    meters = store.read("meters").select("meter_id").distinct().withColumn("_meter_known", F.lit(True))
    checked = (
        cleaned.join(meters, "meter_id", "left")
        .withColumn("_meter_known", F.coalesce(F.col("_meter_known"), F.lit(False)))
        .withColumn("_rules", broken(reading_load_rules()))
    )
    stored = store.readings_in_months(months)
    classified = (
        _stored_flag(checked, stored, list(KEYS["readings"]))
        .withColumn("_status", _status("_rules", "_stored"))
        .withColumn("_multiplicity", F.lit(1))
    )
    keep_from = store.keep_from()
    if keep_from is None:
        return classified
    expired = F.col("date") < F.lit(keep_from)
    return classified.withColumn("_status", F.when(expired, STATUS_SKIPPED).otherwise(F.col("_status")))


def load_daily_readings(spark: SparkSession, store: Store, delivered: DataFrame, load: int | None = None) -> LoadResult:
    """Clean one delivered batch, validate it and append readings whose (meter_id, date) is new.

    Means for imputation come from this batch only.
    """
    columns = [f.name for f in DELIVERED["daily_readings"].fields]
    months = F.collect_set(F.trunc("date", "month")).alias("months")
    raw, obs = _observed(delivered.select(*columns), "daily_readings", months)
    cleaned = clean_readings_with_levels(raw)
    classified = classify_readings(store, cleaned, obs.get["months"]).withColumn("load", F.lit(load))
    result = _finish(spark, store, "readings", "daily_readings", classified, obs,
                     ["meter_id", "date", "kwh", "zone"], ("imputed", "load", "raw_kwh"))
    result.appended = result.appended.withColumn("kwh", F.col("kwh").cast(STORED["readings"]["kwh"].dataType))
    return result


def nightly_ingest(spark: SparkSession, store: Store, inputs: dict[str, DataFrame]) -> DataFrame:
    """Load customers, meters, weather and readings in that order; return the load report.

    A failing load raises and stops the later ones; rerunning completes the
    store without duplicates because every load is keyed and insert-only.
    """
    steps = (
        ("customers", load_customers),
        ("meters", load_meters),
        ("weather", load_weather),
        ("daily_readings", load_daily_readings),
    )
    number = store.next_load()
    rows = []
    for name, load in steps:
        more = {"load": number} if name == "daily_readings" else {}
        rows.append(load(spark, store, inputs[name], **more).report_row())
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    store.add_report(report, number)
    return report


def ingest_audit(store: Store, batch: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Counts of loading a batch, given cleaned with its levels, computed without writing anything."""
    months = [r[0] for r in cleaned.select(F.trunc("date", "month")).distinct().collect()]
    classified = classify_readings(store, cleaned, months)
    kept = classified.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("level") > 0).alias("values_invalid"),
        F.count_if(F.col("level").between(1, 3)).alias("values_imputed"),
        F.count_if(F.col("level") == 4).alias("values_set_to_zero"),
        F.count_if(F.col("kwh").isNull()).alias("values_still_missing"),
        F.count_if(F.col("_stored")).alias("rows_already_stored"),
        F.count_if(~F.col("_stored")).alias("rows_to_insert"),
    )
    read = batch.agg(F.count(F.lit(1)).alias("rows_read"))
    return read.crossJoin(kept).select(
        "rows_read",
        (F.col("rows_read") - F.col("kept")).alias("duplicates_dropped"),
        "values_invalid",
        "values_imputed",
        "values_set_to_zero",
        "values_still_missing",
        "rows_already_stored",
        "rows_to_insert",
    )


def cascade_delete(spark: SparkSession, store: Store, customer_ids: list[str]) -> DataFrame:
    """Remove customers with their meters and those meters' readings; report per table.

    Unknown ids are ignored and repeats count once. The surviving tables are
    written as new versions and switched to together, so a stop midway leaves
    the previous consistent store in place.
    """
    ids = spark.createDataFrame([(c,) for c in sorted(set(customer_ids))], "customer_id string")
    customers = store.read("customers")
    meters = store.read("meters")
    readings = store.read("readings", details=True)
    gone_meters = meters.join(ids, "customer_id", "left_semi").select("meter_id")
    before = {"customers": customers.count(), "meters": meters.count(), "readings": readings.count()}
    removed = {
        "customers": customers.join(ids, "customer_id", "left_semi").count(),
        "meters": gone_meters.count(),
    }
    removed["readings"] = readings.join(gone_meters, "meter_id", "left_semi").count() if removed["meters"] else 0
    if any(removed.values()):
        store.replace_tables(
            {
                "customers": customers.join(ids, "customer_id", "left_anti"),
                "meters": meters.join(ids, "customer_id", "left_anti"),
                "readings": readings.join(gone_meters, "meter_id", "left_anti"),
            }
        )
    rows = [(t, before[t], removed[t], before[t] - removed[t]) for t in ("customers", "meters", "readings")]
    return spark.createDataFrame(rows, "table string, rows_before bigint, rows_removed bigint, rows_after bigint")


def apply_late_corrections(spark: SparkSession, store: Store, daily_readings: DataFrame, path: str) -> DataFrame:
    """Restate stored readings from later deliveries; returns every stored reading, before and after.

    The restated readings are written to ``path`` first. Only months with a changed
    value are then rewritten, and the store switches to them at once, so a stop
    midway leaves the previous readings in force. A second run changes nothing.
    """
    restated = written(spark, restated_readings(store.read("readings", details=True), daily_readings), path)
    month = F.trunc("date", "month")
    months = [row[0] for row in restated.where("changed").select(month).distinct().collect()]
    if months:
        newer = restated.where(month.isin(months))
        estimated = F.col("imputed") & F.col("source_seq").isNull()
        store.replace_months(months, newer.withColumn("imputed", estimated))
    return restated.select("meter_id", "date", "kwh", "stored_kwh", "zone", "source_seq", "changed")


def archive_old_readings(store: Store, keep_from: dt.date) -> DataFrame:
    """Replace stored readings dated before ``keep_from`` by monthly totals per meter; returns these totals.

    ``keep_from`` is the first day of a month, so only whole months leave and no other
    is read or written. Later loads skip readings of dates before it. Files of the old
    versions stay on disk, where no reader of the store finds them, until they are purged.
    """
    if keep_from.day != 1:
        raise ValueError("keep_from must be the first day of a month")
    old = store.read("readings", with_partition=True).where(F.col(PARTITION_COLUMN) < F.lit(keep_from))
    totals = old.groupBy("meter_id", F.col(PARTITION_COLUMN).alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("kwh").cast("decimal(28,2)").alias("total_kwh")
    )
    return store.archive(totals, keep_from)


def refresh_analytic_table(spark: SparkSession, store: Store, table: MonthlyTable) -> DataFrame:
    """Bring the analytic table up to date with the store; returns its months and what was added to them.

    The table notes for each month which reading files and which weather it was made
    from. Only months for which these changed are joined again, and only those whose
    rows changed are written. They come into force together, so a stop midway leaves
    the previous table. The first run builds the whole table.
    """
    known = table.notes()
    digest = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string")
    stored_weather = store.read("weather")
    by_month = stored_weather.groupBy(F.trunc("date", "month").alias("month")).agg(digest(*stored_weather.columns).alias("digest"))
    weather = {row["month"].isoformat(): row["digest"] for row in by_month.collect()}
    files = store.month_files()
    source = {m: hashlib.sha256(json.dumps([files.get(m), weather.get(m)]).encode()).hexdigest() for m in {*files, *known}}
    stale = sorted(m for m in source if known.get(m, {}).get("source") != source[m])
    notes, added, changed = {}, {}, []
    if stale:
        readings = store.readings_in_months([dt.date.fromisoformat(m) for m in stale])
        rows = analytic_table(readings, store.read("meters"), store.read("customers"), stored_weather)
        month = F.trunc("date", "month").cast("string")
        found = rows.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows"), digest(*rows.columns).alias("digest"))
        now = {row["month"]: {"rows": row["rows"], "digest": row["digest"]} for row in found.collect()}
        notes = {m: now.get(m, {"rows": 0, "digest": None}) | {"source": source[m]} for m in stale}
        changed = [m for m in stale if notes[m]["digest"] != known.get(m, {}).get("digest")]
        for m in set(stale) & set(known) - set(changed):
            notes[m]["version"] = known[m]["version"]
        newer = rows.where(month.isin(changed))
        before = table.read(changed)
        fresh = newer if before is None else newer.join(before.select("meter_id", "date"), ["meter_id", "date"], "left_anti")
        added = {row["month"]: row["count"] for row in fresh.groupBy(month.alias("month")).count().collect()} if changed else {}
        table.replace(newer if changed else None, notes)
    report = [
        (dt.date.fromisoformat(m), n["rows"], added.get(m, 0), m in changed)
        for m, n in sorted((known | notes).items()) if n["rows"]
    ]
    return spark.createDataFrame(report, "month date, n_rows bigint, n_added bigint, rewritten boolean")
