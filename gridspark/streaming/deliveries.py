"""Streaming ingestion of daily-reading deliveries into the insert-only store.

Delivery files land in a folder laid out as ``delivered_on=YYYY-MM-DD/``, in any
order and in any number of files per delivery. The unit of progress is the whole
delivery: a Structured Streaming query notes which deliveries the arriving files
belong to, and holds them back until it has seen every file that is there. Only
then are they loaded, in the order of their dates and each as its own batch: first
arrival per key within the delivery, imputation from that delivery only, the load
rules, and keys already stored skipped.

Loading deliveries one after another is equivalent to this set-based rule, which
computes all waiting deliveries in a single pass: a key is stored from the earliest
delivery that carries a valid row for it, unless it is already stored. The result
therefore depends neither on triggers nor on the age or number of files. The
stream's checkpoint records which files were seen and the notes which deliveries
still wait, so a restart goes on where the last run stopped, and the keyed anti join
makes a repeated load append nothing twice.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.operators.cleaning import clean_readings_with_levels
from gridspark.operators.quality import broken, reading_load_rules
from gridspark.session import materialize
from gridspark.sources import fs
from gridspark.sources.schemas import DELIVERED, ENERGY
from gridspark.sources.sinks import written
from gridspark.sources.store import PARTITION_COLUMN, Store, Versioned

TABLE = "stream_readings"
# Notes of the deliveries that each micro-batch has files of, and of the last one loaded.
ARRIVED = "_stream_arrived"
LOADED = "_stream_loaded"
STREAM_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("kwh", ENERGY),
        T.StructField("zone", T.StringType()),
        T.StructField("delivered_on", T.DateType()),
        T.StructField(PARTITION_COLUMN, T.DateType()),
    ]
)


def stream_table_path(store: Store) -> str:
    return f"{store.root}/{TABLE}"


class Withdrawals(Versioned):
    """Deliveries taken back, and the readings that took the place of theirs.

    Stored rows are never rewritten: readers leave out those of withdrawn deliveries and
    add the replacements. One manifest names both, so they come into force together.
    """

    def __init__(self, store: Store):
        super().__init__(store.spark, f"{store.root}/{TABLE}_withdrawals")

    def kept(self, rows: DataFrame, *more: tuple[str, str]) -> DataFrame:
        """Rows of deliveries that aren't withdrawn, nor among the further ranges of days."""
        for first, last in [*self._manifest().get("days", []), *more]:
            rows = rows.where(~F.col("delivered_on").between(dt.date.fromisoformat(first), dt.date.fromisoformat(last)))
        return rows

    def replacements(self) -> list[DataFrame]:
        return [self.spark.read.parquet(f"{self.root}/{name}") for name in self._manifest().get("replacements", [])]

    def add(self, days: tuple[str, str], replacements: DataFrame) -> DataFrame:
        """Withdraw the deliveries of a range of days and return the written replacements."""
        name = uuid.uuid4().hex[:12]
        rows = written(self.spark, replacements, f"{self.root}/{name}")
        manifest = self._manifest()
        self._switch({"days": [*manifest.get("days", []), days], "replacements": [*manifest.get("replacements", []), name]})
        return rows


def read_stream_table(spark: SparkSession, store: Store) -> DataFrame:
    """The readings in force, without those of withdrawn deliveries."""
    path = stream_table_path(store)
    if fs.has_data(spark, path):
        rows = spark.read.schema(STREAM_SCHEMA).parquet(path).drop(PARTITION_COLUMN)
    else:
        rows = spark.createDataFrame([], STREAM_SCHEMA).drop(PARTITION_COLUMN)
    withdrawals = Withdrawals(store)
    for more in withdrawals.replacements():
        rows = rows.unionByName(more)
    return withdrawals.kept(rows)


def checked_deliveries(store: Store, batch: DataFrame) -> DataFrame:
    """Every delivery of ``batch`` cleaned on its own, with the load rules that each reading breaks."""
    cleaned = clean_readings_with_levels(batch, batch=["delivered_on"])
    meters = store.read("meters").select("meter_id").distinct().withColumn("_meter_known", F.lit(True))
    return materialize(
        cleaned.join(meters, "meter_id", "left")
        .withColumn("_meter_known", F.coalesce(F.col("_meter_known"), F.lit(False)))
        .withColumn("rules", broken(reading_load_rules()))
    )


def earliest_valid(checked: DataFrame) -> DataFrame:
    """Per meter and date, the valid reading of the first delivery that has one.

    Rows are dealt by key first, so that they are sorted once, not also before the shuffle.
    """
    valid = checked.where(F.size("rules") == 0).select("meter_id", "date", "delivered_on", "kwh", "zone")
    return valid.repartition("meter_id", "date").groupBy("date", "meter_id").agg(
        F.min(F.struct("delivered_on", "kwh", "zone")).alias("_first")
    ).select("meter_id", "date", F.col("_first.kwh").cast(ENERGY).alias("kwh"), "_first.zone", "_first.delivered_on")


def load_deliveries(spark: SparkSession, store: Store, batch: DataFrame, batch_id: int | None = None) -> None:
    """Load every delivery of ``batch`` that isn't withdrawn, as if one after another in delivery order."""
    checked = checked_deliveries(store, Withdrawals(store).kept(batch))
    rejected = checked.where(F.size("rules") > 0)
    stored = read_stream_table(spark, store).select("meter_id", "date")
    new = earliest_valid(checked).join(stored, ["meter_id", "date"], "left_anti")
    tag = "stream" if batch_id is None else f"stream-{batch_id}"
    rejected.select("meter_id", "date", "kwh", "zone", "delivered_on", "raw_kwh", "rules").withColumn(
        "run_id", F.lit(tag)
    ).write.mode("append").parquet(f"{store.root}/quarantine/{TABLE}")
    (
        new.select(
            "meter_id", "date", "kwh", "zone", "delivered_on",
            F.trunc("date", "month").alias(PARTITION_COLUMN),
        )
        .hint("rebalance", PARTITION_COLUMN)
        .write.mode("append")
        .partitionBy(PARTITION_COLUMN)
        .parquet(stream_table_path(store))
    )


def note_arrivals(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Remember the deliveries that a micro-batch has files of; only their dates are read."""
    days = [row[0].isoformat() for row in batch.select("delivered_on").distinct().collect()]
    fs.write_text(batch.sparkSession, f"{store.root}/{ARRIVED}/{batch_id:012d}", json.dumps(days))


def load_waiting(spark: SparkSession, landing: str, store: Store) -> None:
    """Load every delivery that has new files since the last load, as a whole."""
    loaded = max(fs.names(spark, f"{store.root}/{LOADED}"), default="")
    waiting = [name for name in fs.names(spark, f"{store.root}/{ARRIVED}") if name > loaded]
    if not waiting:
        return
    days = {day for name in waiting for day in json.loads(fs.read_text(spark, f"{store.root}/{ARRIVED}/{name}"))}
    deliveries = spark.read.schema(DELIVERED["daily_readings"]).option("basePath", landing).parquet(landing)
    wanted = F.col("delivered_on").isin([dt.date.fromisoformat(day) for day in sorted(days)])
    load_deliveries(spark, store, deliveries.where(wanted), int(max(waiting)))
    fs.write_text(spark, f"{store.root}/{LOADED}/{max(waiting)}", "loaded")


def start_stream(spark: SparkSession, landing: str, store: Store, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    """Start noting what has landed since the last run; the query ends when it has seen every file."""
    reader = spark.readStream.schema(DELIVERED["daily_readings"]).option("basePath", landing)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda batch, batch_id: note_arrivals(store, batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_daily_deliveries(spark: SparkSession, landing: str, store: Store, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream to the end of the landed files, load the deliveries and return the stored readings."""
    query = start_stream(spark, landing, store, f"{store.root}/_stream_checkpoint", max_files_per_trigger)
    query.awaitTermination()
    load_waiting(spark, landing, store)
    return read_stream_table(spark, store)


def withdraw_deliveries(spark: SparkSession, store: Store, daily_readings: DataFrame, first_day: dt.date,
                        last_day: dt.date) -> DataFrame:
    """Take the deliveries of these days, both included, back out of the stored readings.

    A reading that they had stored gives way to that of the first other delivery with a
    valid one for the same meter and date, or disappears; later loads skip the withdrawn
    deliveries. Returns these readings as stored before and after. Only deliveries that
    report the same meters and dates are cleaned again, whole, as their estimates need
    all their rows. A second run changes nothing and returns no rows.
    """
    if first_day > last_day:
        raise ValueError("first_day must not be after last_day")
    days = (first_day.isoformat(), last_day.isoformat())
    withdrawals = Withdrawals(store)
    old = materialize(
        read_stream_table(spark, store).where(F.col("delivered_on").between(first_day, last_day)).select(
            "meter_id", "date", F.col("kwh").alias("old_kwh"), F.col("delivered_on").alias("old_delivered_on")
        )
    )
    others = withdrawals.kept(daily_readings, days)
    keys = old.select("meter_id", "date")
    deliveries = others.join(keys, ["meter_id", "date"], "left_semi").select("delivered_on").distinct()
    batch = others.join(F.broadcast(deliveries), "delivered_on", "left_semi")
    found = earliest_valid(checked_deliveries(store, batch)).join(keys, ["meter_id", "date"], "left_semi")
    new = withdrawals.add(days, found).select(
        "meter_id", "date", F.col("kwh").alias("new_kwh"), F.col("zone").alias("new_zone"),
        F.col("delivered_on").alias("new_delivered_on"),
    )
    return old.join(new, ["meter_id", "date"], "left").select(
        "meter_id", "date", "old_kwh", "old_delivered_on", "new_kwh", "new_zone", "new_delivered_on"
    )
