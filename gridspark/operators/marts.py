"""Joins that build the analytic table and its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.calendar import calendar_features

# Largest dimension, in rows, that the joins below send whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs on the (small) dimension only. Above the bound the join
    falls back to a shuffle join chosen by the optimizer.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


ANALYTIC_COLUMNS = (
    "meter_id",
    "date",
    "kwh",
    "zone",
    "customer_type",
    "heating_type",
    "kva",
    "segment",
    "floor_area_m2",
    "household_size",
    "temp_mean",
    "hdd",
    "month",
    "year",
    "weekday",
    "weekend",
    "season",
)


def meter_attributes(meters: DataFrame, customers: DataFrame) -> DataFrame:
    """Meters with their customer's attributes (inner join on customer_id).

    Stored customers are unique by key (the load rejects conflicting rows and
    skips stored keys), so the join cannot multiply meters.
    """
    m = meters.select("meter_id", "customer_id", "customer_type", "heating_type", "kva")
    c = customers.select("customer_id", "segment", "floor_area_m2", "household_size")
    return m.join(c, "customer_id").drop("customer_id")


def analytic_table(readings: DataFrame, meters: DataFrame, customers: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per stored reading with meter, customer and weather attributes and calendar fields.

    Weather is matched on the reading's own zone and date; readings without a
    weather row (including a NULL zone) are dropped. The dimensions are joined
    first and sent to the tasks when their size allows, so the readings are
    never shuffled for these joins.
    """
    dims = sized_broadcast(meter_attributes(meters, customers))
    w = sized_broadcast(weather.select("date", "zone", "temp_mean", "hdd"))
    joined = readings.select("meter_id", "date", "kwh", "zone").join(dims, "meter_id").join(w, ["date", "zone"])
    out = calendar_features(
        joined.withColumns(
            {
                "kwh": F.col("kwh").cast("double"),
                "temp_mean": F.col("temp_mean").cast("double"),
                "hdd": F.col("hdd").cast("double"),
            }
        )
    )
    return out.select(*ANALYTIC_COLUMNS)


def readings_with_meter(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Readings with their meter's customer type and kVA; weather plays no part."""
    m = sized_broadcast(meters.select("meter_id", "customer_type", "kva"))
    return readings.select("meter_id", "date", F.col("kwh").cast("double").alias("kwh")).join(m, "meter_id")


def enrich_hourly(hourly: DataFrame, analytic: DataFrame) -> DataFrame:
    """Hourly rows with their meter's customer type; meters with no pair get NULL."""
    pairs = analytic.select("meter_id", "customer_type").distinct()
    return hourly.join(sized_broadcast(pairs), "meter_id", "left")


def label_fraud(features: DataFrame, cases: DataFrame, key: str = "meter_id") -> DataFrame:
    """``is_fraud`` = 1 when the meter appears in the case list with any status or date."""
    labelled = cases.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_case", F.lit(1))
    return features.join(sized_broadcast(labelled), key, "left").withColumn(
        "is_fraud", F.coalesce(F.col("_case"), F.lit(0)).cast("int")
    ).drop("_case")


def complete_months(spark: SparkSession, monthly: DataFrame, month: str = "month") -> DataFrame:
    """Align a per-month result to months 1 to 12; absent months get NULLs."""
    months = spark.range(1, 13).select(F.col("id").cast("int").alias(month))
    return months.join(monthly, month, "left").orderBy(month)
