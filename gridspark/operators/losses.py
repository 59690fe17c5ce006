"""When a confirmed fraud began, and what it cost until it was detected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.values import ratio
from gridspark.operators.marts import sized_broadcast

CONFIRMED = "confirme"
# Readings needed on either side of the day on which a fraud is taken to begin.
SIDE = 14
PRICE = 0.10


def honest_levels(readings: DataFrame, meters: DataFrame, cases: DataFrame) -> DataFrame:
    """Exact median energy per date and customer type of the meters without any fraud case.

    A group holds at most one reading of each meter, and Spark's median keeps only
    its distinct values, which have two decimals.
    """
    typed = meters.select("meter_id", "customer_type").join(cases.select("meter_id"), "meter_id", "left_anti")
    rows = readings.select("meter_id", "date", "kwh").join(sized_broadcast(typed), "meter_id")
    return rows.groupBy("date", "customer_type").agg(F.median("kwh").cast("double").alias("peer_kwh"))


def fraud_energy_loss(readings: DataFrame, meters: DataFrame, cases: DataFrame, price: float = PRICE) -> DataFrame:
    """Per stored meter with a confirmed fraud: its likely first day, and the energy and money lost since.

    A reading's level is its share of what honest meters of the type used that day.
    The fraud begins with the reading that splits the levels before the detection into
    the two most different parts; the earliest of equals counts. What the meter would
    have used follows from its level before. Meters with too few readings for a split
    keep nulls. Only the readings of meters with a confirmed case are shuffled by
    meter; a meter's window is bounded by the calendar.
    """
    confirmed = cases.where(F.col("status") == CONFIRMED).groupBy("meter_id").agg(F.min("detected_on").alias("detected_on"))
    frauds = meters.select("meter_id", "customer_type").join(confirmed, "meter_id")
    before_detection = readings.select("meter_id", "date", F.col("kwh").cast("double").alias("kwh")).join(
        sized_broadcast(frauds), "meter_id"
    ).where(F.col("date") < F.col("detected_on"))
    level = F.round(ratio("kwh", "peer_kwh"), 6).cast("decimal(20,6)")
    levels = before_detection.join(
        sized_broadcast(honest_levels(readings, meters, cases)), ["date", "customer_type"]
    ).withColumn("level", level).where("level is not null")

    past = Window.partitionBy("meter_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.partitionBy("meter_id").orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    count = lambda w: F.count("level").over(w).cast("double")
    mean = lambda w: F.try_divide(F.sum("level").over(w).cast("double"), count(w))
    split = levels.select(
        "meter_id", "date", count(past).alias("a"), count(rest).alias("b"), mean(past).alias("mean_before"),
        mean(rest).alias("mean_after"), F.sum("peer_kwh").over(rest).alias("peers"),
        F.sum(F.col("kwh").cast("decimal(12,2)")).over(rest).cast("double").alias("used"),
    ).where((F.col("a") >= SIDE) & (F.col("b") >= SIDE))
    gap = F.col("a") * F.col("b") / (F.col("a") + F.col("b")) * F.pow(F.col("mean_before") - F.col("mean_after"), 2)
    first = F.struct(-F.round(gap, 6), "date", (F.col("peers") * F.col("mean_before")).alias("expected"), "used")
    onset = split.groupBy("meter_id").agg(F.min(first).alias("first"))
    lost = F.col("first.expected") - F.col("first.used")
    return frauds.join(onset, "meter_id", "left").select(
        "meter_id", "detected_on", F.col("first.date").alias("onset"), F.col("first.expected").alias("expected_kwh"),
        lost.alias("lost_kwh"), (lost * price).alias("lost_eur"),
    )
