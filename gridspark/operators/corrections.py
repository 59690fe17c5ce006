"""Late corrections: later deliveries that change a value already received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.values import as_energy, parse_kwh, trimmed
from gridspark.sources.schemas import ENERGY

LARGEST_STORED = 999999.99


def late_corrections(daily_readings: DataFrame) -> DataFrame:
    """Later rows of a (meter_id, date) whose trimmed energy text differs from the first arrival's.

    The first arrival per key is found by an aggregation of rows dealt by key, so that no
    task sorts a whole file; only keys delivered more than once are joined back to their rows.
    """
    raw = daily_readings.select("meter_id", "date", "kwh", "delivered_on", "seq")
    firsts = raw.repartition("meter_id", "date").groupBy("meter_id", "date").agg(
        F.min(F.struct("seq", "kwh")).alias("_first"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1).select(
        "meter_id", "date", F.col("_first.seq").alias("first_seq"), F.col("_first.kwh").alias("first_kwh")
    )
    later = raw.join(firsts, ["meter_id", "date"]).where(F.col("seq") > F.col("first_seq"))
    changed = later.where(~trimmed("kwh").eqNullSafe(trimmed("first_kwh")))
    return changed.select(
        "meter_id",
        "date",
        "seq",
        "delivered_on",
        "kwh",
        "first_kwh",
        "first_seq",
        F.datediff("delivered_on", "date").cast("int").alias("days_late"),
    )


def restated_readings(stored: DataFrame, daily_readings: DataFrame) -> DataFrame:
    """Stored readings with the value that the last valid delivered row of their key states.

    A later valid value replaces an estimate or an earlier value; an invalid or
    too large one replaces nothing. Adds ``stored_kwh`` (before), ``source_seq`` (of
    the row used, null if the stored value stays) and ``changed``. The delivered
    rows are dealt by key once, for the choice of the last one and for the join.
    """
    value = as_energy(parse_kwh("kwh"))
    latest = (
        daily_readings.select("meter_id", "date", "seq", value.alias("value"))
        .where(F.col("value") <= LARGEST_STORED)
        .repartition("meter_id", "date")
        .groupBy("meter_id", "date")
        .agg(F.max(F.struct("seq", "value")).alias("latest"))
    )
    rows = stored.withColumnRenamed("kwh", "stored_kwh").join(latest, ["meter_id", "date"], "left")
    kwh = F.coalesce(F.col("latest.value").cast(ENERGY), F.col("stored_kwh"))
    others = [c for c in stored.columns if c not in ("meter_id", "date", "kwh")]
    return rows.select(
        "meter_id", "date", kwh.alias("kwh"), "stored_kwh", *others, F.col("latest.seq").alias("source_seq"),
        (~kwh.eqNullSafe(F.col("stored_kwh"))).alias("changed"),
    )
