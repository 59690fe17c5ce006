"""Meters whose register stands still: runs of the same daily energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Readings of the same energy in a row from which on a register counts as stuck. Energy has two
# decimals, so two equal readings are common, but three hardly ever happen by chance.
LEAST_READINGS = 3


def stuck_registers(readings: DataFrame, meters: DataFrame, least: int = LEAST_READINGS) -> DataFrame:
    """Runs of at least ``least`` readings in a row that show the same energy, per stored meter.

    ``usual_kwh`` is the mean of the meter's readings outside such runs (null if it
    has none), to tell a vacant home from a fault; ``ongoing`` marks a run that
    reaches the meter's last reading. Days without a reading don't end a run. The
    readings are shuffled once, by meter; a meter has at most one a day.
    """
    by_date, of_meter = Window.partitionBy("meter_id").orderBy("date"), Window.partitionBy("meter_id")
    by_start = Window.partitionBy("meter_id").orderBy("position")
    # Most runs are a single reading: they are told apart in date order, since grouping would hold a group for each.
    ordered = (
        readings.where("kwh is not null")
        .select(
            "meter_id",
            F.col("date").alias("first_day"),
            "kwh",
            F.lag("kwh").over(by_date).alias("kwh_before"),
            F.lag("date").over(by_date).alias("day_before"),
            F.row_number().over(by_date).alias("position"),
        )
        .withColumns(
            {"n_of_meter": F.count(F.lit(1)).over(of_meter), "last_of_meter": F.max("first_day").over(of_meter)}
        )
    )
    end = F.lead("position").over(by_start)
    runs = ordered.where(~F.col("kwh").eqNullSafe(F.col("kwh_before"))).select(
        "meter_id",
        "first_day",
        F.coalesce(F.lead("day_before").over(by_start), "last_of_meter").alias("last_day"),
        (F.coalesce(end, F.col("n_of_meter") + 1) - F.col("position")).alias("n_readings"),
        "kwh",
        "last_of_meter",
    )
    moving = F.col("n_readings") < least
    energy = F.sum(F.when(moving, F.col("kwh") * F.col("n_readings"))).over(of_meter).cast("double")
    days = F.sum(F.when(moving, F.col("n_readings"))).over(of_meter).cast("double")
    compared = runs.withColumns(
        {"usual_kwh": F.try_divide(energy, days), "ongoing": F.col("last_day") == F.col("last_of_meter")}
    )
    return (
        compared.where(~moving)
        .join(meters.select("meter_id", "zone", "customer_type"), "meter_id")
        .select(
            "meter_id", "zone", "customer_type", "first_day", "last_day", "n_readings", "kwh", "usual_kwh", "ongoing"
        )
    )
