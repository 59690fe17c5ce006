"""Load per hour, estimated from daily energy and sampled hourly profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.calendar import weekday
from gridspark.operators.marts import sized_broadcast

HOURS = 24
#: Profiles to use for a type and kind of day, the most specific first.
LEVELS = (("customer_type", "weekend"), ("weekend",), ())


def hourly_profiles(hourly: DataFrame, meters: DataFrame) -> DataFrame:
    """``shares``: how a day's energy spreads over its 24 hours, per customer type and kind of day.

    Repeated rows of the sample count once; missing, negative and non-finite energy
    doesn't count. Where a type has no sampled energy for a kind of day, all types
    together stand in, then all days, then an even spread.
    """
    kwh = F.col("kwh")
    energy = (
        hourly.where((kwh >= 0) & (kwh < float("inf")))
        .distinct()
        .join(sized_broadcast(meters.select("meter_id", "customer_type")), "meter_id")
        .groupBy("customer_type", (weekday("ts") >= 5).alias("weekend"), F.hour("ts").alias("hour"))
        .agg(F.sum("kwh").alias("kwh"))
    )
    kinds = energy.sparkSession.createDataFrame([(False,), (True,)], "weekend boolean")
    profiles = meters.select("customer_type").distinct().crossJoin(kinds)
    for level, keys in enumerate(LEVELS):
        per_hour = F.array(*[F.coalesce(F.sum(F.when(F.col("hour") == h, kwh)), F.lit(0.0)) for h in range(HOURS)])
        total = F.sum("kwh")
        found = energy.groupBy(*keys).agg(per_hour.alias("hours"), total.alias("total")).where("total > 0")
        shares = found.select(*keys, F.transform("hours", lambda h: h / F.col("total")).alias(f"shares{level}"))
        profiles = profiles.join(shares, list(keys), "left") if keys else profiles.join(shares, how="left")
    even = F.array_repeat(F.lit(1.0 / HOURS), HOURS)
    levels = [f"shares{level}" for level in range(len(LEVELS))]
    return profiles.select("customer_type", "weekend", F.coalesce(*levels, even).alias("shares"))


def zone_hourly_load(readings: DataFrame, meters: DataFrame, hourly: DataFrame) -> DataFrame:
    """MWh per zone of the meter, date and hour; a date's 24 hours add up to its stored energy.

    Readings are added up per zone, date and type before they are spread, so the 24
    rows per day are made from that small table.
    """
    dims = sized_broadcast(meters.select("meter_id", "customer_type", F.col("zone").alias("meter_zone")))
    daily = (
        readings.select("meter_id", "date", "kwh").join(dims, "meter_id")
        .groupBy(F.col("meter_zone").alias("zone"), "date", "customer_type")
        .agg(F.sum("kwh").cast("double").alias("kwh"))
        .withColumn("weekend", weekday("date") >= 5)
    )
    spread = daily.join(hourly_profiles(hourly, meters), ["customer_type", "weekend"]).select(
        "zone", "date", "kwh", F.posexplode("shares").alias("hour", "share")
    )
    return spread.groupBy("zone", "date", "hour").agg((F.sum(F.col("kwh") * F.col("share")) / 1000).alias("mwh"))
