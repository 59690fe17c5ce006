"""Consumption corrected to normal weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weather_adjusted_energy(analytic: DataFrame, weather: DataFrame) -> DataFrame:
    """Each meter's mean daily energy per year, as it would be with normal degree-days.

    A meter's slope is that of the least-squares line of its energy on degree-days
    over all its years. It follows from sums that Spark combines before it shuffles
    them: one row per meter and year, added up over the years. The sums are whole
    numbers (tenths of a degree-day, hundredths of a kWh), so slopes don't suffer from
    cancellation. Slope and adjusted energy are null for a meter whose degree-days
    never change. Rows without a temperature or energy don't count.
    """
    x, y = F.round(F.col("hdd") * 10).cast("long"), F.round(F.col("kwh") * 100).cast("long")
    sums = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    per_year = (
        analytic.where("temp_mean is not null and kwh is not null")
        .groupBy("meter_id", F.year("date").alias("year"))
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    )
    all_years = Window.partitionBy("meter_id")
    total = {name: F.sum(name).over(all_years).cast("decimal(38,0)") for name in sums}
    spread = total["n"] * total["xx"] - total["x"] * total["x"]
    slope = (total["n"] * total["xy"] - total["x"] * total["y"]).cast("double") / F.nullif(spread, F.lit(0)).cast("double")
    normal = weather.where("temp_mean is not null").agg(F.avg(F.col("hdd").cast("double")).alias("normal_hdd"))
    mean_kwh, mean_hdd = F.col("y") / F.col("n") / 100, F.col("x") / F.col("n") / 10
    return (
        per_year.withColumns({"slope": slope / 10, "mean_kwh": mean_kwh, "mean_hdd": mean_hdd})
        .crossJoin(F.broadcast(normal))
        .select(
            "meter_id", "year", F.col("n").alias("n_days"), "mean_kwh", "mean_hdd", "slope",
            (F.col("mean_kwh") + F.col("slope") * (F.col("normal_hdd") - F.col("mean_hdd"))).alias("adjusted_kwh"),
        )
    )
