"""Early warning of sudden falls in a meter's consumption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.values import ratio
from gridspark.operators.marts import sized_broadcast
from gridspark.session import materialize

RECENT = 7
BASE = 90
THRESHOLD = 0.5


def recent_drops(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Readings with ``drop``: the mean of the latest 7 over that of the 90 before them.

    Readings are counted, not days. ``drop`` is null for a meter's first 96 readings
    and where the earlier mean is 0. A meter's window is bounded by the calendar.
    """
    by_date = Window.partitionBy("meter_id").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    typed = readings.select("meter_id", "date", "kwh").join(
        sized_broadcast(meters.select("meter_id", "customer_type")), "meter_id"
    )
    # Differences of exact running totals: a sliding sum would add up 90 readings for every reading.
    totals = typed.withColumns(
        {
            "total": F.coalesce(F.sum(F.col("kwh").cast("decimal(8,2)")).over(so_far), F.lit(0).cast("decimal(18,2)")),
            "valid": F.count(F.col("kwh").cast("decimal(8,2)")).over(so_far),
            "position": F.row_number().over(by_date),
        }
    )

    def mean(last: int, rows: int) -> Column:
        """Mean energy of ``rows`` readings up to the one ``last`` rows ago; null if none has a value."""
        within = lambda c: F.lag(c, last, 0).over(by_date) - F.lag(c, last + rows, 0).over(by_date)
        return F.when(within("valid") > 0, within("total").cast("double") / rows)

    drop = F.when(F.col("position") >= RECENT + BASE, ratio(mean(0, RECENT), mean(RECENT, BASE)))
    return totals.withColumn("drop", drop).drop("total", "valid", "position")


def drop_alerts(readings: DataFrame, meters: DataFrame, cases: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The reading with which a meter's consumption falls far below what its peers' did.

    A reading is in alert when its drop, over the median drop of the same date and
    customer type, is below ``threshold``; only those whose predecessor isn't are
    returned, with the meter's next fraud case and the days until it was detected.

    All medians come from one aggregation: a group holds at most one value for each
    meter of the type. They are few enough (dates times types) to be sent to the
    tasks, so readings are shuffled once, by meter.
    """
    drops = recent_drops(readings, meters)
    medians = materialize(
        drops.where("drop is not null").groupBy("date", "customer_type").agg(F.median("drop").alias("peer_drop"))
    )
    relative = F.round(ratio("drop", "peer_drop"), 6)
    compared = drops.join(sized_broadcast(medians), ["date", "customer_type"], "left").withColumn("relative_drop", relative)
    in_alert = F.coalesce(F.col("relative_drop") < threshold, F.lit(False))
    before = F.lag(in_alert, 1, False).over(Window.partitionBy("meter_id").orderBy("date"))
    alerts = compared.withColumns({"now": in_alert, "before": before}).where("now and not before")
    columns = ("meter_id", "date", "drop", "peer_drop", "relative_drop")
    later = cases.select("meter_id", F.col("detected_on").alias("case")).distinct()
    found = alerts.select(*columns).join(later, "meter_id", "left").groupBy(*columns).agg(
        F.min(F.when(F.col("case") >= F.col("date"), F.col("case"))).alias("detected_on")
    )
    return found.withColumn("days_earlier", F.date_diff("detected_on", "date"))
