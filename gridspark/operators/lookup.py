"""Lookups over the store: filtered reads, pages and summary statistics.

Filters are plain column predicates, so they reach the Parquet scan; a date
range on readings also selects the month folders it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.ranking import sorted_positions
from gridspark.sources.schemas import VALID_ZONES
from gridspark.sources.store import PARTITION_COLUMN, Store

MAX_PAGE = 1000


def _as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def check_zone_dates(zone: str | None, start, end) -> tuple[dt.date | None, dt.date | None]:
    """Validate lookup arguments; raises ``ValueError`` for an unknown zone or start after end."""
    if zone is not None and zone not in VALID_ZONES:
        raise ValueError(f"unknown zone: {zone!r}")
    s, e = _as_date(start), _as_date(end)
    if s is not None and e is not None and s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def filter_zone_dates(df: DataFrame, zone: str | None = None, start=None, end=None) -> DataFrame:
    """Rows matching an optional zone and an optional inclusive date range."""
    s, e = check_zone_dates(zone, start, end)
    cond = F.lit(True)
    if zone is not None:
        cond = cond & (F.col("zone") == zone)
    if s is not None:
        cond = cond & (F.col("date") >= F.lit(s))
    if e is not None:
        cond = cond & (F.col("date") <= F.lit(e))
    return df.where(cond)


def stored_readings_by_zone_dates(store: Store, zone: str | None = None, start=None, end=None) -> DataFrame:
    """Stored readings for a zone and date range, pruning month folders outside the range."""
    s, e = check_zone_dates(zone, start, end)
    df = store.read("readings", with_partition=True)
    if s is not None:
        df = df.where(F.col(PARTITION_COLUMN) >= F.lit(s.replace(day=1)))
    if e is not None:
        df = df.where(F.col(PARTITION_COLUMN) <= F.lit(e.replace(day=1)))
    return filter_zone_dates(df.drop(PARTITION_COLUMN), zone, s, e)


def check_page(skip: int, limit: int) -> None:
    """Raises ``ValueError`` for a page that can't be asked for."""
    if not isinstance(skip, int) or skip < 0:
        raise ValueError("skip must be >= 0")
    if not isinstance(limit, int) or not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE}")


def with_positions(df: DataFrame, order: list[str], path: str) -> DataFrame:
    """All rows in a total order with their 1-based ``position``; ``path`` takes the sorted rows."""
    return sorted_positions(df.sparkSession, df, [F.col(c) for c in order], path).select("position", *df.columns)


def page_of(positions: DataFrame, skip: int, limit: int) -> DataFrame:
    """One page of a table that was written with its positions.

    Its files and row groups cover ranges of positions, so that a page at any depth
    reads only its own range.
    """
    check_page(skip, limit)
    return positions.where(F.col("position").between(skip + 1, skip + limit)).orderBy("position")


def paginate(df: DataFrame, order: list[str], skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of filtered rows in a total order, with a 1-based ``position``.

    The page is cut with ``offset`` and ``limit`` after a sort on ``order``,
    which Spark runs as a distributed top-k; no row number over the whole table
    is computed. It keeps ``skip + limit`` rows in one task, so deep pages come from
    :func:`page_of`.
    """
    check_page(skip, limit)
    page = df.orderBy(*order).offset(skip).limit(limit)
    w = Window.orderBy(*order)
    return page.withColumn("position", (F.row_number().over(w) + skip).cast("long")).select(
        "position", *df.columns
    )


def global_stats(readings: DataFrame) -> DataFrame:
    """Total energy (0 when empty), mean per reading (NULL when empty) and number of readings."""
    return readings.agg(
        F.coalesce(F.sum(F.col("kwh").cast("decimal(18,2)")), F.lit(0)).cast("decimal(28,2)").alias("total_kwh"),
        F.try_divide(F.sum(F.col("kwh").cast("decimal(18,2)")).cast("double"), F.count("kwh").cast("double")).alias(
            "mean_kwh"
        ),
        F.count(F.lit(1)).alias("n_readings"),
    )


def zone_stats(spark, readings: DataFrame, zone: str | None = None) -> DataFrame:
    """Per valid zone: total, mean, largest reading and its date (latest date wins ties).

    One pass: the peak is the maximum of a (kwh, date) struct. A valid zone
    with no readings gives total 0 and NULLs elsewhere.
    """
    if zone is not None and zone not in VALID_ZONES:
        raise ValueError(f"unknown zone: {zone!r}")
    zones = [zone] if zone is not None else list(VALID_ZONES)
    rows = readings.where(F.col("zone").isin(*zones))
    per_zone = rows.groupBy("zone").agg(
        F.sum(F.col("kwh").cast("decimal(18,2)")).alias("_sum"),
        F.count("kwh").alias("_n"),
        F.max(F.when(F.col("kwh").isNotNull(), F.struct("kwh", "date"))).alias("_peak"),
    )
    names = spark.createDataFrame([(z,) for z in zones], "zone string")
    return names.join(per_zone, "zone", "left").select(
        "zone",
        F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(28,2)").alias("total_kwh"),
        F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")).alias("mean_kwh"),
        F.col("_peak.kwh").cast("decimal(8,2)").alias("max_kwh"),
        F.col("_peak.date").alias("max_date"),
    )


def zone_stats_by_month(readings: DataFrame, zone: str | None = None) -> DataFrame:
    """Per zone and month (its first day) with readings: number, total, mean, largest reading and its latest date.

    Readings without a zone belong to none. One pass, combined map side.
    """
    if zone is not None and zone not in VALID_ZONES:
        raise ValueError(f"unknown zone: {zone!r}")
    energy = F.col("kwh").cast("decimal(18,2)")
    return (
        readings.where(F.col("zone") == zone if zone else F.col("zone").isNotNull())
        .groupBy("zone", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.sum(energy).cast("decimal(28,2)").alias("total_kwh"),
            F.try_divide(F.sum(energy).cast("double"), F.count("kwh").cast("double")).alias("mean_kwh"),
            F.max(F.struct("kwh", "date")).alias("peak"),
        )
        .select(
            "zone", "month", "n_readings", "total_kwh", "mean_kwh",
            F.col("peak.kwh").alias("max_kwh"), F.col("peak.date").alias("max_date"),
        )
    )
