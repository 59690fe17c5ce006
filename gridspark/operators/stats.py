"""Exact sums, means and medians that stay distributed.

Energy values carry at most a few decimals, so sums are taken in decimal
arithmetic and are exact whatever the partitioning; only the final division
produces a double.

The exact median avoids holding a group's values in one task (Spark's exact
``median`` keeps every value of a group in memory). It narrows each group to
a thin band around the middle with ``percentile_approx``, counts the rows
below and above the band in the same pass that counts the distinct values
inside it, and reads the two middle values off the cumulative counts of that
small table. Ties collapse into one row per distinct value, so a value
repeated by a third of the rows costs one row. A group whose middle falls
outside its band is recomputed over all of its distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.values import col_of

SUM_TYPE = T.DecimalType(30, 6)
BAND_ACCURACY = 100_000
BAND_HALF_WIDTH = 0.0005


def exact_sum(c: str | Column, scale: int = 6) -> Column:
    """Sum in decimal arithmetic (exact for values with at most ``scale`` decimals)."""
    return F.sum(col_of(c).cast(T.DecimalType(38 - 8, scale)))


def exact_mean(c: str | Column, scale: int = 6) -> Column:
    """Mean of the non-null values from an exact decimal sum; NULL when there are none."""
    v = col_of(c)
    return F.try_divide(exact_sum(v, scale).cast("double"), F.count(v).cast("double"))


def exact_median(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group (NULLs skipped; even counts averaged).

    Returns the group columns, ``median`` (double) and ``n`` (count of non-null values).
    """
    groups = list(groups)
    v = F.col(value).cast("double")
    data = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    lo_p, hi_p = 0.5 - BAND_HALF_WIDTH, 0.5 + BAND_HALF_WIDTH
    stats = data.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [lo_p, hi_p], BAND_ACCURACY).alias("_q"),
    ).select(*groups, "n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    banded = _band_counts(data, stats, groups, use_band=True)
    located = _locate(banded, stats, groups)
    failed = located.where(~F.col("_ok")).select(*groups)
    ok = located.where(F.col("_ok"))
    # Groups whose middle left the band: all distinct values of those groups.
    if groups:
        retry_data = data.join(F.broadcast(failed), groups, "left_semi")
    else:
        retry_data = data.crossJoin(F.broadcast(failed.select(F.lit(1).alias("_x")).limit(1))).drop("_x")
    retry = _locate(_band_counts(retry_data, stats, groups, use_band=False), stats, groups)
    out = ok.unionByName(retry)
    return out.select(*groups, "median", "n")


def _band_counts(data: DataFrame, stats: DataFrame, groups: list[str], use_band: bool) -> DataFrame:
    """Counts per (group, tier, value): tier 0 below the band, 1 inside, 2 above."""
    joined = data.join(F.broadcast(stats.select(*groups, "_lo", "_hi")), groups) if groups else data.crossJoin(
        F.broadcast(stats.select("_lo", "_hi"))
    )
    if use_band:
        tier = F.when(F.col("_v") < F.col("_lo"), 0).when(F.col("_v") > F.col("_hi"), 2).otherwise(1)
    else:
        tier = F.lit(1)
    keyed = joined.select(*groups, tier.alias("_tier"), F.when(tier == 1, F.col("_v")).alias("_val"))
    return keyed.groupBy(*groups, "_tier", "_val").agg(F.count(F.lit(1)).alias("_c"))


def _locate(counts: DataFrame, stats: DataFrame, groups: list[str]) -> DataFrame:
    """Median from cumulative counts over the sorted (tier, value) rows of each group."""
    w = Window.partitionBy(*groups).orderBy("_tier", "_val").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_end", F.sum("_c").over(w)).withColumn("_start", F.col("_end") - F.col("_c"))
    n = stats.select(*groups, "n")
    cum = cum.join(n, groups) if groups else cum.crossJoin(n)
    k1 = F.floor((F.col("n") - 1) / 2)
    k2 = F.floor(F.col("n") / 2)
    hit1 = (F.col("_start") <= k1) & (k1 < F.col("_end"))
    hit2 = (F.col("_start") <= k2) & (k2 < F.col("_end"))
    picked = cum.where(hit1 | hit2).groupBy(*groups, "n").agg(
        F.max(F.when(hit1, F.col("_val"))).alias("_v1"),
        F.max(F.when(hit2, F.col("_val"))).alias("_v2"),
        F.min(F.when(hit1 | hit2, F.col("_tier") == 1)).alias("_ok"),
    )
    return picked.select(*groups, "n", ((F.col("_v1") + F.col("_v2")) / 2).alias("median"), "_ok")


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank in ``order`` to a small, final result.

    Only for results whose size is bounded by a domain (types, zones, channels,
    thresholds, models), never for per-meter or per-reading tables.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
