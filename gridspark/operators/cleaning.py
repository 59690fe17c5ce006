"""Cleaning of delivered rows: first arrival per key, energy validity, imputation.

Rows are dealt to the tasks by meter and day, so the history of one meter that a
concentrator replays is spread over many tasks. Means are aggregations with
map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.functions.values import as_energy, parse_kwh
from gridspark.operators.stats import SUM_TYPE
from gridspark.session import materialize

# Imputation levels recorded for each cleaned reading.
LEVEL_VALID = 0
LEVEL_METER = 1
LEVEL_ZONE = 2
LEVEL_GLOBAL = 3
LEVEL_ZERO = 4
# Decimals at which a mean is taken as exact, before it is rounded to 2.
MEAN_DECIMALS = 9
# Energy from here on is summed as floating point.
EXACT_BELOW = 1e15


def first_arrival(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value, whatever its content.

    Uses ``min`` over a struct led by the order column. Spark sorts rows for this, so
    they are dealt by key first: a task then sorts its share of the keys once, where
    it would otherwise sort all rows of a large file before they are shuffled, too.
    Text comes last among the sorted keys: ids start alike, so Spark has to read both
    rows to compare them, while dates and numbers settle most comparisons at once.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    by = sorted(keys, key=lambda key: df.schema[key].dataType == T.StringType())
    picked = df.repartition(*keys).groupBy(*by).agg(F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])


def energy_parts(value: str) -> dict[str, Column]:
    """Parts of each row that :func:`energy_sum` adds up, and whether its energy is valid or missing.

    Energy is added as a decimal, exact for up to 6 decimals whatever the partitioning.
    Numbers too large for that are valid, too, and are added as they are.
    """
    v = F.col(value)
    return {
        "usual": F.when(v < EXACT_BELOW, v).cast(SUM_TYPE),
        "large": F.when(v >= EXACT_BELOW, v),
        "n_valid": v.isNotNull().cast("long"),
        "n_missing": v.isNull().cast("long"),
    }


def energy_sum() -> Column:
    """Sum of delivered energy from its parts."""
    return F.coalesce(F.sum("usual").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("large"), F.lit(0.0))


def imputation_fills(kept: DataFrame, value: str = "value", meter: str = "meter_id", zone: str = "zone",
                     batch: Sequence[str] = ()) -> DataFrame:
    """Fill value for the missing values of each (meter, zone) pair.

    Levels cascade: the meter's mean of valid values; else the mean, over rows
    with the same zone text, of the values after the meter level (a NULL zone
    skips this level); else the mean of all values after the zone level; else 0.
    Every mean includes the values filled by the previous level. With ``batch``
    columns, each batch (such as one delivery) is imputed from its own rows only.

    All means follow from the energy and the number of missing values of each (meter,
    zone) pair, so the rows of a single batch are added up once. With several batches
    most pairs have one row, so these rows stand for themselves. The cascade runs on
    the small table of pairs that have missing values. Means are taken from the
    delivered numbers; only the fill itself is rounded, half away from zero.
    """
    batch = list(batch)
    parts = energy_parts(value)
    pairs = kept.select(*batch, meter, zone, *[part.alias(name) for name, part in parts.items()])
    if not batch:
        pairs = materialize(pairs.groupBy(meter, zone).agg(*[F.sum(name).alias(name) for name in parts]))
    missing = materialize(
        pairs.where("n_missing > 0").groupBy(*batch, meter, zone).agg(F.sum("n_missing").alias("pair_missing"))
    )
    valid = pairs.where("n_valid > 0")
    wanted_meters = missing.select(*batch, meter).distinct()
    meter_totals = (
        valid.join(wanted_meters, [*batch, meter], "left_semi")
        .groupBy(*batch, meter)
        .agg(energy_sum().alias("meter_sum"), F.sum("n_valid").alias("meter_valid"))
    )
    zone_totals = (
        valid.where(F.col(zone).isNotNull())
        .groupBy(*batch, zone)
        .agg(energy_sum().alias("zone_sum"), F.sum("n_valid").alias("zone_valid"))
    )
    all_totals = valid.groupBy(*batch).agg(energy_sum().alias("all_sum"), F.sum("n_valid").alias("all_valid"))

    p1 = missing.join(meter_totals, [*batch, meter], "left").withColumns(
        {
            "has_m": F.coalesce(F.col("meter_valid"), F.lit(0)) > 0,
            "mean_m": F.try_divide(F.col("meter_sum"), F.col("meter_valid").cast("double")),
        }
    ).withColumns(
        {
            "add1": F.when(F.col("has_m"), F.col("pair_missing") * F.col("mean_m")).otherwise(0.0),
            "n_add1": F.when(F.col("has_m"), F.col("pair_missing")).otherwise(0),
        }
    )
    p1 = materialize(p1)
    zone_fills = p1.where(F.col(zone).isNotNull()).groupBy(*batch, zone).agg(
        F.sum("add1").alias("za"), F.sum("n_add1").alias("zn")
    )
    zone_means = zone_fills.join(zone_totals, [*batch, zone], "left").select(
        *batch,
        zone,
        F.try_divide(
            F.coalesce(F.col("zone_sum"), F.lit(0.0)) + F.col("za"),
            (F.coalesce(F.col("zone_valid"), F.lit(0)) + F.col("zn")).cast("double"),
        ).alias("mean_z"),
    )
    p2 = p1.join(zone_means, [*batch, zone], "left").withColumn(
        "use_z", ~F.col("has_m") & F.col(zone).isNotNull() & F.col("mean_z").isNotNull()
    ).withColumns(
        {
            "add2": F.when(F.col("use_z"), F.col("pair_missing") * F.col("mean_z")).otherwise(0.0),
            "n_add2": F.when(F.col("use_z"), F.col("pair_missing")).otherwise(0),
        }
    )
    fills_total = p2.groupBy(*batch).agg(
        (F.sum("add1") + F.sum("add2")).alias("ga"), (F.sum("n_add1") + F.sum("n_add2")).alias("gn")
    )
    overall = (fills_total.join(all_totals, batch, "left") if batch else fills_total.crossJoin(all_totals)).select(
        *batch,
        F.try_divide(
            F.coalesce(F.col("all_sum"), F.lit(0.0)) + F.col("ga"),
            (F.coalesce(F.col("all_valid"), F.lit(0)) + F.col("gn")).cast("double"),
        ).alias("mean_g"),
    )
    p3 = p2.join(F.broadcast(overall), batch) if batch else p2.crossJoin(F.broadcast(overall))
    level = (
        F.when(F.col("has_m"), LEVEL_METER)
        .when(F.col("use_z"), LEVEL_ZONE)
        .when(F.col("mean_g").isNotNull(), LEVEL_GLOBAL)
        .otherwise(LEVEL_ZERO)
    )
    fill = (
        F.when(F.col("has_m"), F.col("mean_m"))
        .when(F.col("use_z"), F.col("mean_z"))
        .otherwise(F.coalesce("mean_g", F.lit(0.0)))
    )
    return p3.select(
        *batch,
        meter,
        zone,
        as_energy(fill, MEAN_DECIMALS).alias("fill"),
        level.alias("level"),
    )


def impute_hierarchical(kept: DataFrame, value: str = "value", meter: str = "meter_id", zone: str = "zone",
                        batch: Sequence[str] = ()) -> DataFrame:
    """Replace missing ``value`` by the cascading fill; adds ``imputed`` and ``level``.

    Rows with a value pass through untouched; only rows with a missing value
    are joined to the (small) table of fills.
    """
    batch = list(batch)
    fills = imputation_fills(kept, value, meter, zone, batch)
    valid = kept.where(F.col(value).isNotNull()).withColumns(
        {value: as_energy(value), "imputed": F.lit(False), "level": F.lit(LEVEL_VALID)}
    )
    f = fills.select(*[F.col(b).alias(f"_b_{b}") for b in batch], F.col(meter).alias("_m"), F.col(zone).alias("_z"),
                     "fill", "level")
    missing = kept.where(F.col(value).isNull())
    cond = (missing[meter] == f["_m"]) & missing[zone].eqNullSafe(f["_z"])
    for b in batch:
        cond = cond & (missing[b] == f[f"_b_{b}"])
    filled = (
        missing.join(f, cond, "left")
        .withColumns({value: F.col("fill"), "imputed": F.lit(True)})
        .drop("_m", "_z", "fill", *[f"_b_{b}" for b in batch])
    )
    return valid.unionByName(filled.select(*valid.columns))


def clean_readings_with_levels(raw: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Cleaned readings keeping the imputation level and the delivered text.

    Columns: meter_id, date, kwh decimal(12,2), zone, imputed, level, raw_kwh,
    seq, delivered_on. With ``batch`` columns (such as ``delivered_on``), each
    batch is deduplicated and imputed on its own, as if loaded separately.
    """
    batch = list(batch)
    kept = first_arrival(raw.select("meter_id", "date", "kwh", "zone", "delivered_on", "seq"), [*batch, "meter_id", "date"])
    kept = materialize(kept.withColumns({"value": parse_kwh("kwh"), "raw_kwh": F.col("kwh")}).drop("kwh"))
    cleaned = impute_hierarchical(kept, "value", batch=batch)
    return cleaned.withColumnRenamed("value", "kwh")


def clean_daily_readings(raw: DataFrame) -> DataFrame:
    """One cleaned, imputed reading per (meter_id, date) of a delivered batch.

    The row with the smallest ``seq`` is kept even when its energy is invalid;
    invalid energy is then filled by :func:`imputation_fills`, with means taken
    over this batch only. Values have 2 decimals.
    """
    return clean_readings_with_levels(raw).select("meter_id", "date", "kwh", "zone", "imputed")
