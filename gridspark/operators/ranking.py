"""Ranks and running totals without a single-partition window.

Both helpers split the ordering key into buckets whose order follows the key,
total each bucket, turn the (few) bucket totals into offsets, and finish with
a window inside each bucket. Only the bucket totals - a fixed, small number of
rows - are ever ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 10
VALUE_BUCKETS = 64


def hash_rank(df: DataFrame, partition: Sequence[str], key: str, seed: int) -> DataFrame:
    """Zero-based rank of each row within ``partition`` in a pseudo-random order fixed by ``seed`` and ``key``.

    The order is that of ``xxhash64(seed, key)`` (ties by key); it does not
    depend on partitioning or row order. Buckets are the top bits of the hash,
    so they are evenly filled whatever the key distribution.
    """
    partition = list(partition)
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - HASH_BUCKET_BITS))
    sizes = hashed.groupBy(*partition, "_b").agg(F.count(F.lit(1)).alias("_size"))
    wb = Window.partitionBy(*partition).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(wb), F.lit(0))).drop("_size")
    w = Window.partitionBy(*partition, "_b").orderBy("_h", key)
    ranked = hashed.join(F.broadcast(offsets), [*partition, "_b"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(w) - 1
    )
    return ranked.drop("_h", "_b", "_offset")


def running_totals(df: DataFrame, order: str, values: Sequence[str], descending: bool = True,
                   buckets: int = VALUE_BUCKETS) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows at or before each row in ``order``.

    ``df`` must hold one row per distinct ``order`` value (group first). Bucket
    boundaries are approximate quantiles of the order column, so buckets hold
    similar numbers of rows.
    """
    bounds = df.agg(
        F.percentile_approx(order, [i / buckets for i in range(1, buckets)], 10_000).alias("_bounds")
    )
    x = F.col(order)
    bucketed = df.crossJoin(F.broadcast(bounds)).withColumn(
        "_b", F.size(F.filter(F.col("_bounds"), lambda b: b < x))
    ).drop("_bounds")
    if descending:
        bucketed = bucketed.withColumn("_b", -F.col("_b"))
    totals = bucketed.groupBy("_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    wb = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", *[F.coalesce(F.sum(f"_t_{v}").over(wb), F.lit(0)).alias(f"_o_{v}") for v in values])
    sort = x.desc() if descending else x.asc()
    w = Window.partitionBy("_b").orderBy(sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = bucketed.join(F.broadcast(offsets), "_b")
    return joined.select(
        *df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(w)).alias(f"cum_{v}") for v in values]
    )


ROW_BITS = 33


def sorted_positions(spark, df: DataFrame, order: Sequence, path: str) -> DataFrame:
    """1-based position of every row in a total ``order``, for tables of any size.

    Spark sorts with range partitioning; each sorted partition numbers its rows
    with ``monotonically_increasing_id`` (partition index in the high bits).
    The sorted, numbered rows are written to ``path`` so the numbering is
    fixed, and per-partition counts - one row per partition - give each
    partition's offset.
    """
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    numbered.write.mode("overwrite").parquet(path)
    fixed = spark.read.parquet(path)
    parts = fixed.select(F.shiftright("_mid", ROW_BITS).alias("_part")).groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size")
    )
    offsets = parts.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_size")
    row_in_part = F.col("_mid").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (
        fixed.withColumn("_part", F.shiftright("_mid", ROW_BITS))
        .join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + row_in_part + 1).cast("long"))
        .drop("_part", "_offset", "_mid")
    )
