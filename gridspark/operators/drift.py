"""How far the features of a model have moved since it was fitted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators.ranking import running_totals

BINS = 10
# Share that stands for an empty bin, so that its logarithm exists.
LEAST_SHARE = 0.0001


def decile_cuts(reference: DataFrame, feature: str) -> DataFrame:
    """One row with ``cuts``: the smallest values that at least 1/10, 2/10, ... of the others don't exceed.

    Distinct values are counted first, so a value that many meters share is one row.
    """
    counts = reference.where(F.col(feature).isNotNull()).groupBy(feature).agg(F.count(F.lit(1)).alias("n"))
    below = running_totals(counts, feature, ["n"], descending=False)
    total = counts.agg(F.sum("n").alias("total"))
    reached = lambda i: F.min(F.when(F.col("cum_n") * BINS >= F.col("total") * i, F.col(feature)))
    cuts = F.array_distinct(F.array_compact(F.array(*[reached(i) for i in range(1, BINS)])))
    return below.crossJoin(F.broadcast(total)).agg(cuts.alias("cuts"))


def feature_drift(reference: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """Population stability index of each feature between two tables with one row per meter.

    The reference's deciles divide the values of both into bins; missing values are
    a bin of their own. The index is 0 for equal shares, and null if a table is empty.
    """
    both = reference.select(*features, F.lit(1).alias("ref"), F.lit(0).alias("cur")).unionByName(
        current.select(*features, F.lit(0).alias("ref"), F.lit(1).alias("cur"))
    )
    sizes = both.agg(
        F.coalesce(F.sum("ref"), F.lit(0)).alias("n_reference"), F.coalesce(F.sum("cur"), F.lit(0)).alias("n_current")
    )

    def binned(feature: str) -> DataFrame:
        value = F.col(feature)
        number = F.when(value.isNotNull(), F.size(F.filter("cuts", lambda cut: cut < value)))
        rows = both.crossJoin(F.broadcast(decile_cuts(reference, feature)))
        return rows.groupBy(number.alias("bin")).agg(F.sum("ref").alias("ref"), F.sum("cur").alias("cur")).select(
            F.lit(feature).alias("feature"), "ref", "cur"
        )

    share = lambda part, total: F.greatest(F.try_divide(F.col(part), F.col(total)), F.lit(LEAST_SHARE))
    p, q = share("ref", "n_reference"), share("cur", "n_current")
    moved = F.when((F.col("n_reference") > 0) & (F.col("n_current") > 0), (q - p) * F.log(q / p))
    bins = reduce(DataFrame.unionByName, [binned(f) for f in features]).crossJoin(F.broadcast(sizes))
    index = bins.groupBy("feature").agg(F.sum(moved).alias("psi"))
    names = reference.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.crossJoin(F.broadcast(sizes)).join(index, "feature", "left").select(
        "feature", "psi", "n_reference", "n_current"
    )
