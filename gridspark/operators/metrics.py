"""Ranking and forecast metrics computed as Spark aggregations.

Ranking metrics work on one row per distinct score: scores are grouped first,
then :func:`gridspark.operators.ranking.running_totals` gives the cumulative
counts from the highest score down, without ordering the whole table in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.operators.ranking import running_totals


def rank_scores(scored: DataFrame, k: int, score: str = "score", key: str = "meter_id") -> DataFrame:
    """The ``k`` highest scores (ties by key ascending) with a 1-based ``rank``.

    Spark runs the ordered limit as a distributed top-k; only ``k`` rows are
    numbered.
    """
    top = scored.orderBy(F.col(score).desc(), F.col(key)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(score).desc(), F.col(key))))


def recall_at_n(spark: SparkSession, scored: DataFrame, ns: Sequence[int] = (24, 50, 70, 100),
                score: str = "score", label: str = "is_fraud", key: str = "meter_id") -> DataFrame:
    """Frauds found among the N highest scores and their share of all frauds, per N."""
    ranked = rank_scores(scored, max(ns), score, key)
    ns_df = spark.createDataFrame([(int(n),) for n in ns], "n int")
    found = ns_df.crossJoin(F.broadcast(ranked.select("rank", label))).groupBy("n").agg(
        F.sum(F.when((F.col("rank") <= F.col("n")) & (F.col(label) == 1), 1).otherwise(0)).cast("long").alias("frauds_found")
    )
    found = ns_df.join(found, "n", "left").withColumn("frauds_found", F.coalesce("frauds_found", F.lit(0)).cast("long"))
    total = scored.agg(F.sum(F.col(label)).cast("long").alias("_total"))
    return found.crossJoin(total).select(
        "n", "frauds_found", F.try_divide(F.col("frauds_found").cast("double"), F.col("_total").cast("double")).alias("recall")
    )


def ranking_metrics(scored: DataFrame, score: str = "score", label: str = "is_fraud") -> DataFrame:
    """ROC-AUC (tied pairs count half) and average precision (step sum over distinct scores).

    Both are NULL when only one label occurs. Returns one row with n_meters,
    n_frauds, roc_auc and average_precision.
    """
    per_score = scored.groupBy(score).agg(
        F.sum(F.col(label)).cast("long").alias("pos"),
        F.sum(1 - F.col(label)).cast("long").alias("neg"),
    )
    cum = running_totals(per_score, score, ["pos", "neg"], descending=True)
    totals = scored.agg(
        F.count(F.lit(1)).alias("n_meters"), F.sum(F.col(label)).cast("long").alias("n_frauds")
    ).withColumn("_negs", F.col("n_meters") - F.col("n_frauds"))
    parts = cum.crossJoin(F.broadcast(totals)).agg(
        F.first("n_meters").alias("n_meters"),
        F.first("n_frauds").alias("n_frauds"),
        F.first("_negs").alias("_negs"),
        # positives at s beat negatives strictly below s, and tie half with those at s
        F.sum(F.col("pos") * (F.col("_negs") - F.col("cum_neg")) + 0.5 * F.col("pos") * F.col("neg")).alias("_auc_num"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("_ap_num"),
    )
    both = (F.col("n_frauds") > 0) & (F.col("_negs") > 0)
    return totals.select("n_meters", "n_frauds").join(
        parts.select(
            F.when(both, F.col("_auc_num") / (F.col("n_frauds") * F.col("_negs"))).alias("roc_auc"),
            F.when(both, F.col("_ap_num") / F.col("n_frauds")).alias("average_precision"),
        ),
        how="left",
    )


def threshold_sweep(spark: SparkSession, scored: DataFrame, thresholds: Sequence[float] = (0.5, 0.4, 0.3, 0.2),
                    score: str = "score", label: str = "is_fraud") -> DataFrame:
    """Meters flagged at ``score >= t``, frauds among them, precision (0 when none) and recall."""
    ts = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    total = scored.agg(F.sum(F.col(label)).cast("long").alias("_frauds"))
    counts = ts.crossJoin(F.broadcast(total)).join(
        scored.crossJoin(F.broadcast(ts.withColumnRenamed("threshold", "_t")))
        .where(F.col(score) >= F.col("_t"))
        .groupBy("_t")
        .agg(F.count(F.lit(1)).alias("n_flagged"), F.sum(F.col(label)).cast("long").alias("frauds_flagged"))
        .withColumnRenamed("_t", "threshold"),
        "threshold",
        "left",
    )
    return counts.select(
        "threshold",
        F.coalesce("n_flagged", F.lit(0)).cast("long").alias("n_flagged"),
        F.coalesce("frauds_flagged", F.lit(0)).cast("long").alias("frauds_flagged"),
        F.coalesce(F.try_divide(F.col("frauds_flagged").cast("double"), F.col("n_flagged").cast("double")), F.lit(0.0)).alias(
            "precision"
        ),
        F.try_divide(F.coalesce("frauds_flagged", F.lit(0)).cast("double"), F.col("_frauds").cast("double")).alias("recall"),
    )


def forecast_errors(df: DataFrame, actual: str = "mwh", predicted: str = "forecast", by: Sequence[str] = ()) -> DataFrame:
    """MAE, RMSE and MAPE in percent; MAPE skips zero actuals and reports how many it skipped."""
    err = F.col(actual) - F.col(predicted)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col(actual) == 0).alias("n_skipped"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (100 * F.avg(F.try_divide(F.abs(err), F.col(actual)))).alias("mape"),
    )
