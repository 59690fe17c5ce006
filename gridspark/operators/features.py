"""Per-meter fraud features and the daily forecast frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.values import ratio
from gridspark.operators.marts import label_fraud, readings_with_meter, sized_broadcast
from gridspark.operators.stats import exact_mean, exact_median
from gridspark.session import materialize

FEATURE_COLUMNS = (
    "meter_id",
    "mean_kwh",
    "std_kwh",
    "n_zero",
    "n_days",
    "kva",
    "customer_type",
    "cv",
    "kwh_per_kva",
    "drop_ratio",
    "peer_ratio",
    "is_fraud",
)
# Features of the supervised fraud models, in model order.
SUPERVISED_FEATURES = ("drop_ratio", "peer_ratio", "kwh_per_kva", "cv", "n_zero")
# Features of the isolation forest: the raw mean is left out so large sites do not look unusual.
UNSUPERVISED_FEATURES = ("drop_ratio", "peer_ratio", "cv", "kwh_per_kva")
DROP_WINDOW = 90


def series_position(df: DataFrame, key: str = "meter_id", order: str = "date") -> DataFrame:
    """Zero-based position of each row from the start and from the end of its key's series.

    A meter's stored series holds at most one reading per day, so each window
    partition is bounded by the number of days.
    """
    w = Window.partitionBy(key).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    return df.withColumn("pos", F.row_number().over(w) - 1).withColumn("from_end", n - 1 - F.col("pos"))


def meter_profile(readings_meter: DataFrame, n: int = DROP_WINDOW) -> DataFrame:
    """Per meter: mean, sample deviation, zero count, reading count, kVA, type and drop ratio.

    The drop ratio is the mean of the last ``n`` rows over the mean of the first
    ``n`` rows in date order (the ranges overlap below ``2n`` rows).
    """
    positioned = series_position(readings_meter)
    return positioned.groupBy("meter_id").agg(
        exact_mean("kwh").alias("mean_kwh"),
        F.stddev_samp("kwh").alias("std_kwh"),
        F.count_if(F.col("kwh") == 0).alias("n_zero"),
        F.count("kwh").alias("n_days"),
        F.first("kva").alias("kva"),
        F.first("customer_type").alias("customer_type"),
        ratio(
            exact_mean(F.when(F.col("from_end") < n, F.col("kwh"))),
            exact_mean(F.when(F.col("pos") < n, F.col("kwh"))),
        ).alias("drop_ratio"),
    )


def peer_ratio(profile: DataFrame, peer: str = "customer_type") -> DataFrame:
    """A meter's mean over the median of meter means in its peer group, itself included."""
    medians = exact_median(profile.where(F.col(peer).isNotNull()), [peer], "mean_kwh").select(
        peer, F.col("median").alias("_peer_median")
    )
    return profile.join(sized_broadcast(medians), peer, "left").withColumn(
        "peer_ratio", ratio("mean_kwh", "_peer_median")
    ).drop("_peer_median")


def unlabelled_features(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """One row per meter with readings: its profile and its ratios to kVA and peers.

    Readings are shuffled once, on meter_id; the window and the per-meter
    aggregation share that partitioning. The per-meter profile is written once
    (one row per meter) before the peer medians read it.
    """
    profile = meter_profile(readings_with_meter(readings, meters))
    profile = materialize(
        profile.withColumns({"cv": ratio("std_kwh", "mean_kwh"), "kwh_per_kva": ratio("mean_kwh", "kva")})
    )
    return peer_ratio(profile)


def fraud_features(readings: DataFrame, meters: DataFrame, cases: DataFrame) -> DataFrame:
    """One feature row per meter with readings, with its fraud label."""
    return label_fraud(unlabelled_features(readings, meters), cases).select(*FEATURE_COLUMNS)


def feature_medians(df: DataFrame, features: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Exact median of each feature (per group), one column per feature.

    The features are unpivoted so one distributed median computes them all.
    """
    long = df.select(*groups, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        list(groups), list(features), "feature", "value"
    )
    med = exact_median(long, [*groups, "feature"], "value")
    return med.groupBy(*groups).pivot("feature", list(features)).agg(F.first("median"))


def feature_contrast(features: DataFrame, cols: Sequence[str] = ("drop_ratio", "peer_ratio", "kwh_per_kva", "cv", "n_zero", "mean_kwh")) -> DataFrame:
    """Median of each feature for each label value, with the number of meters."""
    med = feature_medians(features, cols, ["is_fraud"])
    counts = features.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n_meters"))
    return counts.join(med, "is_fraud", "left").select("is_fraud", "n_meters", *cols)


def lag_features(daily: DataFrame, by: Sequence[str] = (), value: str = "mwh", lags: Sequence[int] = (1, 7),
                 window: int = 7) -> DataFrame:
    """Lags in rows and the trailing mean of the previous ``window`` rows (NULL unless all exist).

    The frame holds one row per day (per ``by`` group), so each window
    partition is bounded by the number of days, not by the fleet.
    """
    w = Window.partitionBy(*by).orderBy("date")
    trailing = w.rowsBetween(-window, -1)
    out = daily
    for k in lags:
        out = out.withColumn(f"lag{k}", F.lag(value, k).over(w))
    return out.withColumn(
        f"roll{window}",
        F.when(F.count(value).over(trailing) == window, F.avg(value).over(trailing)),
    )


FRAME_COLUMNS = ("date", "mwh", "temp", "hdd", "month", "weekday", "weekend", "lag1", "lag7", "roll7")


def forecast_frame(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily demand with lag1, lag7 and roll7; rows with any missing value are dropped after the lags."""
    framed = lag_features(daily, by)
    cols = [*by, *FRAME_COLUMNS]
    return framed.select(*cols).na.drop()
