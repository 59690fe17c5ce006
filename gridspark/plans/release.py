"""Model release, model cards, batch scoring and the analytics run.

Released artefacts live under ``<models>/<model>/<version>/``; releasing a
version never touches the folders of other versions. The fraud forest is a
table of its trees saved with the median fill values it was trained with; the
demand model is its least-squares coefficients with the feature list.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.operators import features as feat
from gridspark.operators import forecast as fc
from gridspark.operators import fraud
from gridspark.operators.ranking import sorted_positions
from gridspark.plans import jobs, modeling
from gridspark.plans.workspace import Workspace
from gridspark.session import materialize
from gridspark.sources import fs
from gridspark.sources.sinks import csv_sink, json_sink, written

log = logging.getLogger("gridspark.analytics")

# Describes a saved fraud model: its features, or its only label.
ABOUT = "about.json"
DEFAULT_VERSION = "1.0.0"
RELEASE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("n_training_rows", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)
CARD_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("seed", T.IntegerType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("usage", T.StringType()),
        T.StructField("artefact", T.StringType()),
    ]
)
FRAUD_THRESHOLD = 0.20


def models_root(ws: Workspace) -> str:
    return ws.output("models")


def artefact_path(ws: Workspace, model: str, version: str) -> str:
    return f"{models_root(ws)}/{model}/{version}"


def release_models(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Refit the fraud forest and the linear demand model on all rows and save them.

    A release of a version that is already complete is returned as recorded.
    """
    ws = Workspace(spark, folder)
    record = f"{models_root(ws)}/_releases/{version}"
    if fs.exists(spark, f"{record}/_SUCCESS"):
        return spark.read.schema(RELEASE_SCHEMA).parquet(record)

    features = modeling.fraud_features_of(spark, folder)
    fraud_dir = artefact_path(ws, "fraud", version)
    save_fraud_model(features, fraud_dir)
    fraud_at = dt.datetime.now()

    frame = modeling.forecast_frame_of(spark, folder)
    coefficients = fc.ols_fit(frame, fc.FEATURES)
    demand_dir = artefact_path(ws, "demand", version)
    coefficients.write.mode("overwrite").parquet(f"{demand_dir}/coefficients")
    fs.write_text(spark, f"{demand_dir}/features.json", json.dumps(list(fc.FEATURES)))
    demand_at = dt.datetime.now()

    rows = [
        ("fraud", version, list(feat.SUPERVISED_FEATURES), features.count(), fraud_dir, fraud_at),
        ("demand", version, list(fc.FEATURES), frame.count(), demand_dir, demand_at),
    ]
    out = spark.createDataFrame(rows, RELEASE_SCHEMA)
    out.coalesce(1).write.mode("overwrite").parquet(record)
    return spark.read.schema(RELEASE_SCHEMA).parquet(record)


def save_fraud_model(features: DataFrame, path: str) -> None:
    """Fit the fraud model on a feature table and save it at ``path`` with its fill medians.

    Where all meters have one label there is nothing to learn: that label is saved,
    and is the score of every meter. The description is written last, so a release
    that stops midway leaves no model to load.
    """
    spark = features.sparkSession
    medians = written(spark, feat.feature_medians(features, feat.SUPERVISED_FEATURES), f"{path}/medians")
    labels = [row[0] for row in features.select("is_fraud").distinct().collect()]
    if len(labels) > 1:
        fraud.fit_forest(fraud.fill_features(features, medians)).write.mode("overwrite").parquet(f"{path}/model")
    about = {"features": list(feat.SUPERVISED_FEATURES), "only_label": None if len(labels) > 1 else (labels or [0])[0]}
    fs.write_text(spark, f"{path}/{ABOUT}", json.dumps(about))


def score_fraud(features: DataFrame, path: str) -> DataFrame:
    """``score`` of every meter by the model saved at ``path``; nothing is ever fitted here.

    Missing features are filled with the saved medians. Raises ``FileNotFoundError`` if
    no model lies at ``path``.
    """
    spark = features.sparkSession
    about = json.loads(fs.read_text(spark, f"{path}/{ABOUT}") or "null")
    if about is None:
        raise FileNotFoundError(f"no released fraud model at {path}")
    if about["only_label"] is not None:
        return features.withColumn("score", F.lit(float(about["only_label"])))
    filled = fraud.fill_features(features, spark.read.parquet(f"{path}/medians"), about["features"])
    return fraud.fraud_probability(spark.read.parquet(f"{path}/model"), filled, about["features"])


def ranked_for_review(scored: DataFrame, features: DataFrame, path: str) -> DataFrame:
    """All meters by falling score, with their ratios as computed; written to ``path`` with a header."""
    spark = scored.sparkSession
    rows = scored.drop("drop_ratio", "peer_ratio").join(features.select("meter_id", "drop_ratio", "peer_ratio"), "meter_id")
    ranked = sorted_positions(spark, rows, [F.col("score").desc(), F.col("meter_id")], f"{path}/sorted")
    ranked = ranked.withColumn("rank", F.col("position").cast("int")).drop("position")
    csv_sink(ranked, f"{path}/review")
    return ranked


def load_demand_model(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    return spark.read.parquet(f"{path}/coefficients"), json.loads(fs.read_text(spark, f"{path}/features.json"))


def model_card(spark: SparkSession, folder: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """One card per released model, written as JSON beside the artefacts."""
    ws = Workspace(spark, folder)
    released = {r["model"]: r for r in release_models(spark, folder, version).collect()}
    forest = modeling.compare_fraud_models(spark, folder).where(F.col("model") == "forest").first()
    linear = modeling.compare_forecasts(spark, folder).where(F.col("model") == "linear").first()

    def r3(v):
        return None if v is None else round(float(v), 3)

    rows = [
        (
            "fraud",
            "random forest classifier, class-balanced",
            list(released["fraud"]["features"]),
            fraud.SEED,
            {
                "roc_auc": r3(forest["roc_auc"]),
                "average_precision": r3(forest["average_precision"]),
                "recall_at_50": r3(forest["recall_at_50"]),
                "threshold": FRAUD_THRESHOLD,
            },
            "Batch scoring of all meters; every flagged meter goes to mandatory human review before any action.",
            released["fraud"]["path"],
        ),
        (
            "demand",
            "linear regression",
            list(released["demand"]["features"]),
            fc.SEED,
            {
                "mape_pct": None if linear["mape"] is None else round(float(linear["mape"]), 2),
            },
            "Next-day network demand for energy purchasing; horizon one day; validated chronologically.",
            released["demand"]["path"],
        ),
    ]
    card = spark.createDataFrame(rows, CARD_SCHEMA)
    json_sink(card.coalesce(1), f"{models_root(ws)}/model_card/{version}")
    return card


def batch_score_fraud(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Score all meters with the fraud model saved at ``model_path`` and rank them for review."""
    features = modeling.fraud_features_of(spark, folder)
    scored = score_fraud(features, model_path).select("meter_id", "score", "is_fraud")
    ranked = ranked_for_review(scored, features, Workspace(spark, folder).output(f"review/{uuid.uuid4().hex}"))
    return ranked.select("meter_id", "score", "rank", "is_fraud", "drop_ratio", "peer_ratio")


def release_before(spark: SparkSession, folder: str, cutoff: dt.date, model_path: str) -> None:
    """Save at ``model_path`` a fraud model of what was known before ``cutoff``: readings and detected cases."""
    ws = Workspace(spark, folder)
    store = ws.store()
    known = F.lit(cutoff)
    readings = store.read("readings").where(F.col("date") < known)
    cases = ws.delivered("fraud_cases").where(F.col("detected_on") < known)
    save_fraud_model(materialize(feat.fraud_features(readings, store.read("meters"), cases)), model_path)


def score_new_delivery(spark: SparkSession, folder: str, cutoff: dt.date, model_path: str) -> DataFrame:
    """Score all meters on all readings with a model released before ``cutoff``, for the next review.

    ``known_case`` tells that a meter had a fraud case detected by then, ``later_case``
    that its first one came afterwards.
    """
    ws = Workspace(spark, folder)
    features = modeling.fraud_features_of(spark, folder)
    first = ws.delivered("fraud_cases").groupBy("meter_id").agg(F.min("detected_on").alias("first"))
    early = F.coalesce(F.col("first") < F.lit(cutoff), F.lit(False))
    scored = score_fraud(features, model_path).select("meter_id", "score").join(first, "meter_id", "left")
    flagged = scored.select(
        "meter_id", "score", early.cast("int").alias("known_case"),
        (F.col("first").isNotNull() & ~early).cast("int").alias("later_case"),
    )
    ranked = ranked_for_review(flagged, features, ws.output(f"review/{uuid.uuid4().hex}"))
    return ranked.select("meter_id", "score", "rank", "known_case", "later_case", "drop_ratio", "peer_ratio")


STEPS = (
    ("analytic table", jobs.build_analytic_table),
    ("fraud features", modeling.build_fraud_features),
    ("fraud model", modeling.top_fraud_suspects),
    ("forecast backtest", modeling.demand_forecast_backtest),
    ("model release", release_models),
)


def analytics_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analytic table, fraud features, fraud model, forecast backtest and release in order.

    Each step is logged with its duration and row count; a failing step is
    logged and stops the run, and the steps done so far are reported.
    """
    rows = []
    for name, step in STEPS:
        start = time.time()
        try:
            out = step(spark, folder)
            n = out.count()
            status = "ok"
        except Exception:
            log.exception("step %s failed", name)
            n, status = None, "failed"
        seconds = time.time() - start
        log.info("step %s: %s, %s rows, %.1f s", name, status, n, seconds)
        rows.append((name, status, n, seconds))
        if status != "ok":
            break
    return spark.createDataFrame(rows, "step string, status string, rows bigint, seconds double")
