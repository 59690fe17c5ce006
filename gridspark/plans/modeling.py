"""Fraud-ranking and demand-forecast jobs over a folder of delivered tables.

The feature table, folds and out-of-fold scores are written once per
workspace and shared by the jobs downstream (suspect lists, metrics, model
comparison, release), so each model is fitted once per input.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import features as feat
from gridspark.operators import forecast as fc
from gridspark.operators import dossiers, drift, fraud, isolation, metrics
from gridspark.plans.jobs import analytic
from gridspark.plans.workspace import Workspace
from gridspark.operators.reports import daily_demand as daily_demand_of
from gridspark.session import materialize
from gridspark.sources.sinks import csv_sink, written

RECALL_NS = (24, 50, 70, 100)
COMPARE_NS = (24, 50, 100)
TOP_K = 50
# First and last day of the periods between which drift is measured.
REFERENCE_PERIOD = (dt.date(2024, 7, 1), dt.date(2024, 12, 31))
CURRENT_PERIOD = (dt.date(2025, 7, 1), dt.date(2025, 12, 31))


# -- features --------------------------------------------------------------------------


def fraud_features_of(spark: SparkSession, folder: str) -> DataFrame:
    """The per-meter fraud feature table of the folder's store, written once."""
    ws = Workspace(spark, folder)

    def build() -> DataFrame:
        store = ws.store()
        return feat.fraud_features(store.read("readings"), store.read("meters"), ws.delivered("fraud_cases"))

    return ws.stage("fraud_features", build)


def build_fraud_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature row per meter; also written with a header as comma-separated files."""
    features = fraud_features_of(spark, folder)
    csv_sink(features, Workspace(spark, folder).output("fraud_features"))
    return features


def fraud_feature_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Median of each fraud feature for fraud and non-fraud meters."""
    return feat.feature_contrast(fraud_features_of(spark, folder))


def imputed_with_medians(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Imputed fraud features and the one-row table of fill medians (written once)."""
    ws = Workspace(spark, folder)
    features = fraud_features_of(spark, folder)
    medians = ws.stage("feature_medians", lambda: feat.feature_medians(features, feat.SUPERVISED_FEATURES))
    return fraud.fill_features(features, medians), medians


def imputed_fraud_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud features with missing values filled by their median over all meters."""
    filled, _ = imputed_with_medians(spark, folder)
    return filled.select("meter_id", "is_fraud", *feat.SUPERVISED_FEATURES)


def standardized_fraud_features(spark: SparkSession, folder: str) -> DataFrame:
    """Population z-scores of the imputed fraud features."""
    imputed = imputed_fraud_features(spark, folder)
    return fraud.standardize(imputed, feat.SUPERVISED_FEATURES)


def stratified_folds(spark: SparkSession, folder: str, k: int = fraud.FOLDS, seed: int = fraud.SEED) -> DataFrame:
    """Seeded cross-validation fold of every meter, preserving the fraud ratio."""
    ws = Workspace(spark, folder)
    features = fraud_features_of(spark, folder)
    return ws.stage(f"folds_k{k}_s{seed}", lambda: fraud.stratified_folds(features, k, seed))


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per-meter training weight giving both labels equal total weight."""
    features = fraud_features_of(spark, folder)
    return fraud.balanced_weights(features.select("meter_id", "is_fraud")).select("meter_id", "is_fraud", "weight")


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated accuracy and recall of predicting each training fold's majority label."""
    return fraud.majority_baseline(stratified_folds(spark, folder))


# -- rule baseline -------------------------------------------------------------------------


def _rule_scored(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.rule_score(fraud_features_of(spark, folder))


def rule_top_suspects(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k meters whose consumption fell most by the rule score, for review."""
    ranked = metrics.rank_scores(_rule_scored(spark, folder), k)
    return ranked.select("rank", "meter_id", "score", "is_fraud", "drop_ratio", "peer_ratio")


def rule_recall_at_n(spark: SparkSession, folder: str, ns=RECALL_NS) -> DataFrame:
    """Frauds found by the rule score among its top N meters, for several N."""
    return metrics.recall_at_n(spark, _rule_scored(spark, folder), ns)


def rule_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """ROC-AUC and average precision of the rule score."""
    return metrics.ranking_metrics(_rule_scored(spark, folder))


# -- isolation forest ------------------------------------------------------------------------


def isolation_forest_scores(spark: SparkSession, folder: str, trees: int = isolation.TREES,
                            seed: int = isolation.SEED) -> DataFrame:
    """Anomaly score per meter from an isolation forest on standardized features; written as CSV."""
    ws = Workspace(spark, folder)

    def build() -> DataFrame:
        z = standardized_fraud_features(spark, folder).select("meter_id", *feat.UNSUPERVISED_FEATURES)
        scores = isolation.isolation_scores(spark, z, feat.UNSUPERVISED_FEATURES, trees=trees, seed=seed)
        raw = fraud_features_of(spark, folder).select("meter_id", "is_fraud", "drop_ratio", "peer_ratio")
        return raw.join(scores, "meter_id").select("meter_id", "is_fraud", "drop_ratio", "peer_ratio", "score")

    out = ws.stage(f"isolation_t{trees}_s{seed}", build)
    csv_sink(out, ws.output("isolation_scores"))
    return out


def isolation_vs_rule_recall(spark: SparkSession, folder: str, ns=RECALL_NS) -> DataFrame:
    """Frauds found in the top N by isolation score and by rule score."""
    iso = metrics.recall_at_n(spark, isolation_forest_scores(spark, folder), ns).withColumn("scorer", F.lit("isolation"))
    rule = rule_recall_at_n(spark, folder, ns).withColumn("scorer", F.lit("rule"))
    return iso.unionByName(rule).select("scorer", "n", "frauds_found", "recall")


# -- supervised models -------------------------------------------------------------------------


def fraud_out_of_fold_scores(spark: SparkSession, folder: str, trees: int = fraud.FOREST_TREES) -> DataFrame:
    """Every meter scored by a class-balanced forest fitted without it (5 seeded folds)."""
    ws = Workspace(spark, folder)

    def build() -> DataFrame:
        imputed, _ = imputed_with_medians(spark, folder)
        return fraud.forest_out_of_fold(imputed, stratified_folds(spark, folder), trees=trees)

    return ws.stage(f"forest_oof_t{trees}", build).select("meter_id", "fold", "is_fraud", "score")


def _logistic_oof(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)

    def build() -> DataFrame:
        imputed, _ = imputed_with_medians(spark, folder)
        return fraud.logistic_out_of_fold(imputed, stratified_folds(spark, folder))

    return ws.stage("logistic_oof", build)


def fraud_logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression on standardized features."""
    z = standardized_fraud_features(spark, folder)
    model = fraud.fit_logistic(z)
    return fraud.logistic_coefficients(spark, model)


def compare_fraud_models(spark: SparkSession, folder: str) -> DataFrame:
    """ROC-AUC, average precision and recall at 24, 50, 100 for rule, logistic and forest."""
    scored = {
        "rule": _rule_scored(spark, folder).select("meter_id", "is_fraud", "score"),
        "logistic": _logistic_oof(spark, folder).select("meter_id", "is_fraud", "score"),
        "forest": fraud_out_of_fold_scores(spark, folder).select("meter_id", "is_fraud", "score"),
    }
    out = None
    for name, s in scored.items():
        ranks = metrics.ranking_metrics(s).select("roc_auc", "average_precision")
        recalls = metrics.recall_at_n(spark, s, COMPARE_NS)
        wide = recalls.groupBy().pivot("n", list(COMPARE_NS)).agg(F.first("recall"))
        wide = wide.select(*[F.col(str(n)).alias(f"recall_at_{n}") for n in COMPARE_NS])
        row = ranks.crossJoin(wide).select(F.lit(name).alias("model"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def fraud_threshold_sweep(spark: SparkSession, folder: str, thresholds=(0.5, 0.4, 0.3, 0.2)) -> DataFrame:
    """Meters flagged, frauds flagged, precision and recall at several score thresholds."""
    return metrics.threshold_sweep(spark, fraud_out_of_fold_scores(spark, folder), thresholds)


def top_fraud_suspects(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k highest out-of-fold forest scores with raw ratios; written as CSV for review."""
    ws = Workspace(spark, folder)
    raw = fraud_features_of(spark, folder).select("meter_id", "drop_ratio", "peer_ratio")
    scored = fraud_out_of_fold_scores(spark, folder).join(raw, "meter_id")
    top = metrics.rank_scores(scored, k).select("rank", "meter_id", "score", "is_fraud", "drop_ratio", "peer_ratio")
    csv_sink(top, ws.output("suspects"))
    return top


def suspect_review_file(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Write and return what a reviewer needs to know about each of the k top suspects before accusing anyone."""
    ws = Workspace(spark, folder)
    store = ws.store()
    suspects = top_fraud_suspects(spark, folder, k).select("rank", "meter_id", "score")
    files = dossiers.suspect_files(
        suspects, store.read("readings", details=True), store.read("meters"), ws.delivered("terminations"),
        ws.delivered("fraud_cases"),
    )
    return written(spark, files, ws.output(f"suspect_files/{uuid.uuid4().hex}"))


def fraud_feature_drift(spark: SparkSession, folder: str, reference: tuple[dt.date, dt.date] = REFERENCE_PERIOD,
                        current: tuple[dt.date, dt.date] = CURRENT_PERIOD) -> DataFrame:
    """How far each fraud feature has moved between two periods, computed from the readings of each alone."""
    store = Workspace(spark, folder).store()

    def of_period(first: dt.date, last: dt.date) -> DataFrame:
        readings = store.read("readings").where(F.col("date").between(first, last))
        rows = feat.unlabelled_features(readings, store.read("meters"))
        return materialize(rows.select(*[F.round(F.col(c).cast("double"), 6).alias(c) for c in feat.SUPERVISED_FEATURES]))

    return drift.feature_drift(of_period(*reference), of_period(*current), feat.SUPERVISED_FEATURES)


def fraud_feature_importance(spark: SparkSession, folder: str, trees: int = fraud.FOREST_TREES) -> DataFrame:
    """Impurity importance of each feature in a class-balanced forest fitted on all meters."""
    imputed, _ = imputed_with_medians(spark, folder)
    model = fraud.fit_forest(imputed, trees=trees)
    return fraud.feature_importance(spark, model)


# -- forecasting ----------------------------------------------------------------------------


def forecast_frame_of(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast frame of the folder, written once."""
    ws = Workspace(spark, folder)
    return ws.stage("forecast_frame", lambda: feat.forecast_frame(daily_demand_of(analytic(spark, folder))))


def forecast_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand with lag1, lag7 and the trailing seven-day mean, complete rows only."""
    return forecast_frame_of(spark, folder)


def naive_forecasts(spark: SparkSession, folder: str, cutoff: dt.date = fc.CUTOFF) -> DataFrame:
    """Errors of the yesterday and same-day-last-week baselines on the test period."""
    return fc.naive_forecasts(forecast_frame_of(spark, folder), cutoff)


def demand_forecast_backtest(spark: SparkSession, folder: str, cutoff: dt.date = fc.CUTOFF) -> DataFrame:
    """Least-squares next-day forecasts of the test period; written as CSV."""
    ws = Workspace(spark, folder)
    preds = fc.backtest_linear(forecast_frame_of(spark, folder), cutoff).select("date", "mwh", "forecast", "temp")
    csv_sink(preds, ws.output("forecast_backtest"))
    return preds


def next_day_demand_forecast(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 12, 30)) -> DataFrame:
    """Forecast of the network's demand for the day after ``as_of``, with its features."""
    rows = analytic(spark, folder)
    weather = Workspace(spark, folder).store().read("weather")
    return fc.next_day_forecast(rows, forecast_frame_of(spark, folder), daily_demand_of(rows), weather, as_of)


def weather_ablation(spark: SparkSession, folder: str, cutoff: dt.date = fc.CUTOFF) -> DataFrame:
    """Errors of the linear demand model without and with the weather features."""
    return fc.weather_ablation(forecast_frame_of(spark, folder), cutoff)


def compare_forecasts(spark: SparkSession, folder: str, cutoff: dt.date = fc.CUTOFF) -> DataFrame:
    """MAE, RMSE and MAPE of two baselines and three models on one chronological split."""
    ws = Workspace(spark, folder)
    return ws.stage(f"compare_forecasts-{cutoff}", lambda: fc.compare_forecasts(forecast_frame_of(spark, folder), cutoff))


def zone_demand_forecast(spark: SparkSession, folder: str, cutoff: dt.date = fc.CUTOFF) -> DataFrame:
    """Next-day backtest with one least-squares model per zone."""
    daily = daily_demand_of(analytic(spark, folder), by=("zone",))
    frame = feat.forecast_frame(daily, by=("zone",))
    return fc.zone_forecasts(frame, cutoff)
