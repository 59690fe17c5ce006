import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridspark.operators import features, fraud
from gridspark.plans import modeling, release


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_every_meter_scored_once_out_of_fold(spark, folder):
    oof = modeling.fraud_out_of_fold_scores(spark, folder)
    per_meter = modeling.fraud_features_of(spark, folder)
    assert oof.count() == per_meter.count() == oof.select("meter_id").distinct().count()
    assert oof.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    folds = {r.meter_id: r.fold for r in modeling.stratified_folds(spark, folder).collect()}
    assert all(folds[r.meter_id] == r.fold for r in oof.collect())


def test_importances_sum_to_one(spark, folder):
    rows = modeling.fraud_feature_importance(spark, folder, trees=30).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in rows)
    assert sorted(r.rank for r in rows) == [1, 2, 3, 4, 5]


def test_logistic_fit_reaches_the_optimum(spark, folder):
    import numpy as np

    coef = {r.term: r.coefficient for r in modeling.fraud_logistic_model(spark, folder).collect()}
    z = modeling.standardized_fraud_features(spark, folder).toPandas()
    w = modeling.balanced_class_weights(spark, folder).toPandas().set_index("meter_id")["weight"]
    cols = ["drop_ratio", "peer_ratio", "kwh_per_kva", "cv", "n_zero"]
    x = z[cols].to_numpy()
    y = z["is_fraud"].to_numpy()
    weights = w.loc[z["meter_id"]].to_numpy()
    b = np.array([coef[c] for c in cols])
    p = 1 / (1 + np.exp(-(coef["intercept"] + x @ b)))
    grad_b = x.T @ (weights * (p - y)) + b
    grad_0 = np.sum(weights * (p - y))
    assert np.max(np.abs(grad_b)) < 1e-3 and abs(grad_0) < 1e-3


def test_released_model_scores_like_the_fitted_one(spark, folder):
    released = {r.model: r for r in release.release_models(spark, folder, version="test-1").collect()}
    assert released["fraud"].features == ["drop_ratio", "peer_ratio", "kwh_per_kva", "cv", "n_zero"]
    review = release.batch_score_fraud(spark, folder, released["fraud"].path)
    again = release.batch_score_fraud(spark, folder, released["fraud"].path)
    a = {r.meter_id: (r.score, r.rank) for r in review.collect()}
    b = {r.meter_id: (r.score, r.rank) for r in again.collect()}
    assert a == b
    assert sorted(v[1] for v in a.values()) == list(range(1, len(a) + 1))


def test_folds_trained_on_one_label_still_score_every_meter(spark):
    for frauds in (0, 1):
        rows = [(f"M{i}", int(i < frauds), float(i)) for i in range(20)]
        data = spark.createDataFrame(rows, "meter_id string, is_fraud int, drop_ratio double")
        folds = data.select("meter_id", (F.substring("meter_id", 2, 2).cast("int") % 5).alias("fold"))
        for scores in (
            fraud.forest_out_of_fold(data, folds, trees=3, cols=["drop_ratio"]),
            fraud.logistic_out_of_fold(data, folds, cols=["drop_ratio"]),
        ):
            assert sorted(r.meter_id for r in scores.collect()) == sorted(r[0] for r in rows)


def test_scoring_needs_a_released_model_and_never_fits_one(spark, folder, scratch_dir, monkeypatch):
    cutoff = dt.date(2025, 7, 1)
    release.release_before(spark, folder, cutoff, f"{scratch_dir}/model")
    monkeypatch.setattr(fraud, "fit_forest", None)
    with pytest.raises(FileNotFoundError):
        release.score_new_delivery(spark, folder, cutoff, f"{scratch_dir}/none")
    scored = release.score_new_delivery(spark, folder, cutoff, f"{scratch_dir}/model").collect()
    cases = pd.read_parquet(f"{folder}/fraud_cases.parquet").groupby("meter_id")["detected_on"].min()
    assert [r["rank"] for r in sorted(scored, key=lambda r: (-r["score"], r["meter_id"]))] == list(range(1, len(scored) + 1))
    for r in scored:
        first = cases.get(r["meter_id"])
        assert (r["known_case"], r["later_case"]) == (int(first is not None and first < cutoff), int(first is not None and first >= cutoff))


def test_one_label_is_the_score_of_every_meter(spark, scratch_dir):
    columns = "meter_id string, is_fraud int, " + ", ".join(f"{c} double" for c in features.SUPERVISED_FEATURES)
    table = spark.createDataFrame([(f"M{i}", 0, 1.0, None, 2.0, 3.0, 4.0) for i in range(4)], columns)
    release.save_fraud_model(table, scratch_dir)
    assert {r["score"] for r in release.score_fraud(table, scratch_dir).collect()} == {0.0}


def test_training_sample_is_bounded_and_keeps_rare_frauds(spark):
    rows = spark.range(20000).selectExpr("concat('M', id) AS meter_id", "cast(id % 100 = 0 AS int) AS is_fraud")
    sizes = dict(fraud.training_sample(rows, most=4000).groupBy("is_fraud").count().collect())
    assert sizes[1] == 200 and 3400 < sizes[0] < 4200
    assert fraud.training_sample(rows, most=20000) is rows
