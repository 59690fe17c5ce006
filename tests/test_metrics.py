import itertools
import random

import pytest

from gridspark.operators import metrics
from gridspark.operators.fraud import balanced_weights, majority_baseline, standardize


def scored(spark, labels, scores):
    rows = [("m%03d" % i, int(l), float(s)) for i, (l, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "meter_id string, is_fraud int, score double")


def brute_auc_ap(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    ap, prev_recall = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        flagged = [l for l, s in zip(labels, scores) if s >= t]
        recall = sum(flagged) / len(pos)
        ap += (recall - prev_recall) * sum(flagged) / len(flagged)
        prev_recall = recall
    return auc, ap


def test_auc_and_average_precision_example(spark):
    row = metrics.ranking_metrics(scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])).first()
    assert row.roc_auc == pytest.approx(0.75)
    assert row.average_precision == pytest.approx(0.8333333333)
    assert (row.n_meters, row.n_frauds) == (4, 2)


def test_ranking_metrics_match_brute_force_with_ties(spark):
    rng = random.Random(11)
    labels = [1 if rng.random() < 0.2 else 0 for _ in range(300)]
    scores = [round(rng.random() * 4) / 4 + l * rng.random() * 0.3 for l in labels]
    row = metrics.ranking_metrics(scored(spark, labels, scores)).first()
    auc, ap = brute_auc_ap(labels, scores)
    assert row.roc_auc == pytest.approx(auc)
    assert row.average_precision == pytest.approx(ap)


def test_metrics_are_null_with_one_label(spark):
    row = metrics.ranking_metrics(scored(spark, [0, 0, 0], [0.1, 0.2, 0.3])).first()
    assert row.roc_auc is None and row.average_precision is None


def test_recall_at_n_matches_brute_force_and_never_falls(spark):
    rng = random.Random(2)
    labels = [1 if rng.random() < 0.15 else 0 for _ in range(120)]
    scores = [round(rng.random(), 1) for _ in labels]
    df = scored(spark, labels, scores)
    ns = (5, 24, 50, 200)
    got = {r.n: (r.frauds_found, r.recall) for r in metrics.recall_at_n(spark, df, ns).collect()}
    order = sorted(range(len(labels)), key=lambda i: (-scores[i], "m%03d" % i))
    total = sum(labels)
    for n in ns:
        found = sum(labels[i] for i in order[:n])
        assert got[n] == (found, pytest.approx(found / total))
    recalls = [got[n][1] for n in ns]
    assert recalls == sorted(recalls)


def test_threshold_above_every_score(spark):
    out = metrics.threshold_sweep(spark, scored(spark, [0, 1], [0.1, 0.3]), (0.9, 0.2)).collect()
    by_t = {r.threshold: r for r in out}
    assert (by_t[0.9].n_flagged, by_t[0.9].precision, by_t[0.9].recall) == (0, 0.0, 0.0)
    assert (by_t[0.2].n_flagged, by_t[0.2].frauds_flagged, by_t[0.2].precision) == (1, 1, 1.0)


def test_forecast_errors_example(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0), (0.0, 5.0)], "mwh double, forecast double")
    row = metrics.forecast_errors(df.limit(2)).first()
    assert (row.mae, row.rmse, row.mape) == (pytest.approx(15.0), pytest.approx(15.8113883), pytest.approx(10.0))
    assert metrics.forecast_errors(df).first().n_skipped == 1


def test_balanced_weights_example(spark):
    df = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(10)], "id int, is_fraud int")
    got = {r.is_fraud: r.weight for r in balanced_weights(df).collect()}
    assert got == {0: pytest.approx(0.625), 1: pytest.approx(2.5)}


def test_population_z_scores_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    rows = sorted(standardize(df, ["x", "c"]).collect(), key=lambda r: r.x)
    assert [round(r.x, 4) for r in rows] == [-1.2247, 0.0, 1.2247]
    assert {r.c for r in rows} == {0.0}


def test_majority_baseline(spark):
    rows = [("m%d" % i, 1 if i < 2 else 0, i % 5) for i in range(20)]
    folds = spark.createDataFrame(rows, "meter_id string, is_fraud int, fold int")
    out = {r.fold: r for r in majority_baseline(folds).collect()}
    assert all(r.majority_label == 0 for r in out.values())
    assert out[0].accuracy == pytest.approx(0.75) and out[0].recall == 0.0
    assert out[2].recall is None and out[2].accuracy == 1.0
