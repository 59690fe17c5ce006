import random

from pyspark.sql import functions as F

from gridspark.operators.isolation import average_path, isolation_scores


def points(spark):
    rng = random.Random(8)
    rows = [("m%03d" % i, rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(300)]
    rows.append(("far", 12.0, -11.0))
    return spark.createDataFrame(rows, "meter_id string, a double, b double")


def test_far_point_outscores_the_bulk(spark):
    scores = {r.meter_id: r.score for r in isolation_scores(spark, points(spark), ["a", "b"], trees=100).collect()}
    assert len(scores) == 301
    assert scores["far"] == max(scores.values())
    assert scores["far"] > max(v for k, v in scores.items() if k != "far") + 0.05
    assert all(0 < v <= 1 for v in scores.values())


def test_same_seed_same_scores_whatever_the_partitioning(spark):
    df = points(spark)
    a = {r.meter_id: r.score for r in isolation_scores(spark, df, ["a", "b"], trees=50, seed=5).collect()}
    b = {r.meter_id: r.score for r in isolation_scores(spark, df.repartition(9, F.rand(1)), ["a", "b"], trees=50, seed=5).collect()}
    assert a == b


def test_average_path_length():
    assert average_path(1) == 0.0 and average_path(2) == 1.0
    assert abs(average_path(256) - 10.2448) < 1e-3
