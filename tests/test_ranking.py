import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from gridspark.operators.fraud import stratified_folds
from gridspark.operators.ranking import running_totals, sorted_positions


def test_folds_are_balanced_and_independent_of_partitioning(spark):
    rows = [("PDL-%06d" % i, 1 if i % 17 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "meter_id string, is_fraud int")
    a = {r.meter_id: r.fold for r in stratified_folds(df).collect()}
    b = {r.meter_id: r.fold for r in stratified_folds(df.repartition(11, F.rand(3))).collect()}
    assert a == b and len(a) == 1000
    for label in (0, 1):
        sizes = Counter(a[m] for m, l in rows if l == label)
        assert max(sizes.values()) - min(sizes.values()) <= 1
    other = {r.meter_id: r.fold for r in stratified_folds(df, seed=7).collect()}
    assert other != a


def test_sorted_positions_are_consecutive(spark, scratch_dir):
    rng = random.Random(4)
    rows = [("k%04d" % i, float(rng.randint(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, score double").repartition(7)
    out = sorted_positions(spark, df, [F.col("score").desc(), F.col("key")], f"{scratch_dir}/sorted")
    got = sorted((r.position, r.key) for r in out.collect())
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [p for p, _ in got] == list(range(1, 501))
    assert [k for _, k in got] == [k for k, _ in expected]


def test_running_totals_match_pandas(spark):
    rng = random.Random(9)
    rows = [(float(i) + rng.random() / 2, rng.randint(0, 5)) for i in range(700)]
    df = spark.createDataFrame(rows, "score double, pos long")
    out = running_totals(df, "score", ["pos"], descending=True).toPandas().sort_values("score", ascending=False)
    expect = pd.DataFrame(rows, columns=["score", "pos"]).sort_values("score", ascending=False)["pos"].cumsum()
    assert list(out["cum_pos"]) == list(expect)
