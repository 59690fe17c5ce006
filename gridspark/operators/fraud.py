"""Fraud scoring: rule baseline, folds, class weights, logistic regression and random forest.

Inherited semantics, kept on purpose: features are imputed with medians over
all meters before folds are cut, and readings after a fraud was detected still
feed the features.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import forest
from gridspark.operators.features import SUPERVISED_FEATURES, feature_medians
from gridspark.operators.ranking import hash_rank
from gridspark.session import materialize

SEED = 42
FOLDS = 5
FOREST_TREES = 300
# Most meters that a model is fitted on; all meters are scored.
TRAINING_METERS = 200_000


def rule_score(features: DataFrame) -> DataFrame:
    """Baseline suspicion ``-drop_ratio``, a missing ratio counting as 1."""
    return features.withColumn("score", -F.coalesce(F.col("drop_ratio"), F.lit(1.0)))


def impute_features(features: DataFrame, cols: Sequence[str] = SUPERVISED_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Fill each feature's NULLs with its exact median over all meters; return (filled, medians)."""
    medians = feature_medians(features, cols)
    return fill_features(features, medians, cols), medians


def fill_features(features: DataFrame, medians: DataFrame, cols: Sequence[str] = SUPERVISED_FEATURES) -> DataFrame:
    m = medians.select(*[F.col(c).cast("double").alias(f"_m_{c}") for c in cols])
    return features.crossJoin(F.broadcast(m)).withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}")) for c in cols}
    ).drop(*[f"_m_{c}" for c in cols])


def standardize(df: DataFrame, cols: Sequence[str], over: DataFrame | None = None) -> DataFrame:
    """Z-scores with the population deviation of ``over`` (default ``df``); a constant column gives 0."""
    base = over if over is not None else df
    stats = base.agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_sd_{c}") for c in cols]
    )
    z = {
        c: F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")).otherwise(F.lit(0.0))
        for c in cols
    }
    return df.crossJoin(F.broadcast(stats)).withColumns(z).drop(
        *[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols]
    )


def stratified_folds(features: DataFrame, k: int = FOLDS, seed: int = SEED, label: str = "is_fraud",
                     key: str = "meter_id") -> DataFrame:
    """Fold 0..k-1 per meter: within each label, meters in seeded hash order are dealt round-robin.

    Fold sizes within a label differ by at most one; the assignment depends
    only on the seed and the key.
    """
    ranked = hash_rank(features.select(key, label), [label], key, seed)
    return ranked.select(key, F.col(label).cast("int").alias(label), (F.col("_rank") % k).cast("int").alias("fold"))


def balanced_weights(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Row weight ``n / (classes present * n_class)``; adds ``weight``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_class"))
    totals = counts.agg(F.sum("_n_class").alias("_n"), F.count(F.lit(1)).alias("_classes"))
    w = counts.crossJoin(totals).select(
        label, (F.col("_n") / (F.col("_classes") * F.col("_n_class"))).alias("weight")
    )
    return df.join(F.broadcast(w), label)


def majority_baseline(folds: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Per fold: the training folds' majority label (ties to 0), held-out accuracy and recall."""
    counts = folds.groupBy("fold").agg(
        F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")
    )
    totals = counts.agg(F.sum("n0").alias("t0"), F.sum("n1").alias("t1"))
    per = counts.crossJoin(totals).withColumn(
        "majority_label", F.when((F.col("t1") - F.col("n1")) > (F.col("t0") - F.col("n0")), 1).otherwise(0)
    )
    return per.select(
        F.col("fold").cast("int").alias("fold"),
        F.col("majority_label").cast("int").alias("majority_label"),
        (F.when(F.col("majority_label") == 1, F.col("n1")).otherwise(F.col("n0")) / (F.col("n0") + F.col("n1"))).alias(
            "accuracy"
        ),
        F.when(F.col("n1") > 0, F.when(F.col("majority_label") == 1, 1.0).otherwise(0.0)).alias("recall"),
    )


def training_sample(df: DataFrame, label: str = "is_fraud", key: str = "meter_id", most: int = TRAINING_METERS) -> DataFrame:
    """At most about ``most`` rows to fit a model on; all rows where they are fewer.

    Either label may fill half of the sample. Its rows are chosen by a seeded hash of
    their key, so the same meters are chosen in every run.
    """
    sizes = {row[label]: row["count"] for row in df.groupBy(label).count().collect()}
    if sum(sizes.values()) <= most:
        return df
    room = max(most // 2, most - min(sizes.values())) if len(sizes) > 1 else most
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col(label).eqNullSafe(F.lit(value)), min(1.0, room / size)).otherwise(share)
    return df.where(F.pmod(F.xxhash64(F.lit(SEED), F.col(key)), F.lit(1 << 20)) < share * (1 << 20))


def _training_frame(df: DataFrame, label: str) -> DataFrame:
    return balanced_weights(training_sample(df, label).withColumn("label", F.col(label).cast("double")), label)


def fit_forest(df: DataFrame, cols: Sequence[str] = SUPERVISED_FEATURES, trees: int = FOREST_TREES, seed: int = SEED,
               label: str = "is_fraud") -> DataFrame:
    """Fit the class-balanced forest on ``df``; returns its trees, one row each."""
    return forest.fit(training_sample(df, label), cols, label, trees, seed)


def fraud_probability(model: DataFrame, df: DataFrame, cols: Sequence[str] = SUPERVISED_FEATURES) -> DataFrame:
    """``score``: the forest's probability of the fraud class."""
    return forest.with_score(model, df, cols)


def out_of_fold(imputed: DataFrame, folds: DataFrame, fit, k: int = FOLDS, key: str = "meter_id",
                label: str = "is_fraud", parallelism: int = FOLDS) -> DataFrame:
    """Score every meter with a model fitted on the other folds; one row per meter.

    Where the other folds hold a single label there is nothing to learn: that
    label (0 or 1) is then the score.

    The fold models are fitted concurrently from ``parallelism`` driver
    threads, as MLlib's cross-validation does, so small fits share the cluster.
    """
    data = materialize(imputed.join(folds.select(key, "fold"), key))

    def fit_fold(f: int) -> DataFrame:
        train = data.where(F.col("fold") != f)
        test = data.where(F.col("fold") == f)
        labels = [row[0] for row in train.select(label).distinct().collect()]
        if len(labels) < 2:
            scored = test.withColumn("score", F.lit(float(labels[0] or 0) if labels else 0.0))
        else:
            scored = fit(train).transform(test)
        return materialize(scored.select(key, "fold", F.col(label).cast("int").alias(label), "score"))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(fit_fold, range(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class _ForestScorer:
    def __init__(self, cols, trees, seed):
        self.cols, self.trees, self.seed = cols, trees, seed

    def __call__(self, train: DataFrame):
        model = fit_forest(train, self.cols, self.trees, self.seed)
        return _Transform(lambda df: fraud_probability(model, df, self.cols))


class _Transform:
    def __init__(self, fn):
        self.transform = fn


def forest_out_of_fold(imputed: DataFrame, folds: DataFrame, trees: int = FOREST_TREES, seed: int = SEED,
                       cols: Sequence[str] = SUPERVISED_FEATURES) -> DataFrame:
    """Out-of-fold forest fraud probabilities."""
    return out_of_fold(imputed, folds, _ForestScorer(cols, trees, seed))


def fit_logistic(df: DataFrame, cols: Sequence[str] = SUPERVISED_FEATURES, label: str = "is_fraud"):
    """Class-balanced logistic regression with an L2 penalty of 0.5 * |coefficients|^2.

    MLlib minimises the weighted mean loss plus ``regParam / 2 * |b|^2``; the
    penalty of the summed loss is matched with ``regParam = 1 / sum(weights)``.
    The intercept is not penalised. Features are used as given.
    """
    train = _training_frame(df, label)
    total_weight = train.agg(F.sum("weight")).first()[0]
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=1.0 / float(total_weight),
        elasticNetParam=0.0,
        maxIter=1000,
        tol=1e-12,
        standardization=False,
        fitIntercept=True,
    )
    return Pipeline(stages=[VectorAssembler(inputCols=list(cols), outputCol="features"), lr]).fit(train)


def logistic_coefficients(spark: SparkSession, model: PipelineModel, cols: Sequence[str] = SUPERVISED_FEATURES) -> DataFrame:
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(c, float(v)) for c, v in zip(cols, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def logistic_terms(model: PipelineModel, cols: Sequence[str] = SUPERVISED_FEATURES) -> tuple[float, list[float]]:
    lr = model.stages[-1]
    return float(lr.intercept), [float(v) for v in lr.coefficients.toArray()]


def logistic_probability(df: DataFrame, intercept: float, coefficients: Sequence[float],
                         cols: Sequence[str] = SUPERVISED_FEATURES) -> DataFrame:
    """``score`` = sigmoid(intercept + coefficients . features), as a column expression."""
    margin = F.lit(intercept)
    for c, b in zip(cols, coefficients):
        margin = margin + F.lit(b) * F.col(c)
    return df.withColumn("score", 1.0 / (1.0 + F.exp(-margin)))


class _LogisticScorer:
    def __init__(self, cols):
        self.cols = cols

    def __call__(self, train: DataFrame):
        z_train = standardize(train, self.cols)
        intercept, coefficients = logistic_terms(fit_logistic(z_train, self.cols), self.cols)
        cols = self.cols

        def transform(df: DataFrame) -> DataFrame:
            return logistic_probability(standardize(df, cols, over=train), intercept, coefficients, cols)

        return _Transform(transform)


def logistic_out_of_fold(imputed: DataFrame, folds: DataFrame, cols: Sequence[str] = SUPERVISED_FEATURES) -> DataFrame:
    """Out-of-fold logistic probabilities, standardizing within each training set."""
    return out_of_fold(imputed, folds, _LogisticScorer(cols))


def feature_importance(spark: SparkSession, model: DataFrame, cols: Sequence[str] = SUPERVISED_FEATURES) -> DataFrame:
    """Impurity importances of a fitted forest, ranked (ties by feature name)."""
    rows = sorted(forest.importances(model, cols).items(), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(c, v, i + 1) for i, (c, v) in enumerate(rows)], "feature string, importance double, rank int")
