"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

* Sampling: tree ``t`` draws the ``psi = min(256, n)`` meters with the smallest
  seeded hash of ``(t, meter)``. A Bernoulli pre-filter on that hash keeps about
  three times ``psi`` candidates per tree inside the scan, so ``trees * n``
  rows are never shuffled; when the pre-filter leaves fewer than ``psi``
  candidates, the tree grows on all of them.
* Fitting: ``groupBy("tree").applyInPandas`` grows each tree on its sample,
  sorted by meter so the tree does not depend on partitioning.
* Scoring: the forest (at most ``trees * (2 psi - 1)`` nodes, a size fixed by
  the parameters, not by the data) is broadcast and every meter is scored with
  ``mapInPandas``; the score is ``2 ** (-mean path length / c(psi))``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.session import ship_package

SEED = 42
TREES = 300
SAMPLE = 256
OVERSAMPLE = 3.0
EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]
)


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, height_limit: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, size) of one isolation tree."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, int(idx.size)])
        if depth >= height_limit or idx.size <= 1:
            return node_id
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            return node_id
        q = int(candidates[rng.integers(candidates.size)])
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = sub[:, q] < p
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id][1:5] = [q, p, left, right]
        return node_id

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


def _fit_group(cols: Sequence[str], seed: int, height_limit: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("meter_id", kind="mergesort")
        tree = int(pdf["tree"].iloc[0])
        x = pdf[list(cols)].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        nodes = _grow(x, rng, height_limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32", "right": "int32", "size": "int32"})

    return fit


def sample_for_trees(df: DataFrame, n: int, trees: int, sample: int, seed: int, key: str = "meter_id") -> DataFrame:
    """Per tree, the ``sample`` rows with the smallest seeded hash of (tree, key)."""
    psi = min(sample, n)
    p = min(1.0, OVERSAMPLE * psi / max(n, 1))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("tree"), F.col(key)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    candidates = (
        df.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
        .withColumn("_u", u)
        .where(F.col("_u") < F.lit(p) if p < 1.0 else F.lit(True))
    )
    w = Window.partitionBy("tree").orderBy("_u", key)
    return candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).drop("_r", "_u")


def fit_forest(df: DataFrame, cols: Sequence[str], n: int, trees: int = TREES, sample: int = SAMPLE,
               seed: int = SEED, key: str = "meter_id") -> DataFrame:
    """Node table of the forest (tree, node, feature, threshold, left, right, size)."""
    psi = min(sample, n)
    height_limit = max(1, math.ceil(math.log2(max(psi, 2))))
    sampled = sample_for_trees(df.select(key, *cols), n, trees, sample, seed, key)
    return sampled.groupBy("tree").applyInPandas(_fit_group(cols, seed, height_limit), NODE_SCHEMA)


def _path_lengths(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, right: np.ndarray,
                  leaf_c: np.ndarray) -> np.ndarray:
    """Path length of every row of ``x`` through one tree, with c(size) added at the leaf."""
    node = np.zeros(x.shape[0], dtype=np.int64)
    depth = np.zeros(x.shape[0], dtype=float)
    active = feature[node] >= 0
    while active.any():
        idx = np.flatnonzero(active)
        f = feature[node[idx]]
        goes_left = x[idx, f] < threshold[node[idx]]
        node[idx] = np.where(goes_left, left[node[idx]], right[node[idx]])
        depth[idx] += 1.0
        active = feature[node] >= 0
    return depth + leaf_c[node]


def score(spark: SparkSession, df: DataFrame, forest: DataFrame, cols: Sequence[str], psi: int,
          key: str = "meter_id") -> DataFrame:
    """Anomaly score per row in (0, 1]; higher is more unusual."""
    nodes = forest.orderBy("tree", "node").toPandas()
    trees = []
    for _, g in nodes.groupby("tree", sort=True):
        g = g.sort_values("node")
        leaf_c = np.array([average_path(s) for s in g["size"].to_numpy()])
        trees.append(tuple(g[c].to_numpy() for c in ("feature", "threshold", "left", "right")) + (leaf_c,))
    shared = spark.sparkContext.broadcast(trees)
    norm = average_path(psi)
    cols = list(cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest_arrays = shared.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            total = np.zeros(x.shape[0])
            for feature, threshold, left, right, leaf_c in forest_arrays:
                total += _path_lengths(x, feature, threshold, left, right, leaf_c)
            mean_path = total / max(len(forest_arrays), 1)
            yield pd.DataFrame({key: pdf[key], "score": np.power(2.0, -mean_path / norm) if norm > 0 else 1.0})

    return df.select(key, *cols).mapInPandas(run, f"{key} string, score double")


def isolation_scores(spark: SparkSession, z: DataFrame, cols: Sequence[str], trees: int = TREES,
                     sample: int = SAMPLE, seed: int = SEED, key: str = "meter_id") -> DataFrame:
    """Fit the forest on ``z`` (standardized features, no NULLs) and score every row."""
    ship_package(spark)
    n = z.count()
    forest = fit_forest(z, cols, n, trees, sample, seed, key)
    return score(spark, z, forest, cols, min(sample, n), key)
