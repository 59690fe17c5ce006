"""Connected components of an edge table, by alternating stars.

Every round hangs the neighbours of a node on the smallest node it knows, first
the larger neighbours, then the smaller ones. Groups shrink to stars around
their smallest member in a logarithmic number of rounds. No group is ever
gathered in one task, and every round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.session import materialize


def _hung(edges: DataFrame, least: DataFrame) -> DataFrame:
    return edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its group's smallest node) for every node of the edges ``a``, ``b``.

    Nodes without an edge to another one don't appear. Repeated edges count once.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        edges = _hung(both.where("b > a"), least).unionByName(
            least.where("a <> least").select("a", F.col("least").alias("b"))
        ).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = _hung(edges, least).unionByName(least.select("a", F.col("least").alias("b"))).distinct()
        edges = materialize(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
