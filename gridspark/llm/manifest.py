"""Merkle trees over a dataset: digests that prove what every row holds.

Rows are the leaves of one tree per group, in the order of their ids; eight
neighbours at a time are hashed into their parent. The groups' roots are the
leaves of a last tree, whose root stands for the whole dataset.

Trees are persistent. A changed leaf makes a new version of the tree that has
its own copies of the leaf's ancestors and shares all other nodes. Blocks of
4,096 neighbouring leaves are whole subtrees, so one task builds a block, and
copies paths inside it, without seeing more than those leaves. The roots of the
blocks are the leaves of the next layer of blocks, until one root is left. A new
version goes on upwards along its block's path, which is handed down from the
layers above.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridspark.functions.values import col_of
from gridspark.operators.ranking import sorted_positions
from gridspark.session import materialize, work_dir
from gridspark.sources.sinks import written

FANOUT = 8
#: Levels of a block, which therefore has up to 4,096 leaves.
BLOCK_LEVELS = 4
#: The hashes left and right of a node among those that are hashed together, level by level upwards.
PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, ``:`` and itself, or ``-`` if it is null."""
    text = [col_of(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Block:
    """A subtree over neighbouring nodes, ``levels`` high."""

    def __init__(self, digests: list[str], levels: int):
        self.levels = [digests]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([_hash("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def path(self, leaf: int) -> list[tuple[str, str]]:
        """What stands left and right of the leaf and of each of its ancestors below the root."""
        found = []
        for nodes in self.levels[:-1]:
            begin = leaf - leaf % FANOUT
            found.append(("".join(nodes[begin:leaf]), "".join(nodes[leaf + 1 : begin + FANOUT])))
            leaf //= FANOUT
        return found


def version_root(digest: str, path: list[tuple[str, str]]) -> str:
    """Root of the version in which the path's leaf has this digest: copies its ancestors, shares the rest."""
    for left, right in path:
        digest = _hash(left + digest + right)
    return digest


def _block_of(nodes: pa.Table, height: int) -> Block:
    """The block of these nodes, less than ``height`` levels high if their whole layer needs fewer."""
    size, levels = nodes["size"][0].as_py(), 0
    while size > 1 and levels < height:
        size, levels = -(-size // FANOUT), levels + 1
    return Block(nodes["digest"].to_pylist(), levels)


def _block_root(nodes: pa.Table, height: int) -> pa.Table:
    """One layer up: the root of one block."""
    nodes = nodes.sort_by("position").combine_chunks()
    first, leaves = nodes.slice(0, 1), FANOUT**height
    position, size = first["position"][0].as_py() // leaves, -(-first["size"][0].as_py() // leaves)
    digest = _block_of(nodes, height).root
    return pa.table({"tree": first["tree"], "position": [position], "size": [size], "digest": [digest]})


def _handed_down(nodes: pa.Table, above: pa.Table, height: int) -> tuple[pa.Table, list[list[tuple[str, str]]]]:
    """The nodes of a block in order, with their paths to the top, given the path of the block."""
    nodes = nodes.sort_by("position")
    block = _block_of(nodes, height)
    upper = [(step["left"], step["right"]) for step in above["path"][0].as_py()]
    return nodes, [[*block.path(i), *upper] for i in range(len(nodes))]


def _path_array(paths: list[list[tuple[str, str]]]) -> pa.Array:
    steps = [[{"left": left, "right": right} for left, right in path] for path in paths]
    return pa.array(steps, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))


def _inner_paths(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    nodes, paths = _handed_down(nodes, above, height)
    subroot = pa.repeat(above["subroot"][0], len(nodes))
    columns = [nodes["tree"], nodes["position"], nodes["digest"], subroot, _path_array(paths)]
    return pa.table(columns, ["tree", "position", "digest", "subroot", "path"])


def _leaf_paths(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    nodes, paths = _handed_down(nodes, above, height)
    changed = [c or d for c, d in zip(nodes["changed"].to_pylist(), nodes["digest"].to_pylist())]
    versions = pa.array([version_root(d, path) for d, path in zip(changed, paths)], pa.string())
    subroot = pa.repeat(above["subroot"][0], len(nodes))
    columns = [nodes["id"], nodes["digest"], subroot, _path_array(paths), versions]
    return pa.table(columns, ["id", "leaf", "subroot", "path", "version_root"])


NODES = "tree bigint, position bigint, size bigint, digest string"


def _blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.expr(f"position div {FANOUT**height}"))


def _layers(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The nodes of all layers of blocks, from the leaves up to one root per tree."""
    layers = [leaves]
    while len(layers) == 1 or (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = _blocks(layers[-1].select("tree", "position", "size", "digest"), height)
        layers.append(materialize(nodes.applyInArrow(lambda block: _block_root(block, height), NODES)))
    return layers


def _down(nodes: DataFrame, above: DataFrame, height: int, paths: Callable, schema: str) -> DataFrame:
    """Runs ``paths`` for every block of nodes with its root's row in the layer above."""
    both = _blocks(nodes, height).cogroup(above.groupBy("tree", "position"))
    return both.applyInArrow(lambda block, root: paths(block, root, height), schema)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with ``position``, from 0 in this order, as written to the shared folder."""
    spark = rows.sparkSession
    placed = sorted_positions(spark, rows, [F.col(c) for c in order], f"{work_dir(spark)}/manifest-{uuid.uuid4().hex}")
    return placed.withColumn("position", F.col("position") - 1)


def build_manifest(rows: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """Merkle trees over the rows' digests, with a version of the dataset for every changed row.

    Takes ``id``, ``tree_key``, ``digest`` (64 hexadecimal digits, as
    :func:`row_digest` gives) and ``changed``, the digest of the row's changed form
    or null. The rows of one key form a tree, by ascending id; the keys, nulls
    first, are the leaves of the last tree. Returns one row per input row: ``id``,
    ``leaf``, ``subroot`` (of the key's tree), ``root``, ``path`` (the hashes left and
    right of the leaf and its ancestors, which prove the leaf) and ``version_root``,
    the root of the version that holds the changed row.

    Rows that share an id are leaves of their own, in the order of their digests;
    those without one come first. ``height`` is that of a block, in levels. A table without rows has no tree and gives none.
    """
    spark = rows.sparkSession
    inner = "tree bigint, position bigint, digest string, subroot string, path " + PATH
    kind = rows.schema["id"].dataType.simpleString()
    columns = ("id", "tree_key", "digest", "changed")
    placed = _numbered(materialize(rows.select(*columns)), "tree_key", "id", "digest", "changed")
    keys = placed.groupBy("tree_key").agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    keys = written(spark, keys, f"{work_dir(spark)}/manifest-{uuid.uuid4().hex}").withColumnRenamed("tree_key", "key")
    leaves = placed.join(keys, F.col("tree_key").eqNullSafe(F.col("key"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("position"), "size", "id", "digest", "changed"
    )
    layers = _layers(leaves, height)

    subroots = _numbered(layers[-1].select(F.col("tree").alias("key"), "digest"), "key")
    size = F.lit(keys.count()).cast("long").alias("size")
    top = _layers(subroots.select(F.lit(0).cast("long").alias("tree"), "position", size, "digest"), height)
    root = (top[-1].first() or {"digest": None})["digest"]
    none = F.array().cast(PATH)
    above = top[-1].select("tree", "position", "digest", F.lit("").alias("subroot"), none.alias("path"))
    for nodes in reversed(top[:-1]):
        above = _down(nodes, above, height, _inner_paths, inner)
    above = above.select("position", "digest", "path").join(subroots.select("position", "key"), "position")
    above = above.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "path")
    for nodes in reversed(layers[1:-1]):
        above = _down(nodes, above, height, _inner_paths, inner)
    outer = f"id {kind}, leaf string, subroot string, path {PATH}, version_root string"
    proven = _down(leaves, above, height, _leaf_paths, outer)
    return proven.select("id", "leaf", "subroot", F.lit(root).alias("root"), "path", "version_root")
