"""Near-duplicate embeddings by E8 lattice hashing.

Each table projects the unit vectors onto eight random directions and rounds
the result to the nearest point of the E8 lattice, the densest packing in eight
dimensions, so that near vectors tend to share a point. A vector is also looked
up under the lattice points next to its own. Pairs that meet are verified by
their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.components import components
from gridspark.session import materialize

TABLES = 10
#: Neighbouring lattice points that are also looked up.
PROBES = 6
#: Length of the lattice's unit in projected space.
WIDTH = 1.2
#: Words of 64 signs of random projections that are compared before a pair's exact cosine is worth taking.
WORDS = 4
#: Most differing signs of such a pair. At a cosine of 0.9, 37 differ on average with a deviation of 6; of unrelated vectors, 128.
SIGNS = 72

#: The 240 shortest vectors of the lattice: they lead to a point's nearest neighbours.
SHORTEST = np.array(
    [p for p in product((-1.0, 0.0, 1.0), repeat=8) if np.abs(p).sum() == 2]
    + [p for p in product((-0.5, 0.5), repeat=8) if sum(p) % 2 == 0]
)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    point = np.rint(x)
    rest = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest lattice point of every row: integers, or halves, with an even sum."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(x: np.ndarray, tables: int, probes: int, width: float) -> Iterator[tuple[int, np.ndarray]]:
    """(probe, cell of every row) for each table; probe 0 is the row's own cell."""
    random = np.random.default_rng(7)
    for _ in range(tables):
        projected = x @ random.standard_normal((x.shape[1], 8)) / width
        multipliers = random.integers(1, 2**62, 8)
        point = nearest_e8(projected)
        if not probes:
            yield 0, ((2 * point).astype(np.int64) * multipliers).sum(axis=1)
            continue
        distance = (((projected - point) ** 2).sum(axis=1))[:, None] - 2 * (projected - point) @ SHORTEST.T
        nearest = np.argpartition(distance + (SHORTEST**2).sum(axis=1), probes, axis=1)[:, :probes]
        for probe in range(probes + 1):
            at = point if probe == 0 else point + SHORTEST[nearest[:, probe - 1]]
            yield probe, ((2 * at).astype(np.int64) * multipliers).sum(axis=1)


def meeting_pairs(distinct: DataFrame, tables: int = TABLES, probes: int = PROBES, width: float = WIDTH) -> DataFrame:
    """Pairs ``a``, ``b`` of vectors that share a cell and most of their signs, so that few are left to verify.

    ``distinct`` holds ``id`` and the vector ``v`` as double-precision numbers.
    """
    words = [f"s{i}" for i in range(WORDS)]

    def found(looked_up: int) -> DataFrame:
        """The cells of every vector and of ``looked_up`` neighbours in each table, with the vector's signs."""

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = np.array([len(v) for v in batch.column(1)], int)
                for size in np.unique(sizes):
                    chosen = np.flatnonzero(sizes == size)
                    for at in range(0, len(chosen), 2000):
                        part = batch.take(pa.array(chosen[at : at + 2000]))
                        x = part.column(1).flatten().to_numpy().reshape(-1, size)
                        x = x / np.abs(x).max(axis=1, keepdims=True)
                        x = x / np.linalg.norm(x, axis=1, keepdims=True)
                        signs = np.packbits(x @ np.random.default_rng(5).standard_normal((size, 64 * WORDS)) > 0, axis=1)
                        signs = [pa.array(np.ascontiguousarray(word)) for word in signs.view(np.int64).T]
                        table = -1
                        for probe, cell in cells(x, tables, looked_up, width):
                            table += probe == 0
                            # One key for length, table and cell
                            key = (cell * 1_000_003 + table) * 1_000_003 + size
                            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(key), *signs], ["id", "cell", *words])

        kind = distinct.schema["id"].dataType.simpleString()
        return distinct.mapInArrow(hashed, f"id {kind}, cell bigint, {', '.join(f'{w} bigint' for w in words)}")

    own = found(0).select(F.col("id").alias("b"), "cell", *[F.col(w).alias(f"other_{w}") for w in words])
    differing = sum((F.bit_count(F.col(w).bitwiseXOR(F.col(f"other_{w}"))) for w in words), F.lit(0))
    return (
        found(probes)
        .withColumnRenamed("id", "a")
        .join(own, "cell")
        .where((F.col("a") != F.col("b")) & (differing <= SIGNS))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def link_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
    width: float = WIDTH,
) -> tuple[DataFrame, DataFrame]:
    """Pairs of near vectors, and the vectors they are between.

    Returns ``pairs`` (a, b: ids of distinct vectors whose cosine reaches the
    bound) and ``members`` (id, representative: the smallest id with exactly the
    same vector). Vectors that are null, zero, or hold null or non-finite
    components are in neither. Vectors of different length never meet.
    """
    value = F.col(vector_column).cast("array<double>")
    usable = (
        vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("given"), value.alias("v"))
        .where("id is not null and v is not null and size(v) > 0")
        .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .where(F.exists("v", lambda x: x != 0))
    )
    members = usable.select("id", F.sha2(F.array_join("v", ","), 256).alias("same"))
    first = members.groupBy("same").agg(F.min("id").alias("representative"))
    members = materialize(members.join(first, "same").groupBy("id").agg(F.min("representative").alias("representative")))
    # Vectors travel as they are given, often as single-precision numbers, which take half the room.
    distinct = materialize(
        usable.join(members.where("id = representative").select("id"), "id").select(
            "id", "given", F.array_max(F.transform("v", F.abs)).alias("largest")
        )
    )
    met = meeting_pairs(distinct.select("id", F.col("given").cast("array<double>").alias("v")), tables, probes, width)
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    scaled = lambda c="": F.transform(F.col(f"given{c}").cast("array<double>"), lambda x: x / F.col(f"largest{c}"))
    unit = distinct.withColumn("norm", F.sqrt(dot(scaled(), scaled())))
    left, right = (unit.select(F.col("id").alias(c), *[F.col(n).alias(n + c) for n in ("given", "largest", "norm")]) for c in "ab")
    pairs = (
        met.join(left, "a")
        .join(right, "b")
        .where(dot(scaled("a"), scaled("b")) >= least_cosine * F.col("norma") * F.col("normb"))
        .select("a", "b")
        .distinct()
    )
    return materialize(pairs), members


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", **options) -> DataFrame:
    """Links and component of every vector; one row per input row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable by links, the vector itself included, and ``kept`` is
    true for that one. Unusable vectors and those without an id link with nothing
    and are kept. Rows that repeat an id count as one vector. ``options`` are
    those of ``link_vectors``.
    """
    pairs, members = link_vectors(vectors, id_column=id_column, **options)
    copies = members.groupBy("representative").agg(F.count("*").alias("copies"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = (
        both.join(copies.withColumnRenamed("representative", "b"), "b")
        .groupBy(F.col("a").alias("representative"))
        .agg(F.sum("copies").alias("near"))
    )
    groups = components(pairs).withColumnRenamed("node", "representative")
    found = (
        members.join(copies.join(near, "representative", "left"), "representative")
        .join(groups, "representative", "left")
        .select(
            F.col("id").alias(id_column),
            (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
            F.coalesce("component", "representative").alias("component_id"),
        )
    )
    return (
        vectors.select(id_column)
        .join(found, id_column, "left")
        .select(
            id_column,
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", id_column).alias("component_id"),
            F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True)).alias("kept"),
        )
    )
