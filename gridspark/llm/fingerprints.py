"""Document fingerprints from prefix polynomial hashes.

The prefix sums of a text answer the hash of any span in constant time. A
fingerprint keeps, for each of 64 classes of hashes, the smallest span hash
that falls into it, so the share of equal entries of two fingerprints estimates
how many spans two texts share. The same sums find the longest common extension
of two positions by binary search over span equality.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.bytes import KEPT_POWERS, SLICE_BYTES, PrefixHashes, mixed
from gridspark.session import materialize

SPAN = 24
CLASSES = 64
EMPTY = np.uint64(2**64 - 1)
#: Modulus (a prime) and bases of the sums that decide on equal spans, and how many terms are summed at a time.
PRIME = 2**50 - 27
PRIME_BASES = (563_412_897_631_043, 918_273_645_546_371)
SUMMED = 1 << 12

COMPARED = (
    "n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, "
    "near_next double, shared_start bigint"
)


def times(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Products modulo ``PRIME``; the quotient from floating point is off by one at most."""
    quotient = (a.astype(np.float64) * b.astype(np.float64) / PRIME).astype(np.uint64)
    rest = (a * b - quotient * np.uint64(PRIME)).astype(np.int64)
    return (rest + PRIME * ((rest < 0).astype(np.int64) - (rest >= PRIME))).astype(np.uint64)


class ExactSpans:
    """Prefix sums modulo a prime, which tell whether two spans are equal.

    Unlike hashes modulo a power of two, they have no texts that collide whatever the
    base; two bases must agree.
    """

    _powers: dict[int, np.ndarray] = {}

    def __init__(self, data: np.ndarray):
        self.sides = [(self._totals(data, powers), powers) for powers in (self._tables(b, len(data) + 1) for b in PRIME_BASES)]

    @classmethod
    def _tables(cls, base: int, size: int) -> np.ndarray:
        powers = cls._powers.get(base, np.ones(1, np.uint64))
        while len(powers) < size:
            powers = np.concatenate([powers, times(powers, np.uint64(pow(base, len(powers), PRIME)))])
        if size <= KEPT_POWERS:
            cls._powers[base] = powers
        return powers

    @staticmethod
    def _totals(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
        """Sums are taken in rows short enough not to overflow, then over the rows."""
        terms = np.zeros(-(-(len(data) + 1) // SUMMED) * SUMMED, np.uint64)
        terms[1 : len(data) + 1] = (data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)] % np.uint64(PRIME)
        rows = np.cumsum(terms.reshape(-1, SUMMED), axis=1) % np.uint64(PRIME)
        before = np.array([0, *accumulate(rows[:-1, -1].tolist(), lambda a, b: (a + b) % PRIME)], np.uint64)
        return ((rows + before[:, None]) % np.uint64(PRIME)).ravel()

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the spans of this size at ``a`` and, not before it, at ``b`` are equal."""
        same = np.ones(len(a), bool)
        for total, powers in self.sides:
            first, second = ((total[x + size] + np.uint64(PRIME) - total[x]) % np.uint64(PRIME) for x in (a, b))
            same &= times(first, powers[b - a]) == second
        return same


class SpanTable:
    """Prefix hashes of several texts laid end to end."""

    def __init__(self, texts: list[bytes]):
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.hashes = PrefixHashes(self.data)

    def fingerprints(self) -> np.ndarray:
        """One row of ``CLASSES`` 16-bit entries per text; 0 where no span falls into a class."""
        low, high = self.bounds[:-1], self.bounds[1:]
        found = np.full(len(low) * CLASSES, EMPTY)
        spans = mixed(self.hashes.windows(SPAN))
        row = np.repeat(np.arange(len(low)), high - low)[: len(spans)]
        inside = np.arange(len(spans)) + SPAN <= high[row]
        short = np.flatnonzero((high - low > 0) & (high - low < SPAN))
        spans = np.concatenate([spans[inside], mixed(self.hashes.spans(low[short], high[short]))])
        row = np.concatenate([row[inside], short])
        np.minimum.at(found, row * CLASSES + (spans >> np.uint64(58)).astype(np.int64), spans)
        kept = np.where(found == EMPTY, 0, found % np.uint64(65535) + np.uint64(1))
        return kept.astype(">u2").reshape(-1, CLASSES)

    def common_extension(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the longest equal spans that start at ``a`` and later at ``b``, ``most`` bytes at most."""
        spans = ExactSpans(self.data)
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = spans.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share (0 to 1) of spans that two texts have in common, from their fingerprints."""
    used = ((a > 0) | (b > 0)).sum(axis=-1)
    equal = ((a == b) & (a > 0)).sum(axis=-1)
    share = equal / np.maximum(used, 1)
    return np.where(used == 0, 1.0, 2 * share / (1 + share))


def compared(texts: list[str], following: list[str]) -> list[pa.Array]:
    """The columns of ``COMPARED`` for texts and the text that follows each."""
    own = [t.encode() for t in texts]
    edited = [(t[: len(t) - len(t) // 2] + n[: len(t) // 2]).encode() for t, n in zip(texts, following)]
    table = SpanTable([*own, *[n.encode() for n in following], *edited])
    prints, n = table.fingerprints(), len(texts)
    sizes, at = np.diff(table.bounds), table.bounds
    shared = table.common_extension(at[:n], at[n : 2 * n], np.minimum(sizes[:n], sizes[n : 2 * n]))
    return [
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(e).digest() for e in edited], pa.binary()),
        pa.array([p.tobytes() for p in prints[:n]], pa.binary()),
        pa.array([p.tobytes() for p in prints[2 * n :]], pa.binary()),
        pa.array(likeness(prints[:n], prints[2 * n :]), pa.float64()),
        pa.array(likeness(prints[:n], prints[n : 2 * n]), pa.float64()),
        pa.array(shared, pa.int64()),
    ]


def _by_size(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Groups rows (id, text, next text) so that each holds a few megabytes."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[1])
        if size >= SLICE_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edit with the next text, by descending id.

    In the edited text, the last half of the characters (rounded down) gives way
    to as many from the start of the next text, or to all it has; the text with
    the largest id follows the one with the smallest. Returns one row per input
    row: the id, length, SHA-256 of the edited text, both fingerprints, the
    likeness of the text's fingerprint to the edited text's and to the next
    text's, and the bytes that text and next text share at their start. A null
    text counts as empty; empty texts are wholly alike. Rows without an id come
    last; rows with equal ids follow each other in any order.

    The texts are shuffled once, into ranges of ids. Only the last text of a
    range has its next text elsewhere; those few meet in a second, small step.
    """
    docs = docs.select(id_column, text_column)
    kind = docs.schema[0].dataType.simpleString()
    names = [id_column, *[c.split()[0] for c in COMPARED.split(", ")]]
    schema = f"`{id_column}` {kind}, {COMPARED}"

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: list[tuple] = []

        def pairs() -> Iterator[tuple]:
            last = None
            for batch in batches:
                for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    text = text.as_py() or ""
                    if last is None:
                        ends.append((i, text, True))
                    else:
                        yield (*last, text)
                    last = (i, text)
            if last is not None:
                ends.append((*last, False))

        for group in _by_size(pairs()):
            ids, texts, following = zip(*group)
            columns = [pa.array(ids, batch_kind), *compared(list(texts), list(following))]
            none = [pa.nulls(len(ids), pa.string()), pa.nulls(len(ids), pa.bool_())]
            yield pa.RecordBatch.from_arrays([*columns, *none], [*names, "end_text", "is_first"])
        if ends:
            ids, texts, first = zip(*ends)
            blank = [pa.nulls(len(ids), c.type) for c in compared([], [])]
            columns = [pa.array(ids, batch_kind), *blank, pa.array(texts, pa.string()), pa.array(first, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "end_text", "is_first"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _by_size(zip(*[c.to_pylist() for c in batch.columns])):
                ids, texts, following = zip(*group)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch_kind), *compared(list(texts), list(following))], names
                )

    batch_kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    ranges = docs.repartitionByRange(F.col(id_column).desc()).sortWithinPartitions(F.col(id_column).desc())
    found = materialize(ranges.mapInArrow(within, f"{schema}, end_text string, is_first boolean"))

    ends = found.where("end_text is not null").select(id_column, "end_text", "is_first")
    order = Window.orderBy(F.col(id_column).desc(), F.col("is_first").desc())
    firsts = ends.where("is_first").select(F.col(id_column).alias("first_id"), F.col("end_text").alias("next_text"))
    is_last = F.lead("is_first").over(order).isNull()
    linked = ends.select(
        F.col(id_column).alias("last_id"),
        "is_first",
        F.when(is_last, F.first(id_column).over(order)).otherwise(F.lead(id_column).over(order)).alias("next_id"),
    ).where("not is_first")
    lasts = ends.where("not is_first").select(id_column, "end_text")
    meeting = (
        lasts.join(linked, F.col(id_column).eqNullSafe(F.col("last_id")))
        .join(firsts, F.col("next_id").eqNullSafe(F.col("first_id")))
        .select(id_column, "end_text", "next_text")
    )
    every = found.where("end_text is null").select(*names).unionByName(meeting.mapInArrow(across, schema))
    digests = {c: F.lower(F.hex(c)) for c, t in every.dtypes if t == "binary"}
    return every.withColumns(digests)
