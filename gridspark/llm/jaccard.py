"""Near-duplicate texts: a join on the Jaccard similarity of their word n-grams.

N-grams are hashed, and the order of the hashes is cut into fragments
(vertical partitioning). Work on a fragment is independent of the others: how
often its n-grams occur, and how many of them two texts share. Sums over the
fragments give the whole texts' figures.

1.  Counting. A text can only have a partner if three quarters of its n-grams
    occur elsewhere. Half of the order suffices to rule most texts out. Fragments
    return their counts packed by slice of texts, where they are summed.
2.  Candidates. The remaining texts with equal sets become one. Two similar
    sets share one of the rarest n-grams of each (a quarter of the set and one).
3.  Verification. Partial overlaps of each pair are counted by fragment and
    summed. First each text meets one other text per rare n-gram; texts that are
    connected by then needn't meet any more, so a large group of copies costs no
    more than its size. Then texts of different groups meet.

All pairs that reach the bound are decided exactly, none is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.bytes import BASES, DEALT_BYTES, NOT_SPACE, Words, lowered, mixed, text_slices
from gridspark.llm.components import components
from gridspark.session import materialize

WORDS = 5
#: Similarity in percent.
LEAST = 75
#: Fragments that a text's set is stored in.
PARTS = 4
#: N-grams that one task counts at a time, and text bytes for each of them.
COUNTED_AT_ONCE = 6_000_000
BYTES_EACH = 6
HALF = np.uint64(1 << 63)
#: Stands for the frequency of n-grams in the upper half, which follow all others.
LAST = 1 << 60
#: Longs of 64 bits in a set's sketch: each bit tells whether an odd number of its n-grams falls there.
SKETCH = 8


def shingle_sets(data: np.ndarray, bounds: np.ndarray, n: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's word n-grams; all words as one where a text has fewer."""
    data = lowered(data)
    words = Words(data, bounds, NOT_SPACE)
    each, base = words.hashes(data), np.uint64(BASES[1])
    joined = each[: max(len(each) - n + 1, 0)].copy()
    for i in range(1, n):
        joined = joined * base + each[i : i + len(joined)]
    joined = mixed(joined)
    sets = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - start >= n:
            sets.append(np.unique(joined[start : end - n + 1]))
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for h in each[start:end]:
                whole = whole * base + h
            sets.append(mixed(whole))
        else:
            sets.append(joined[:0])
    return sets


def allowance(size):
    """N-grams of a set that a similar set may lack."""
    return size - (LEAST * size + 99) // 100


def _shares(
    ids: pa.Array, sets: list[np.ndarray], fragments: int, exact: bool, number: int = 0, origin: int = 0
) -> Iterator[pa.RecordBatch]:
    """Deals the lower half of every set to fragments, one row per fragment.

    A row has the texts' ids, their set sizes, numbers of n-grams in the row and
    the n-grams: whole hashes if ``exact``, else 32 bits of them. An exact share
    is extended into the upper half if it is shorter than the rarest n-grams
    that a search needs. The first fragment, which has the given ``number``,
    lists every text. ``origin`` names the slice of texts that the rows come from.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    cuts = np.array([np.searchsorted(s, HALF) for s in sets], np.int64)
    if exact:
        cuts = np.maximum(cuts, np.minimum(allowance(sizes) + 1, sizes))
    hashes = np.concatenate([s[:c] for s, c in zip(sets, cuts)]) if sets else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(sets)), cuts)
    place = ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
    kept = hashes if exact else (hashes >> np.uint64(31)).astype(np.uint32)
    order = np.argsort(place, kind="stable")
    ends = np.searchsorted(place[order], np.arange(fragments + 1))
    for f in range(fragments):
        chosen = order[ends[f] : ends[f + 1]]
        count = np.bincount(row[chosen], minlength=len(sets))
        listed = np.flatnonzero(count) if f else np.arange(len(sets))
        if len(listed):
            lists = [ids.take(pa.array(listed)), pa.array(sizes[listed]), pa.array(count[listed])]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), x) for x in lists]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number + f], pa.int32()),
                    pa.array([origin], pa.int64()),
                    *lists,
                    pa.array([kept[chosen].tobytes()], pa.binary()),
                ],
                ["fragment", "origin", "ids", "sizes", "counts", "grams"],
            )


def _share_schema(kind: str) -> str:
    return f"fragment int, origin bigint, ids array<{kind}>, sizes array<bigint>, counts array<bigint>, grams binary"


def _gathered(table: pa.Table, dtype: str) -> tuple:
    """A fragment's ids, sizes, counts, and all n-grams with how often each occurs in the fragment."""
    ids, *figures = (table.column(c).combine_chunks().flatten() for c in ("ids", "sizes", "counts"))
    grams = np.concatenate([np.frombuffer(g.as_buffer(), dtype) for g in table.column("grams")])
    order = np.argsort(grams)
    new = np.ones(len(grams), bool)
    new[1:] = grams[order][1:] != grams[order][:-1]
    group = np.cumsum(new) - 1
    often = np.empty(len(grams), np.int64)
    often[order] = np.bincount(group)[group] if len(grams) else 0
    return ids, *[f.to_numpy() for f in figures], grams, often


def _count_shared(table: pa.Table) -> pa.Table:
    ids, sizes, counts, _, often = _gathered(table, "<u4")
    row = np.repeat(np.arange(len(counts)), counts)
    alone = np.bincount(row[often == 1], minlength=len(counts)).astype(np.int64)
    return pa.table({"id": ids, "size": sizes, "alone": alone})


def _count_by_origin(table: pa.Table) -> pa.Table:
    """The counts of ``_count_shared``, packed into one row per slice of texts.

    Outside the first fragment, texts that have no n-gram of their own are left out.
    """
    counted = _count_shared(table)
    origin = np.repeat(np.arange(len(table)), pc.list_value_length(table.column("ids")).to_numpy())
    listed = counted.column("alone").to_numpy() > 0
    if table.column("fragment")[0].as_py() == 0:
        listed[:] = True
    ends = pa.array(np.cumsum([0, *np.bincount(origin[listed], minlength=len(table))]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, c.combine_chunks()) for c in counted.filter(pa.array(listed)).columns]
    return pa.table([table.column("origin"), *lists], ["origin", "ids", "sizes", "alone"])


def _sum_by_text(table: pa.Table) -> pa.Table:
    """Size and summed counts of every text of one slice."""
    flat = pa.table([table.column(c).combine_chunks().flatten() for c in ("ids", "sizes", "alone")], ["id", "size", "alone"])
    summed = flat.group_by("id").aggregate([("size", "max"), ("alone", "sum")])
    return pa.table([summed.column(c) for c in ("id", "size_max", "alone_sum")], ["id", "size", "alone"])


def _list_shared(table: pa.Table) -> pa.Table:
    """Like ``_count_shared``, with the n-grams of every text that others have, too, and how many do."""
    ids, sizes, counts, grams, often = _gathered(table, "<u8")
    row, shared = np.repeat(np.arange(len(counts)), counts), often > 1
    ends = np.concatenate([[0], np.cumsum(np.bincount(row[shared], minlength=len(counts)))]).astype(np.int32)
    lower = grams < HALF
    alone = np.bincount(row[~shared & lower], minlength=len(counts)).astype(np.int64)
    order = np.where(lower, often, LAST)[shared]
    pairs = pa.StructArray.from_arrays([pa.array(order), pa.array(grams[shared].view(np.int64))], ["often", "gram"])
    lists = pa.ListArray.from_arrays(pa.array(ends), pairs)
    return pa.table({"id": ids, "size": sizes, "alone": alone, "shared": lists})


def _packed_by_origin(table: pa.Table, found: pa.Table) -> pa.Table:
    """What a fragment found, packed into one row per slice of texts.

    ``figures`` has size, own n-grams and number of shared ones of each text,
    ``grams`` the shared ones with their frequency. Texts of which nothing was found
    are left out.
    """
    origin = np.repeat(np.arange(len(table)), pc.list_value_length(table.column("ids")).to_numpy())
    size, alone = found.column("size").to_numpy(), found.column("alone").to_numpy()
    count, grams = np.zeros(len(found), np.int64), np.zeros((0, 2), np.int64)
    if "shared" in found.column_names:
        shared = found.column("shared").combine_chunks()
        count = np.diff(shared.offsets.to_numpy()).astype(np.int64)
        grams = np.column_stack([shared.values.field(f).to_numpy() for f in ("often", "gram")])
    listed = np.flatnonzero((alone > 0) | (count > 0))
    figures = np.column_stack([size, alone, count])[listed]
    ends = np.searchsorted(origin[listed], np.arange(len(table) + 1))
    gram_ends = np.concatenate([[0], np.cumsum(count[listed])])[ends]
    cut = lambda values, at: pa.array([values[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.column("id").combine_chunks().take(pa.array(listed)))
    columns = [table.column("origin"), ids, cut(figures, ends), cut(grams, gram_ends)]
    return pa.table(columns, ["origin", "ids", "figures", "grams"]).filter(pa.array(np.diff(ends) > 0))


def _rarest_of_slice(table: pa.Table) -> pa.Table:
    """The n-grams that a search needs of every text of one slice, with their ranks."""
    ids = table.column("ids").combine_chunks().flatten().dictionary_encode()
    text = ids.indices.to_numpy()
    unpacked = lambda name: np.concatenate([np.frombuffer(x.as_buffer(), "<i8") for x in table.column(name)])
    figures, grams = unpacked("figures").reshape(-1, 3), unpacked("grams").reshape(-1, 2)
    size, alone = np.zeros((2, len(ids.dictionary)), np.int64)
    size[text] = figures[:, 0]
    np.add.at(alone, text, figures[:, 1])
    owner = np.repeat(text, figures[:, 2])
    order = np.lexsort((grams[:, 1], grams[:, 0], owner))
    owner, gram = owner[order], grams[order, 1]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner) + alone[owner]
    needed = rank <= allowance(size)[owner]
    owner, gram, rank = owner[needed], gram[needed], rank[needed]
    return pa.table({"gram": gram, "id": ids.dictionary.take(pa.array(owner)), "size": size[owner], "rank": rank})


def _overlapping(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b, size_a, size_b) that reach the similarity; partial overlaps are summed over the fragments."""
    left, right = (sets.select(F.col("id").alias(c), "part", F.col("grams").alias(f"grams_{c}")) for c in "ab")
    # A pair has one row per fragment, or as many times more as its ids are repeated.
    overlap = F.sum(F.size(F.array_intersect("grams_a", "grams_b"))) * PARTS / F.count("*")
    return (
        pairs.join(left, "a")
        .join(right, ["b", "part"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(overlap.alias("both"))
        .where(100 * F.col("both") >= LEAST * (F.col("size_a") + F.col("size_b") - F.col("both")))
        .select("a", "b")
    )


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Set size and group of every text.

    Words stand between ASCII white space, A-Z in lower case. A text's set holds
    its distinct 5-word n-grams, or all words as one if it has fewer. Two texts
    are linked if the Jaccard similarity of their sets is 0.75 or more. Returns
    one row per id: the id, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links, the text's own included. Null texts and those without
    words have an empty set and link with nothing. Copies of a row count as one text,
    and so do all rows without an id, which link with nothing and have no component.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = 1 + size // (2 * BYTES_EACH * COUNTED_AT_ONCE)

    def deal_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for origin, (part, data, bounds) in enumerate(text_slices(batches, "text", DEALT_BYTES), first):
            yield from _shares(part.column(0), shingle_sets(data, bounds), fragments, False, origin=origin)

    counted = (
        docs.mapInArrow(deal_texts, _share_schema(kind))
        .groupBy("fragment")
        .applyInArrow(_count_by_origin, f"origin bigint, ids array<{kind}>, sizes array<bigint>, alone array<bigint>")
        .groupBy("origin")
        .applyInArrow(_sum_by_text, f"id {kind}, size bigint, alone bigint")
    )
    sizes = materialize(
        counted.groupBy("id")
        .agg(F.max("size").alias("size"), F.sum("alone").alias("alone"))
        .select("id", "size", (F.col("alone") <= allowance_column("size")).alias("maybe"))
    )

    def store_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, PARTS).astype(np.uint64) * np.uint64(2**64 // PARTS)
        for part, data, bounds in text_slices(batches, "text", DEALT_BYTES):
            sets = shingle_sets(data, bounds)
            cuts = np.array([[0, *np.searchsorted(s, edges), len(s)] for s in sets])
            total = np.array([len(s) for s in sets], np.int64)
            odd = [np.bincount((s >> np.uint64(40)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1 for s in sets]
            sketches = np.packbits(np.array(odd, np.uint8), axis=1).view(np.int64)
            sketch = pa.FixedSizeListArray.from_arrays(pa.array(sketches.ravel()), SKETCH).cast(pa.list_(pa.int64()))
            signs = pa.array([s.sum(dtype=np.uint64).tobytes() + mixed(s).sum(dtype=np.uint64).tobytes() for s in sets])
            for p in range(PARTS):
                pieces = [s[a:b] for s, (a, b) in zip(sets, cuts[:, p : p + 2])]
                ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(total), signs, sketch, pa.array(np.full(len(sets), p, np.int32)), grams],
                    ["id", "size", "sign", "sketch", "part", "grams"],
                )

    maybe = sizes.where("maybe and size > 0").select("id")
    sets = materialize(
        docs.join(maybe, "id").mapInArrow(
            store_sets, f"id {kind}, size bigint, sign binary, sketch array<bigint>, part int, grams array<bigint>"
        )
    )
    signs = sets.where("part = 0").select("id", "size", "sign")
    # Written first, so that the join can split a set that very many texts have.
    first = materialize(signs.groupBy("size", "sign").agg(F.min("id").alias("first")))
    members = materialize(signs.join(first, ["size", "sign"]).groupBy("id").agg(F.min("first").alias("first")))

    rare = _rarest(sets.join(members.where("id = first").select("id"), "id"), kind, fragments)
    hubs = rare.groupBy("gram").agg(F.min(F.struct("rank", "id", "size")).alias("hub"), F.count("*").alias("n"))
    near = (
        rare.join(hubs.where("n > 1"), "gram")
        .where("id <> hub.id")
        .select("hub.*", *[F.col(c).alias(f"{c}_b") for c in ("rank", "id", "size")])
        .toDF("rank_a", "a", "size_a", "rank_b", "b", "size_b")
        .where(_may_reach())
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    links = materialize(_overlapping(near, sets))
    groups = components(links)

    sketches = sets.where("part = 0").select("id", *[F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH)])
    placed = rare.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        *rare.columns, F.coalesce("component", "id").alias("component")
    )
    between = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(between.where("low <> high").select("gram"), "gram").join(sketches, "id")
    smaller, larger = (
        placed.select("gram", F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in placed.columns[2:]])
        for side in "ab"
    )
    fits = (F.col("component_a") != F.col("component_b")) & (F.col("size_a") <= F.col("size_b"))
    further = (
        smaller.where("7 * rank_a <= size_a")
        .join(larger, "gram")
        .where(fits & _may_reach() & _sketches_fit())
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    more = materialize(_overlapping(further, sets))
    if not more.isEmpty():
        groups = components(links.unionByName(more))
    grouped = members.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "id", F.coalesce("component", "first").alias("component")
    )
    return (
        sizes.join(grouped, "id", "left")
        .select("id", "size", F.coalesce("component", "id"))
        .toDF(id_column, "n_shingles", "component_id")
    )


def allowance_column(size: str):
    return F.col(size) - F.floor((LEAST * F.col(size) + 99) / 100)


def _may_reach():
    """Whether two sets can be similar if the n-gram at these ranks is the first they share.

    What follows it in the smaller rest bounds the overlap. For the smaller set
    this means a rank within a seventh of its size.
    """
    rest = F.least(F.col("size_a") - F.col("rank_a"), F.col("size_b") - F.col("rank_b"))
    return (100 + LEAST) * rest >= LEAST * (F.col("size_a") + F.col("size_b"))


def _sketches_fit():
    """Whether two sets' sketches differ in no more bits than similar sets differ in n-grams."""
    bits = sum(F.bit_count(F.col(f"s{i}_a").bitwiseXOR(F.col(f"s{i}_b"))) for i in range(SKETCH))
    return (100 + LEAST) * bits <= (100 - LEAST) * (F.col("size_a") + F.col("size_b"))


def _rarest(sets: DataFrame, kind: str, fragments: int) -> DataFrame:
    """The rarest n-grams of every set that occur in another one too: gram, id, size, and rank in the set.

    They are the first of the set, a quarter of its size and one, in an order that
    all sets share: n-grams that occur once, the lower half of the hashes by
    frequency, then the upper half. In the upper half, only those that occur once
    need counting.
    """

    def deal_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(batch.column("size").to_numpy())
            for at in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(ends // 500_000)) + 1):
                part = batch.take(pa.array(at))
                grams = [
                    np.unique(g.values.to_numpy(zero_copy_only=False).view(np.uint64)) for g in part.column("grams")
                ]
                yield from _shares(part.column("id"), grams, fragments, True, origin=origin)
                rest = [~g[::-1] for g in grams]
                yield from _shares(part.column("id"), rest, fragments, False, fragments, origin)
                origin += 1

    def count(table: pa.Table) -> pa.Table:
        listed = _list_shared if table.column("fragment")[0].as_py() < fragments else _count_shared
        return _packed_by_origin(table, listed(table))

    whole = sets.groupBy("id", "size").agg(F.flatten(F.collect_list("grams")).alias("grams"))
    found = (
        whole.mapInArrow(deal_sets, _share_schema(kind))
        .groupBy("fragment")
        .applyInArrow(count, f"origin bigint, ids array<{kind}>, figures binary, grams binary")
        .groupBy("origin")
        .applyInArrow(_rarest_of_slice, f"gram bigint, id {kind}, size bigint, rank bigint")
    )
    return materialize(found)
