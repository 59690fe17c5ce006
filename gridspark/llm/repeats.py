"""Removal of long byte strings that occur more than once in a corpus.

Suffixes are sorted only as deep as the threshold, most significant digits
first: every pass compares one more digit of a suffix and drops those that are
alone with it. Suffixes that are still together at the end start with the same
string of threshold length.

1.  The first digit is a stretch of about half the threshold that begins at an
    anchor. Anchors are chosen by content alone, so equal strings have equal
    anchors, and each string of threshold length holds one. All strings with the
    same next anchor form a block of neighbouring starts.
2.  The second digit is everything that the block's strings span. Blocks that
    agree in it are repeated as a whole.
3.  Where blocks agree in the first digit only, each of their strings is
    compared by itself; of equal blocks, one stands for all.

Hashes stand for digits. They are 64 bits long, and two of them must agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.bytes import DEALT_BYTES, PrefixHashes, mixed, text_slices
from gridspark.session import materialize

LENGTH = 400
#: Bytes whose hash decides on anchors.
SEED = 32
#: Blocks, and strings, that one task sorts at a time; text bytes for each block.
BLOCKS_AT_ONCE = 2_000_000
STRINGS_AT_ONCE = 4_000_000
BYTES_EACH = 60

SETTLED, OPEN, EXAMPLE = 1, 2, 3
#: A block in one integer: first start, then these bits each for its starts and for the way to its anchor, then the state.
BITS, MASK, STATE_BITS = 13, (1 << 13) - 1, 2


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, by start."""
    padded = np.full(-(-len(x) // width) * width, np.uint64(2**64 - 1))
    padded[: len(x)] = x
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(x) - width + 1], ahead[width - 1 : len(x)])


def blocks(hashes: PrefixHashes, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, place, first digit, second digit) of all blocks of the texts.

    A start belongs to the first anchor at or after it. A position is an anchor
    if, of the hashes from it to half a string further on, the smallest is at
    either end.
    """
    half = (length - SEED + 1) // 2
    short = mixed(hashes.windows(SEED))
    if len(short) <= half:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    least = sliding_minimum(short, half + 1)
    anchor = np.flatnonzero((least == short[: len(least)]) | (least == short[half : half + len(least)]))
    text = np.searchsorted(bounds, anchor, "right") - 1
    whole = anchor + half + SEED <= bounds[text + 1]
    anchor, text = anchor[whole], text[whole]
    first = np.maximum(np.concatenate([[0], anchor[:-1] + 1]), bounds[text])
    last = np.minimum(anchor, bounds[text + 1] - length)
    some = first <= last
    anchor, text, first, last = (x[some] for x in (anchor, text, first, last))
    digit = hashes.spans(anchor, anchor + half + SEED)
    span = mixed(hashes.spans(first, last + length) + (anchor - first).astype(np.uint64))
    return text, placed(first - bounds[text], last - first + 1, anchor - last), digit, span


def placed(first: np.ndarray, count: np.ndarray, to_anchor: np.ndarray | int = 0) -> np.ndarray:
    return (((first << BITS) + count) << BITS) + to_anchor


def _dealt(digit: np.ndarray, fragments: int) -> Iterator[tuple[int, np.ndarray]]:
    """Fragment numbers with the rows whose leading bits belong there."""
    place = ((mixed(digit) >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    ends = np.searchsorted(place[order], np.arange(fragments + 1))
    for f in range(fragments):
        if ends[f] < ends[f + 1]:
            yield f, order[ends[f] : ends[f + 1]]


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of equal keys for each row, and whether the row is its group's first."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    first = np.zeros(len(order), bool)
    first[order[new]] = True
    return group, first


def _packed(kind: str, fragment: int, ids: pa.Array, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
    values = [pa.array([x.tobytes()], pa.binary()) for x in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array([fragment], pa.int32()), lists, *values], ["fragment", "ids", *columns])


def _unpacked(table: pa.Table, column: str, dtype: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(v.as_buffer(), dtype) for v in table.column(column)])


def _settle(table: pa.Table) -> pa.Table:
    """Compares blocks by both digits and returns those that aren't alone with the first."""
    ids = table.column("ids").combine_chunks().flatten()
    digit, span = _unpacked(table, "digit", "<u8"), _unpacked(table, "span", "<u8")
    alike, _ = _groups(digit)
    equal, first = _groups(digit, span)
    together, copies = np.bincount(alike), np.bincount(equal)
    several = np.bincount(alike[first]) > 1
    state = np.where(copies[equal] > 1, np.where(first & several[alike], EXAMPLE, SETTLED), OPEN)
    kept = np.flatnonzero(together[alike] > 1)
    place = _unpacked(table, "place", "<i8")[kept]
    return pa.table({"id": ids.take(pa.array(kept)), "block": pa.array((place << STATE_BITS) + state[kept])})


def _compare(table: pa.Table) -> pa.Table:
    """Compares the strings of open blocks; returns first and last repeated start of each block that has some.

    Neighbouring starts of a block are closer than a string is long, so the
    strings between those two leave no gap.
    """
    ids = table.column("ids").combine_chunks().flatten()
    place, count = _unpacked(table, "place", "<i8"), _unpacked(table, "count", "<i8")
    strings = _unpacked(table, "strings", "<u8")
    order = np.argsort(strings)
    same = strings[order][1:] == strings[order][:-1]
    again = np.zeros(len(strings), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    at = np.flatnonzero(again)
    begin = np.cumsum(count) - count
    block = np.searchsorted(begin, at, "right") - 1
    found, low = np.unique(block, return_index=True)
    high = np.concatenate([low[1:], [len(at)]])[: len(found)] - 1
    first, last = at[low] - begin[found], at[high] - begin[found]
    repeated = placed((place[found] >> 2 * BITS) + first, last - first + 1)
    return pa.table({"id": ids.take(pa.array(found)), "block": pa.array((repeated << STATE_BITS) + SETTLED)})


def _by_text(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """(row, first start, number of starts, way to the anchor, state) of the blocks in a column of lists."""
    count = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
    block = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    place = block >> STATE_BITS
    row = np.repeat(np.arange(len(count)), count)
    return row, place >> 2 * BITS, place >> BITS & MASK, place & MASK, block & (1 << STATE_BITS) - 1


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every text without the bytes that a repeated string covers.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else in the corpus, the same text and overlaps included. All strings
    are judged on the input; none reaches across texts. Returns one row per input
    row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept``, the remaining bytes (not always valid UTF-8). A null text counts
    as empty. ``length`` may be 64 to 1,000: longer strings could be made whose hashes
    agree though they differ. Ids are expected to be unique; copies
    of a row are cut alike. Texts without an id stay whole, but count for others.
    """
    if not 64 <= length <= 1000:
        raise ValueError("length must be between 64 and 1,000")
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = 1 + size // (BYTES_EACH * BLOCKS_AT_ONCE)

    def deal_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_slices(batches, "text", DEALT_BYTES):
            text, place, digit, span = blocks(PrefixHashes(data), bounds, length)
            for f, at in _dealt(digit, fragments):
                columns = {"place": place[at], "digit": digit[at], "span": span[at]}
                yield _packed(kind, f, part.column(0).take(pa.array(text[at])), columns)

    found = (
        docs.mapInArrow(deal_blocks, f"fragment int, ids array<{kind}>, place binary, digit binary, span binary")
        .groupBy("fragment")
        .applyInArrow(_settle, f"id {kind}, block bigint")
    )
    known = materialize(found.groupBy("id").agg(F.collect_list("block").alias("blocks")))

    is_open = lambda b: b.bitwiseAND(F.lit(3)) >= OPEN
    unsure = known.select("id", F.filter("blocks", is_open).alias("blocks")).where("size(blocks) > 0")
    starts = F.aggregate("blocks", F.lit(0).cast("long"), lambda n, b: n + F.shiftright(b, BITS + STATE_BITS).bitwiseAND(F.lit(MASK)))
    parts = 1 + (unsure.agg(F.sum(starts)).first()[0] or 0) // STRINGS_AT_ONCE

    def deal_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = (length - SEED + 1) // 2
        for part, data, bounds in text_slices(batches, "text", DEALT_BYTES):
            row, first, count, to_anchor, _ = _by_text(part.column("blocks"))
            hashes, check = PrefixHashes(data), PrefixHashes(data, 1)
            begin = bounds[row] + first
            inside = begin + count - 1 + length <= bounds[row + 1]
            row, first, count, to_anchor, begin = (x[inside] for x in (row, first, count, to_anchor, begin))
            ends = np.cumsum(count)
            start = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + count, count)
            strings = mixed(hashes.spans(start, start + length)) ^ check.spans(start, start + length)
            anchor = begin + count - 1 + to_anchor
            digit = hashes.spans(anchor, anchor + half)
            for f, at in _dealt(digit, parts):
                chosen = np.repeat(ends[at] - count[at] - np.cumsum(count[at]) + count[at], count[at])
                columns = {
                    "place": placed(first[at], count[at]),
                    "count": count[at],
                    "strings": strings[chosen + np.arange(len(chosen))],
                }
                yield _packed(kind, f, part.column(0).take(pa.array(row[at])), columns)

    more = (
        docs.join(unsure, "id")
        .mapInArrow(deal_strings, f"fragment int, ids array<{kind}>, place binary, count binary, strings binary")
        .groupBy("fragment")
        .applyInArrow(_compare, f"id {kind}, block bigint")
        .groupBy("id")
        .agg(F.collect_list("block").alias("more"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, bounds in text_slices(batches, "text", DEALT_BYTES):
            change = np.zeros(len(data) + 1, np.int32)
            row, first, count, _, state = _by_text(part.column("blocks"))
            sure = state != OPEN
            begin = np.minimum(bounds[row] + first, bounds[row + 1])[sure]
            np.add.at(change, begin, 1)
            np.add.at(change, np.minimum(begin + count[sure] - 1 + length, bounds[row + 1][sure]), -1)
            gone = np.cumsum(change)[:-1] > 0
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            inner = bounds[:-1][np.diff(bounds) > 0]
            edge[inner] = gone[inner]
            total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])]
            columns = [np.diff(bounds), total(gone), total(edge)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *[pa.array(c, pa.int64()) for c in columns], pa.array(kept, pa.binary())],
                [id_column, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    none = F.array().cast("array<bigint>")
    every = F.concat(F.coalesce("blocks", none), F.coalesce("more", none))
    ranges = known.join(more, "id", "left").select("id", every.alias("blocks"))
    return (
        docs.join(ranges, "id", "left")
        .select("id", "text", F.coalesce("blocks", none).alias("blocks"))
        .mapInArrow(cut, f"`{id_column}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )
