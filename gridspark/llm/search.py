"""Ranked lexical search: the best documents for each of a set of queries.

The documents of a task and the queries' terms span a grid, where a cell holds
what the term adds to the document's score. The grid is kept as a K2-treap: a
quadtree without its empty parts, in which every node knows the largest value
below it. A query starts with the root for all documents and one path per term.
It halves the range of documents that promises most, moves all its paths down
together, and stops when no range left can beat the documents found.

Terms are counted over all documents first. Queries are taken a fixed number at a
time; each such block sees every document.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.ranking import sorted_positions
from gridspark.session import materialize, work_dir

BEST = 50
#: Queries whose terms are collected and sent to all tasks at a time.
QUERIES_AT_ONCE = 1_000
#: Cells of a grid; documents are counted into lists of about a quarter of that.
CELLS = 2_000_000
#: Ranges that a query halves at a time.
RANGES_AT_ONCE = 256
#: Parts in which a query's best documents are picked before the last choice.
PARTS = 256
#: Bytes of terms, A-Z in lower case; all other bytes become blanks.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
LISTS = "ids binary, sizes binary, counts binary, terms binary, times binary, held array<int>, words bigint, filled bigint"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Treap:
    """Quadtree over (term, document) cells; nodes hold the largest value below them.

    Nodes of all levels lie in one array, the root first after an empty node 0.
    ``children[n]`` has the nodes for (first half of the terms, first half of the
    documents), (first, second), (second, first) and (second, second); 0 is empty.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, value: np.ndarray, size: int):
        self.height = max(1, (size - 1).bit_length())
        code = np.zeros(len(term), np.int64)
        for bit in range(self.height):
            code |= (doc >> bit & 1) << 2 * bit | (term >> bit & 1) << 2 * bit + 1
        order = np.argsort(code)
        levels = [(code[order], value[order], np.zeros((len(code), 4), np.int64))]
        for _ in range(self.height):
            below, most, _ = levels[-1]
            first = np.flatnonzero(np.concatenate([[True], below[1:] >> 2 != below[:-1] >> 2]))
            parent = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(below))))
            children = np.full((len(first), 4), -1)
            children[parent, below & 3] = np.arange(len(below))
            levels.append((below[first] >> 2, np.maximum.reduceat(most, first), children))
        begin, parts = 1, []
        for _, _, children in reversed(levels):
            begin += len(children)
            parts.append(np.where(children < 0, 0, children + begin))
        parts[-1][:] = 0
        self.children = np.concatenate([np.zeros((1, 4), np.int64), *parts])
        self.most = np.concatenate([[0], *[most for _, most, _ in reversed(levels)]])

    def best(self, terms: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that can be among the ``count`` best, none with a score below ``least``."""
        depth, start = np.zeros(1, np.int64), np.zeros(1, np.int64)
        paths = np.ones((1, len(terms)), np.int64)
        bound = self.most[paths].sum(axis=1)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bound):
            chosen = np.ones(len(bound), bool)
            if len(bound) > RANGES_AT_ONCE:
                chosen[:] = False
                chosen[np.argpartition(-bound, RANGES_AT_ONCE)[:RANGES_AT_ONCE]] = True
            level = self.height - 1 - depth[chosen]
            row = terms >> level[:, None] & 1
            halves = [self.children[paths[chosen], 2 * row + half] for half in (0, 1)]
            new_paths = np.concatenate(halves)
            new_start = np.concatenate([start[chosen], start[chosen] + (1 << level)])
            new_depth = np.tile(depth[chosen] + 1, 2)
            new_bound = self.most[new_paths].sum(axis=1)
            done = (new_depth == self.height) & (new_bound >= least)
            docs, scores = np.append(docs, new_start[done]), np.append(scores, new_bound[done])
            if len(scores) >= count:
                least = max(least, int(np.partition(scores, len(scores) - count)[len(scores) - count]))
                docs, scores = docs[scores >= least], scores[scores >= least]
            bound = np.append(bound[~chosen], new_bound)
            open_ = bound >= least
            open_[len(open_) - len(new_depth) :] &= new_depth < self.height
            bound = bound[open_]
            depth = np.append(depth[~chosen], new_depth)[open_]
            start = np.append(start[~chosen], new_start)[open_]
            paths = np.concatenate([paths[~chosen], new_paths])[open_]
        return docs, scores


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """How often the documents hold the terms, packed for some thousand documents at a time.

    ``held`` has the number of these documents that hold each term, ``words`` their
    number of words and ``filled`` the number of those that have any.
    """

    def packed(ids: list, sizes: list, counts: list, terms: list, times: list) -> pa.RecordBatch:
        named = np.array([key is not None for key in ids])
        cells = np.repeat(named, counts)
        held = np.bincount(np.array(terms, np.int64), minlength=len(vocabulary))
        values = [
            np.array([key for key in ids if key is not None], "<i8"),
            np.array(sizes, "<i8")[named],
            np.array(counts, "<i4")[named],
            np.array(terms, "<i4")[cells],
            np.array(times, "<i4")[cells],
        ]
        arrays = [pa.array([x.tobytes()], pa.binary()) for x in values]
        arrays.append(pa.array([held], pa.list_(pa.int32())))
        arrays += [pa.array([x], pa.int64()) for x in (sum(sizes), np.count_nonzero(sizes))]
        return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in LISTS.split(", ")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = ids, sizes, counts, terms, times = [], [], [], [], []
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(text.cast(pa.binary()).as_py() or b"")
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                ids.append(key)
                sizes.append(len(words))
                counts.append(len(found))
                terms += found.keys()
                times += found.values()
                if len(terms) + len(ids) > CELLS // 4:
                    yield packed(*lists)
                    for x in lists:
                        x.clear()
        if ids:
            yield packed(*lists)

    return docs.mapInArrow(count, LISTS)


def _searched(lists: DataFrame, queries: dict[int, np.ndarray], weights: np.ndarray, documents: int, words: int, best: int) -> DataFrame:
    """The best documents of every task for every query."""
    # Terms of like weight stand side by side, which keeps the bounds of their common nodes tight.
    place = np.empty(len(weights), np.int64)
    place[np.argsort(weights, kind="stable")] = np.arange(len(weights))

    def search_grid(rows: list[tuple], found: dict) -> None:
        ids, sizes, counts, terms, times = (np.concatenate(x).astype(np.int64) for x in zip(*rows))
        if not len(terms):
            return
        length = np.array([50 + 50 * n * documents // words for n in sizes.tolist()])
        doc = np.repeat(np.arange(len(ids)), counts)
        value = weights[terms] * (10**9 * times // (1000 * times + 20 * length[doc]))
        treap = Treap(place[terms], doc, value, max(len(ids), len(weights)))
        for query, own in queries.items():
            old_ids, old_scores = found.get(query, (np.zeros(0, np.int64),) * 2)
            least = int(old_scores[-1]) if len(old_scores) == best else 1
            docs, scores = treap.best(place[own], best, least)
            new_ids, scores = np.append(old_ids, ids[docs]), np.append(old_scores, scores)
            order = np.lexsort((new_ids, -scores))[:best]
            found[query] = new_ids[order], scores[order]

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        rows, cells = [], 0
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                rows.append([np.frombuffer(x, t) for x, t in zip(row, ("<i8", "<i8", "<i4", "<i4", "<i4"))])
                cells += len(rows[-1][3])
                if cells > CELLS:
                    search_grid(rows, found)
                    rows, cells = [], 0
        if rows:
            search_grid(rows, found)
        for query, (ids, scores) in found.items():
            columns = [pa.repeat(pa.scalar(query, pa.int64()), len(ids)), pa.array(ids), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    packed = lists.select("ids", "sizes", "counts", "terms", "times")
    return packed.mapInArrow(search_all, "query bigint, doc_id bigint, score bigint")


def _ranked(found: DataFrame, best: int, *part) -> DataFrame:
    order = Window.partitionBy("query", *part).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Takes ``doc_id`` (an integer) and ``text``, and ``item_id`` and ``text``. Terms are
    runs of ASCII letters, ASCII digits and other characters beyond ASCII, with A-Z
    in lower case. A score adds up, for each distinct term of the query, a weight
    that falls with the number of documents that hold the term, times how often the
    document holds it, dampened and set against the document's length. It is a whole
    number. Equal scores are ranked by ascending ``doc_id``.

    A null text has no terms; a query without terms, or without a document that
    scores above 0, has no rows. Repeated rows are ranked each on its own. Documents
    without an id count in the weights but aren't ranked.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    path = f"{work_dir(spark)}/queries-{uuid.uuid4().hex}"
    numbered = sorted_positions(spark, queries.select("item_id", "text"), [F.col("item_id"), F.col("text")], path)
    results = []
    for first in range(1, numbered.count() + 1, QUERIES_AT_ONCE):
        block = numbered.where(F.col("position").between(first, first + QUERIES_AT_ONCE - 1))
        own = {row["position"]: set(terms_of((row["text"] or "").encode())) for row in block.collect()}
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*own.values())))}
        own = {query: np.array([vocabulary[t] for t in terms], np.int64) for query, terms in own.items() if terms}
        lists = materialize(_counted(docs, vocabulary))
        words, documents = lists.agg(F.sum("words"), F.sum("filled")).first()
        if not (own and words):
            continue
        held = np.zeros(len(vocabulary), np.int64)
        for term, count in lists.select(F.posexplode("held")).groupBy("pos").agg(F.sum("col")).collect():
            held[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()])
        found = _searched(lists, own, weights, documents, words, best)
        top = _ranked(_ranked(found, best, F.pmod("doc_id", F.lit(PARTS))), best)
        results.append(top.join(block.select(F.col("position").alias("query"), "item_id"), "query"))
    columns = ("item_id", "rank", "doc_id", "score")
    if not results:
        kind = queries.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, [r.select(*columns) for r in results])
