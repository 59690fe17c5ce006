"""Ranked search, line removal and Merkle manifests against brute force, on texts made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.llm import lines, manifest, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def texts():
    r = random.Random(5)
    words = [w + str(i) for i in range(40) for w in ("Wind", "soleil", "énergie", "x")]
    prose = lambda n: " ".join(words[min(int(r.expovariate(0.04)), len(words) - 1)] for _ in range(n))
    found = [None, "", "\n", " \n\t", "ÉA é[b]c", "Menu | Home | About", "a\n\nb\n", "x1 " * 3000, prose(9000)]
    for _ in range(110):
        shared = r.choice(["\tMenu | Home | About ", "menu | home | ABOUT", "short", "ÉÉÉÉÉÉÉÉÉ", "All rights reserved.\r"])
        found.append("\n".join([prose(r.randint(1, 60)), shared, prose(5), shared]))
    return found + found[-15:] + [prose(30)] * 70


@pytest.fixture(scope="module")
def rows():
    made = [(7 * i % 1009, t, ["en", "fr", "de", None][min(i % 9, 3)], i) for i, t in enumerate(texts())]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, hash int").repartition(5)


def best_documents(docs, query, best=50):
    """The ranking as its definition states it."""
    terms = {i: TERM.findall((t or "").translate(LOWER)) for i, t in docs}
    total, filled = sum(map(len, terms.values())), sum(map(bool, terms.values()))
    held = Counter(t for found in terms.values() for t in set(found))
    scores = []
    for i, found in terms.items():
        m, times, score = 50 + 50 * len(found) * filled // total, Counter(found), 0
        for t in set(TERM.findall((query or "").translate(LOWER))):
            weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1)))
            score += weight * (10**9 * times[t] // (1000 * times[t] + 20 * m)) if times[t] else 0
        if score > 0:
            scores.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]


@pytest.mark.parametrize("cells, at_once", [(search.CELLS, search.QUERIES_AT_ONCE), (800, 3)])
def test_search_matches_brute_force(spark, docs, rows, monkeypatch, cells, at_once):
    monkeypatch.setattr(search, "CELLS", cells)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", at_once)
    queries = [(1, "wind1 SOLEIL2 soleil2 énergie3"), (2, None), (3, "absent"), (4, rows[30][1]), (5, rows[-1][1]), (6, "x1")]
    found = {}
    for row in search.search(docs, spark.createDataFrame(queries, "item_id int, text string")).collect():
        found.setdefault(row["item_id"], []).append((row["rank"], row["doc_id"], row["score"]))
    expected = {i: best_documents([r[:2] for r in rows], q) for i, q in queries}
    assert {i: sorted(f) for i, f in found.items()} == {i: e for i, e in expected.items() if e}


def test_treap_finds_the_largest_sums(monkeypatch):
    monkeypatch.setattr(search, "RANGES_AT_ONCE", 3)
    r = np.random.default_rng(1)
    grid = r.integers(1, 50, (37, 300)) * (r.random((37, 300)) < 0.2)
    term, doc = np.nonzero(grid)
    treap = search.Treap(term, doc, grid[term, doc], 300)
    for count in (1, 5, 400):
        own = r.permutation(37)[:6]
        docs, scores = treap.best(own, count, 1)
        total = grid[own].sum(axis=0)
        least = max(1, np.sort(total)[::-1][:count][-1])
        assert dict(zip(docs.tolist(), scores.tolist())) == {d: t for d, t in enumerate(total.tolist()) if t >= least}


def test_search_without_documents_queries_or_ids(spark, docs):
    queries = spark.createDataFrame([(1, "wind1")], "item_id int, text string")
    assert search.search(docs.limit(0), queries).count() == 0
    assert search.search(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    nameless = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    assert search.search(nameless, queries).count() == 0


def test_shared_lines_stay_in_the_first_document(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    gone = lambda i, line: len(holders.get(key(line), ())) > 1 and min(holders[key(line)]) != i
    found = {r["doc_id"]: r for r in lines.drop_shared_lines(docs).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        every = (text or "").split("\n")
        kept = [line for line in every if not gone(i, line)]
        assert tuple(found[i])[1:] == (len(every), len(every) - len(kept), "\n".join(kept))
    assert sum(r["n_dropped"] for r in found.values()) > 100


def test_lines_of_rows_without_or_with_the_same_id(spark):
    made = [(None, "a shared line"), (4, "a shared line"), (4, "a shared line\nown line of four"), (9, "A shared line \nend")]
    df = spark.createDataFrame(made, "doc_id bigint, text string")
    found = sorted((r["doc_id"] or 0, r["kept"]) for r in lines.drop_shared_lines(df).collect())
    assert found == [(0, "a shared line"), (4, "a shared line"), (4, "a shared line\nown line of four"), (9, "end")]
    assert lines.drop_shared_lines(df.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold(nodes):
    """Root of the nodes, and for each of them the hashes left and right of it on every level."""
    paths = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                step = ("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1]))
                for leaf in under[i]:
                    paths[leaf].append(step)
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_matches_brute_force(docs, rows, levels):
    changed = F.when(F.col("doc_id") % 3 == 0, manifest.row_digest(F.lit("changed")))
    leaves = docs.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("tree_key"), manifest.row_digest("doc_id", "text").alias("digest"), changed.alias("changed")
    )
    found = {r["id"]: r for r in manifest.build_manifest(leaves, levels).collect()}
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for i, text, lang, _ in sorted(rows):
        trees.setdefault(lang, []).append((i, digest(value(i), value(text))))
    order = sorted(trees, key=lambda k: (k is not None, k or ""))
    folded = {k: fold([d for _, d in trees[k]]) for k in order}
    root, above = fold([folded[k][0] for k in order])
    assert len(found) == len(rows)
    for k, upper in zip(order, above):
        for (i, leaf), path in zip(trees[k], folded[k][1]):
            version = digest("7:changed") if i % 3 == 0 else leaf
            for left, right in path + upper:
                version = digest(left, version, right)
            row = found[i]
            assert (row["leaf"], row["subroot"], row["root"]) == (leaf, folded[k][0], root)
            assert [tuple(step) for step in row["path"]] == path + upper
            assert row["version_root"] == version and (version == root) == (i % 3 != 0)


def test_manifest_of_one_row_no_row_and_repeated_rows(spark):
    leaf = digest("a")
    df = spark.createDataFrame([(1, "en", leaf, None)], "id bigint, tree_key string, digest string, changed string")
    only = manifest.build_manifest(df).first()
    assert (only["leaf"], only["subroot"], only["root"], only["path"]) == (leaf, leaf, leaf, [])
    assert manifest.build_manifest(df.limit(0)).count() == 0
    twice = manifest.build_manifest(df.union(df)).collect()
    assert [r["root"] for r in twice] == [digest(leaf, leaf)] * 2
