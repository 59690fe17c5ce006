"""Vector, URL, license and long-text results against plain computations.

All tables are made up for these tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from gridspark.llm import fingerprints, jaccard, jobs, lattice, licenses, lines, mixing, pieces, quality, repeats, urls

LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.mark.parametrize("size", [64, 256])
def test_near_vectors_against_all_cosines(spark, size):
    r = np.random.default_rng(size)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    base = unit(r.standard_normal((800, size)))
    aside = r.standard_normal(base.shape)
    aside = unit(aside - (aside * base).sum(1, keepdims=True) * base)
    cosine = r.uniform(0.901, 0.95, (len(base), 1))
    partners = cosine * base + np.sqrt(1 - cosine**2) * aside
    dense = unit(unit(r.standard_normal(size)) + 0.25 * unit(r.standard_normal((50, size))))
    x = np.concatenate([base, partners, dense, np.repeat(base[:1], 5, axis=0), 3 * base[1:2]])
    near = unit(x) @ unit(x).T >= 0.9
    np.fill_diagonal(near, False)

    df = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id int, embedding array<double>").repartition(4)
    got = lattice.near_vectors(df).toPandas().sort_values("vec_id")
    found, every = got.n_links.to_numpy(), near.sum(axis=1)
    assert (found <= every).all() and found.sum() >= 0.97 * every.sum()
    assert (found[2 : len(base)] > 0).mean() >= 0.97
    smallest = np.arange(len(x))
    for _ in range(6):
        smallest = np.minimum(smallest, np.where(near, smallest, len(x)).min(axis=1))
    component = got.component_id.to_numpy()
    assert (smallest[component] == smallest).all() and (component <= np.arange(len(x))).all()
    assert (component == smallest).mean() >= 0.97
    assert (got.kept.to_numpy() == (component == np.arange(len(x)))).all()


def test_few_unrelated_vectors_are_left_to_verify(spark):
    r = np.random.default_rng(3)
    x = r.standard_normal((3000, 64))
    x[1500:1600] = x[:100] + 0.2 * r.standard_normal((100, 64))
    df = spark.createDataFrame(list(enumerate(x.tolist())), "id int, v array<double>")
    met = {(row.a, row.b) for row in lattice.meeting_pairs(df).collect()}
    near = {(i, i + 1500) for i in range(100)}
    assert len(near & met) >= 97 and len(met - near) <= 10


def test_url_verdicts_against_every_rule(spark):
    r = random.Random(4)
    host = lambda: ".".join(r.choice(["a", "b", "com", "Net", "www", ""]) for _ in range(r.randint(1, 4)))
    path = lambda: "".join(r.choice(["/", "/en", "/en/", "/x", "é"]) for _ in range(r.randint(0, 4)))
    tail = lambda: r.choice(["", "?q=/en/", "#/x", "?", "/?a://b"])
    many = [(i, f"{r.choice(['http', '', 'x y'])}://{host()}{r.choice(['', '/'])}{path()}{tail()}") for i in range(1500)]
    many += [(1500, None), (1501, ""), (1502, "a.com/en/"), (1503, "://"), (7, many[7][1])]
    rules = {(h, "/" + path(), r.choice(["allow", "block"])) for h in ["com", "a.com", "b.a.com", "net", "a.net", "a"] for _ in range(6)}

    def judged(url):
        _, sign, rest = (url or "").partition("://")
        name, where = re.match(r"([^/?#]*)([^?#]*)", rest if sign else "").groups()
        name = name.translate(LOWER)
        fits = [
            (len(h) + len(p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if (name == h or name.endswith("." + h)) and where.startswith(p)
        ]
        best = max(fits, default=(0, 0, "allow", None))
        return name, where, best[3], best[2]

    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in many], "page_id int, url string, rule string, row string")
    found = urls.judge_urls(pages, spark.createDataFrame(sorted(rules), "host string, path string, verdict string")).collect()
    key = lambda row: (row[0], str(row[1:]))
    assert sorted(map(tuple, found), key=key) == sorted([(i, *judged(u)) for i, u in many], key=key)
    assert len({row.rule for row in found}) > 10


def test_license_phrases_against_every_place(spark):
    r = random.Random(6)
    words = ["GNU", "general", "public", "License", "apache", "cc", "by", "mit", "é", "v2"]
    glue = [" ", " ", "-", "\n", ", ", "_"]
    text = lambda n: "".join(r.choice(words) + r.choice(glue) for _ in range(n))
    phrases = [p.upper() for p in licenses.PHRASES]
    texts = [text(r.randint(0, 60)) + r.choice(phrases) + " " + text(r.randint(0, 9)) for _ in range(150)]
    texts += [None, "", text(60_000), "mit", "license", texts[0]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    for row in licenses.scan_licenses(df).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").translate(LOWER))
        places = [
            (k, label)
            for phrase, label in licenses.PHRASES.items()
            for k in range(len(found))
            if found[k : k + len(phrase.split())] == phrase.split()
        ]
        at, labels = [k for k, _ in places], {label for _, label in places}
        want = (len(found), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels)))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == want
        assert labels <= set(row.labels.split(",")) and (row.score == 1 or not labels)


def test_very_long_texts_and_repeated_rows(spark):
    import sentencepiece

    r = random.Random(8)
    long = " ".join(f"w{r.randint(0, 10**6)}" for _ in range(200_000))
    texts = {1: long, 2: long + " end", 3: "a short text of seven words here", 4: None}
    df = spark.createDataFrame([*texts.items(), (3, texts[3])], "doc_id int, text string").repartition(2)
    found = lambda result: {row.doc_id: row for row in result.collect()}

    words = long.split()
    similar = found(jaccard.similar_texts(df))
    assert [similar[i].component_id for i in (1, 2, 3, 4)] == [1, 1, 3, 4]
    assert similar[1].n_shingles == len({tuple(words[k : k + 5]) for k in range(len(words) - 4)})

    cut = found(repeats.remove_repeats(df))
    assert [bytes(cut[i].kept) for i in (1, 2, 3, 4)] == [b"", b" end", texts[3].encode(), b""]

    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL_NAME)
    ids = sentencepiece.SentencePieceProcessor(model_file=file).encode(long, add_bos=True, add_eos=True)
    coded = found(pieces.round_trip(df, file))
    assert coded[1].n_tokens == len(ids)
    assert coded[1].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()

    assert found(fingerprints.compare_with_next(df))[2].near_next > 0.9
    assert found(lines.drop_shared_lines(df))[3].kept == texts[3]
    labelled = df.selectExpr("text", "cast(doc_id % 2 as string) as domain")
    for result in (quality.judge_quality(df), mixing.mix(df, labelled, {"0": 1.0, "1": 1.0})):
        assert result.count() == 5
