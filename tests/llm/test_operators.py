"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for these tests; keys and passwords in them are invented.
"""

import hashlib
import os
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.llm import (
    bytes as kernels,
    components,
    fingerprints,
    jaccard,
    jobs,
    lattice,
    licenses,
    mixing,
    pieces,
    quality,
    repeats,
    secret_scan,
    urls,
)

LOWER = {i: i + 32 for i in range(65, 91)}
#: A made-up key of the form that the scan looks for.
FAKE_KEY = "AKIA" + "Z9X8" * 4


def corpus():
    """Short vocabulary, copies, near copies, nulls, empty and odd texts."""
    r = random.Random(3)
    words = ["alpha", "Beta", "gamma", "délta", "eps", "zeta", "ETA", "theta", "iota", "kappa"]
    prose = lambda n: " ".join(r.choice(words) + str(r.randint(0, 60)) for _ in range(n))
    texts = [None, "", " \n\t ", "one", "One two", "one  TWO", "é", "🎉🎉", "a b c d e", "a b c d e", "x" * 900, "ab" * 700]
    for _ in range(12):
        base = prose(r.randint(30, 160))
        texts += [prose(50), base, base, base.upper()]
        for _ in range(4):
            changed = base.split()
            for _ in range(r.randint(1, 6)):
                changed[r.randrange(len(changed))] = "new" + str(r.randint(0, 99))
            texts.append(" ".join(changed))
        texts.append(prose(20) + " " + base[:420] + " " + prose(20))
    texts += [f'password = "hunter2hunter2" {FAKE_KEY} ' + "0a" * 14, "token:abc secret:é TOKEN==12345678", "It is under the MIT License."]
    return [(3 * i + 1, t, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id bigint, text string, size string").repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t, _ in corpus()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, size string")


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def grouped(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {n: top(n) for n in nodes}


def test_similar_texts_match_brute_force(docs, texts, empty):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t.translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    links = [
        (a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = grouped(sets, links)
    got = rows(jaccard.similar_texts(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), want[i]) for i in sets}
    assert jaccard.similar_texts(empty).count() == 0


@pytest.mark.parametrize("length", [64, 400])
def test_repeated_strings_match_brute_force(docs, texts, empty, length):
    raw = {i: t.encode() for i, t in texts.items()}
    seen = {}
    for b in raw.values():
        for k in range(len(b) - length + 1):
            seen[b[k : k + length]] = seen.get(b[k : k + length], 0) + 1
    got = rows(repeats.remove_repeats(docs, length))
    for i, b in raw.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(b), gone.sum(), runs, kept)
    assert repeats.remove_repeats(empty).count() == 0


def test_secrets_match_patterns_and_entropy(spark, docs, texts, empty):
    got = rows(secret_scan.find_secrets(docs))
    for i, t in texts.items():
        want = [(m.start(), 0, m.end()) for m in re.finditer(secret_scan.ASSIGN.replace("(?i:", "(?ai:"), t) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        assert [tuple(s) for s in got[i].base] == sorted(want)
    assert secret_scan.find_secrets(empty).count() == 0
    made_up = "kQ7xZp2LmV9tRb4WnC8yHd3JfG6sAe1U"
    found = spark.createDataFrame([(1, f"see {made_up} and {'ab' * 20}")], "doc_id int, text string")
    assert [tuple(s) for s in secret_scan.find_secrets(found).first().spans if s.kind == 3] == [(4, 3, 36)]
    assert secret_scan.redact_secrets(found).first().text.startswith("see [secret] and ")


def test_window_entropy_equals_direct_computation(spark):
    values = ["abcd" * 12, "a" * 40, "kQ7xZp2LmV9tRb4WnC8yHd3JfG6sAe1Uaaaaaaa", "short"]
    df = spark.createDataFrame([(v,) for v in values], "v string")

    def direct(v):
        best = 0.0
        for k in range(len(v) - 31):
            share = np.unique(list(v[k : k + 32]), return_counts=True)[1] / 32
            best = max(best, -(share * np.log2(share)).sum())
        return best

    got = [r[0] for r in df.select(secret_scan.window_entropy(F.col("v"))).collect()]
    assert got == pytest.approx([direct(v) for v in values], abs=1e-9)


def test_licenses_count_phrases_and_forgive_typing_errors(spark, docs, texts, empty):
    got = rows(licenses.scan_licenses(docs))
    for i, t in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(LOWER))
        assert got[i].n_words == len(words)
        assert got[i].n_base == sum(words[k : k + 2] == ["mit", "license"] for k in range(len(words)))
    assert licenses.scan_licenses(empty).count() == 0
    typo = spark.createDataFrame([(1, "é Released under the MIT Licence!")], "doc_id int, text string")
    row = licenses.scan_licenses(typo).first()
    assert (row.base_labels, row.labels, row.n_base) == ("", "mit", 0)
    assert 0.8 < row.score < 1 and row.notices[0].start == 2


def test_url_rules(spark):
    pages = [
        (1, "https://WWW.Example.com/en/x?q#f"),
        (2, "http://a.example.com/en/"),
        (3, "http://a.net/es/1"),
        (4, "http://notexample.com"),
        (5, None),
        (6, "no scheme"),
        (7, "x://net/fr/?a://b.com/"),
        (7, "x://" + ".".join("a" * 5000) + ".com/" + "d/" * 5000),
    ]
    rules = spark.createDataFrame(list(jobs.URL_RULES), "host string, path string, verdict string")
    df = spark.createDataFrame(pages, "page_id int, url string")
    got = sorted((r.page_id, r.rule, r.verdict) for r in urls.judge_urls(df, rules).collect() if r.page_id < 7)
    assert got == [
        (1, "www.example.com/en/", "allow"),
        (2, "example.com/en/", "block"),
        (3, "net/es/", "block"),
        (4, None, "allow"),
        (5, None, "allow"),
        (6, None, "allow"),
    ]
    last = [r.rule for r in urls.judge_urls(df, rules).where("page_id = 7").collect()]
    assert sorted(last) == ["com/", "net/fr/"]
    assert urls.judge_urls(df.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge_urls(df, rules.limit(0)).collect()} == {"allow"}


def test_pieces_equal_the_sentencepiece_library(docs, texts, empty):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL_NAME)
    library, own = sentencepiece.SentencePieceProcessor(model_file=file), pieces.PieceCodec(file)
    r = random.Random(5)
    letters = list("abeginorst  \n_-.,019AéßñЖ①▁🎉\0") + ["==", "--", "the", "ing", "<s>"]
    many = ["".join(r.choice(letters) for _ in range(r.randint(0, 40))) for _ in range(3000)]
    for t in [*texts.values(), *many]:
        ids = library.encode(t, add_bos=True, add_eos=True)
        assert np.frombuffer(own.encode(t), "<u4").tolist() == ids
        assert own.decode(own.encode(t)) == library.decode(ids)
    got = rows(pieces.round_trip(docs, file))
    assert got[1].n_tokens == 2 and len(got) == len(texts)
    assert pieces.round_trip(empty, file).count() == 0


def test_fingerprints_compare_with_the_next_text(docs, texts, empty):
    got, ids = rows(fingerprints.compare_with_next(docs)), sorted(texts, reverse=True)
    for k, i in enumerate(ids):
        t, following = texts[i], texts[ids[(k + 1) % len(ids)]]
        edited = t[: len(t) - len(t) // 2] + following[: len(t) // 2]
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].shared_start == len(os.path.commonprefix([t.encode(), following.encode()]))
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    same = {}
    for i, r in got.items():
        assert same.setdefault(texts[i], r.fingerprint) == r.fingerprint
    assert fingerprints.compare_with_next(empty).count() == 0


def test_near_vectors_find_links_at_the_bound(spark):
    r = np.random.default_rng(1)
    base = r.standard_normal((60, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other = r.standard_normal(base.shape)
    other -= (other * base).sum(1, keepdims=True) * base
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.91 * base + np.sqrt(1 - 0.91**2) * other
    x = [*np.concatenate([base, near]).tolist(), base[0].tolist(), None, [0.0] * 48, [float("nan")] * 48, [1.0, None], []]
    df = spark.createDataFrame(list(enumerate(x)), "vec_id int, embedding array<double>")
    got = rows(lattice.near_vectors(df), "vec_id")
    found = sum(got[i].component_id == got[i + 60].component_id for i in range(60))
    assert len(got) == len(x) and found >= 54
    assert got[120].component_id == 0 and not got[120].kept
    assert all(got[i].n_links == 0 and got[i].kept for i in range(121, len(x)))
    assert lattice.near_vectors(df.limit(0)).count() == 0


def test_nearest_lattice_point_is_nearest():
    x = np.random.default_rng(2).standard_normal((200, 8)) * 3
    point = lattice.nearest_e8(x)
    distance = ((x - point) ** 2).sum(1)
    around = ((x[:, None] - point[:, None] - lattice.SHORTEST) ** 2).sum(2).min(1)
    assert len(lattice.SHORTEST) == 240 and (distance <= around + 1e-9).all()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = components.components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}}


def test_quality_agrees_with_reviewed_labels(spark, data_root, docs, empty):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = jobs.quality_verdicts(spark, folder).join(labels, "doc_id").toPandas()
    assert judged[judged.quality == 1].keep.mean() > 0.98
    assert judged[judged.quality == 0].keep.mean() < 0.1
    assert quality.judge_quality(docs).count() == docs.count()
    assert quality.judge_quality(empty).count() == 0 and quality.good_texts(empty).columns == empty.columns


def test_mix_reaches_its_targets(spark, docs, empty):
    text = lambda w, n: " ".join([w, "and", w + "s"] * n)
    labelled = spark.createDataFrame([(text("cat", 9), "a"), (text("dog", 9), "b")], "text string, domain string")
    many = spark.createDataFrame([(i, text("dog" if i % 4 == 0 else "cat", 5 + i % 7)) for i in range(400)], "doc_id int, text string")
    got = mixing.mix(many, labelled, {"a": 1.0, "b": 1.0}).toPandas()
    totals = (np.stack(got.shares) * (got.n_words * got.rate).to_numpy()[:, None]).sum(axis=0)
    assert totals == pytest.approx([got.n_words.sum() / 2] * 2, rel=1e-3)
    assert mixing.mix(many, labelled, {"a": 1.0, "b": 1.0}, least_rate=1.0).agg(F.min("rate")).first()[0] >= 1
    assert mixing.mix(docs, labelled, {"a": 1.0, "b": 1.0}).count() == docs.count()
    assert mixing.mix(empty, labelled.limit(0), {"a": 1.0, "b": 1.0}).count() == 0


def test_spans_with_equal_bytes_have_equal_hashes():
    data = np.frombuffer(b"abcabcXabc", np.uint8)
    spans = kernels.PrefixHashes(data).windows(3)
    assert spans[0] == spans[3] == spans[7] and len(set(spans.tolist())) == 6


def test_missing_and_repeated_ids_have_defined_results(spark, texts):
    many = [(i, t) for i, t in texts.items()]
    schema = "doc_id bigint, text string"
    once = spark.createDataFrame(many, schema).repartition(3)
    odd = spark.createDataFrame([*many, *many[::3], (None, many[20][1]), (None, None)], schema).repartition(3)
    alike = rows(jaccard.similar_texts(once))
    found = jaccard.similar_texts(odd).collect()
    assert {r.doc_id: r.component_id for r in found} == {**{i: r.component_id for i, r in alike.items()}, None: None}
    assert len(found) == len(many) + 1
    assert fingerprints.compare_with_next(odd).count() == odd.count()
    assert repeats.remove_repeats(odd).where("doc_id is null").agg(F.sum("n_removed")).first()[0] == 0
    vectors = [(1, [1.0, 0.1]), (1, [1.0, 0.1]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (None, [1.0, 0.0])]
    got = lattice.near_vectors(spark.createDataFrame(vectors, "vec_id int, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True),
    ]


def test_entropy_of_a_very_long_candidate(spark):
    r = random.Random(9)
    made_up = "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=150_000))
    df = spark.createDataFrame([(1, "see " + made_up)], "doc_id int, text string")
    assert [tuple(s) for s in secret_scan.find_secrets(df).first().spans] == [(4, 3, 150_004)]


def reported(spark, values):
    """Whether the scan covers each value to its end, when it stands behind a word and a blank."""
    df = spark.createDataFrame([(i, f"see {v} there") for i, v in enumerate(values)], "doc_id int, text string")
    found = rows(secret_scan.find_secrets(df))
    return np.array([any(s.end == 4 + len(v) for s in found[i].spans) for i, v in enumerate(values)])


def test_keys_with_slashes_are_reported_and_paths_are_not(spark):
    r = random.Random(11)
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    for length, times in ((40, 100), (400, 20), (1600, 5)):
        made_up = ["/" + "".join(r.choices(base64, k=length - 1)) for _ in range(times)]
        assert reported(spark, made_up).mean() >= 0.97
    paths = [
        "/usr/local/share/applications/mime/packages",
        "/usr/lib/x86_64-linux-gnu/perl5/ImageTools/Convert",
        "projects/energy-reports/2025/11/quarterly_Summary_v2/",
        "a/" * 50_000,
    ]
    assert not reported(spark, paths).any()


def test_random_keys_of_every_alphabet_are_reported_and_words_are_not(spark):
    r = random.Random(12)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [digits, digits + "abcdef", digits + "ABCDEF", lower, upper, upper + "234567", lower + digits]
    alphabets += [lower + upper, lower + upper + digits, lower + upper + digits + "+/", lower + upper + digits + "-_"]
    forms = [(name, length, a) for name in ("", "AUTH=", "auth_") for length in (20, 32) for a in alphabets]
    made_up = [name + "".join(r.choices(a, k=length)) for name, length, a in forms for _ in range(60)]
    shares = reported(spark, made_up).reshape(len(forms), 60).mean(axis=1)
    assert (shares >= 0.9).all() and shares.mean() >= 0.98
    words = [
        "default_output_directory=internationalization_settings",
        "Geschwindigkeitsbegrenzungen",
        "getAccountOwnerByIdentifier",
        "123e4567-e89b-12d3-a456-426614174000",
        "--------------------------------",
    ]
    assert not reported(spark, words).any()


def test_secrets_joined_to_a_known_form_are_masked_whole(spark):
    made_up = "kQ7xZp2LmV9tRb4WnC8yHd3JfG6sAe1UoI5uXw0M"
    texts = [f"see {FAKE_KEY}/{made_up} there", f"see {'0a1b2c3d' * 4}-{made_up} there", f"see {'0a1b2c3d' * 4} there"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.text for r in secret_scan.redact_secrets(df).collect()] == ["see [secret] there"] * 3
    assert [len(r.spans) for r in secret_scan.find_secrets(df).collect()] == [2, 2, 1]


def test_mix_of_a_skewed_corpus_reaches_its_targets_or_says_so(spark, caplog):
    text = lambda w, n: " ".join([w, "and", w + "s"] * n)
    labelled = spark.createDataFrame([(text(w, 9), w) for w in ("cat", "dog", "owl")], "text string, domain string")
    many = spark.createDataFrame([(i, text("dog" if i % 50 == 0 else "cat", 5 + i % 7)) for i in range(1000)], "doc_id int, text string")

    def reached(targets, **bounds):
        got = mixing.mix(many, labelled, targets, **bounds).toPandas()
        totals = (np.stack(got.shares) * (got.n_words * got.rate).to_numpy()[:, None]).sum(axis=0)
        return totals / totals.sum()

    for least in (0.0, 1.0):
        assert reached({"cat": 1.0, "dog": 1.0}, least_rate=least) == pytest.approx([0.5, 0.5], abs=1e-3)
    assert not caplog.records
    assert reached({"cat": 1.0, "dog": 1.0}, most_rate=8.0)[1] < 0.4
    assert "dog" in caplog.text
    caplog.clear()
    cat, dog, owl = reached({"cat": 1.0, "dog": 1.0, "owl": 2.0}, least_rate=1.0)
    assert cat == pytest.approx(dog, rel=0.01) and "owl" in caplog.text


def test_a_quality_rule_that_the_others_contradict_loses_weight(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    r = random.Random(13)
    word = lambda: "".join(r.choices("abcdefghijklmnoprstuvw", k=r.randint(5, 11)))
    tables = [(-i, " ".join(f"{word()} {word()} {word()} |{word()}|" for _ in range(40))) for i in range(1, 401)]
    both = docs.unionByName(spark.createDataFrame(tables, docs.schema))
    kept = quality.judge_quality(both).where("doc_id < 0").agg(F.avg(F.col("keep").cast("int"))).first()[0]
    assert kept > 0.95
    rules = len(quality.RULES)
    agreed, alone = [2, 2] + [1] * (rules - 2), [1, 1, 2] + [1] * (rules - 3)
    patterns = np.array([[1] * rules, agreed, alone])
    accuracy, bad = quality.estimate(patterns, np.array([700.0, 100.0, 200.0]))
    assert accuracy[0, 2] < 0.85 < accuracy[0, :2].min()
    assert (quality.posterior(patterns, accuracy, bad)[:, 1] > 0.5).tolist() == [False, True, False]


def test_many_secrets_in_one_text_take_time_in_proportion(spark):
    # Invented keys, with characters of several bytes between them.
    text = " é ".join(f"token={i:08d}" for i in range(60_000))
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    began = time.time()
    found = secret_scan.find_secrets(docs).first()
    assert len(found["base"]) == 60_000 and text[found["base"][-1]["start"] :] == "token=00059999"
    masked = secret_scan.redact_secrets(docs).first()["text"]
    assert masked == " é ".join([secret_scan.MASK] * 60_000)
    assert time.time() - began < 60


def test_spans_compare_right_where_hashes_modulo_powers_of_two_collide():
    word = "ab"
    for _ in range(11):  # the Thue-Morse word: each half is the other with its letters swapped
        word += word.translate({97: 98, 98: 97})
    other = word.translate({97: 98, 98: 97})
    shared = fingerprints.compared([word, "same start, x", ""], [other, "same start, y", "z"])[-1].to_pylist()
    assert shared == [0, 12, 0]


def test_the_end_of_a_text_counts_as_much_as_its_start():
    r = random.Random(1)
    fresh = " ".join(f"w{r.randint(0, 10**9)}" for _ in range(400))
    stale = " ".join(f"w{r.randint(0, 20)}" for _ in range(400))
    data = [f"{fresh} {stale}".encode(), f"{stale} {fresh}".encode()]
    bounds = np.cumsum([0, *map(len, data)])
    known = quality.measures(np.frombuffer(b"".join(data), np.uint8), bounds)[:, list(quality.RULES).index("known")]
    assert known[0] == pytest.approx(known[1], abs=0.01) and known[0] > 0.4
