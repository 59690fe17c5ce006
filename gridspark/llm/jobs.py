"""Jobs over a folder of corpus tables; each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import (
    fingerprints,
    jaccard,
    lattice,
    licenses,
    lines,
    manifest,
    mixing,
    pieces,
    quality,
    repeats,
    search,
    secret_scan,
    urls,
)
from gridspark.session import ship_package

#: Host, path and verdict of the URL rules in force.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Share of the words that each language is to have in a mix.
LANGUAGE_WEIGHTS = {"en": 0.55, "fr": 0.16, "de": 0.15, "es": 0.14}
#: Reviewed documents that the classifier of languages is trained on.
LABELLED_AT_MOST = 20_000
MODEL_NAME = "piece_bpe_32k.model"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; the library is made importable on the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the pattern kinds, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(corpus_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.as_text(F.col("base")), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan_licenses(corpus_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules for every page."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return urls.judge_urls(corpus_table(spark, folder, "pages"), rules)


def token_digests(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of ids and decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    return pieces.round_trip(corpus_table(spark, folder, "documents"), model_file)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and with the next document."""
    return fingerprints.compare_with_next(corpus_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near vectors and component of every embedding."""
    return lattice.near_vectors(corpus_table(spark, folder, "embeddings"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of bad quality, and verdict, of every document."""
    return quality.judge_quality(corpus_table(spark, folder, "documents"))


def labelled_languages(spark: SparkSession, folder: str, documents: DataFrame, most: int = LABELLED_AT_MOST) -> DataFrame:
    """Texts of reviewed documents (those in ``labels``) with their language as domain.

    Where ``labels`` has more than ``most`` ids, about that many are chosen by a seeded
    hash. So few are sent to all tasks, and texts are picked where they are read.
    """
    reviewed = corpus_table(spark, folder, "labels").select("doc_id").distinct()
    share = min(1.0, most / max(reviewed.count(), 1))
    chosen = reviewed.where(F.pmod(F.xxhash64(F.lit(0), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    labelled = documents.where("lang is not null").join(F.broadcast(chosen), "doc_id", "semi")
    return labelled.select("text", F.col("lang").alias("domain"))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document for the languages to reach their target weights."""
    documents = corpus_table(spark, folder, "documents")
    return mixing.mix(documents, labelled_languages(spark, folder, documents), LANGUAGE_WEIGHTS)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and near-duplicate group of every document."""
    return jaccard.similar_texts(corpus_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 400 bytes that occur more than once."""
    found = repeats.remove_repeats(corpus_table(spark, folder, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.withColumns({"kept_sha256": F.sha2("kept", 256), "text": text}).drop("kept")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit every benchmark item best."""
    return search.search(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that an earlier one holds, too."""
    found = lines.drop_shared_lines(corpus_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and whether the manifest still holds after some texts lost their capitals."""
    values = ("doc_id", "source", "lang", "n_chars", "text")
    digest = lambda text: manifest.row_digest(*[F.col(c) for c in values[:-1]], text)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    rows = corpus_table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"),
        F.col("lang").alias("tree_key"),
        digest(F.col("text")).alias("digest"),
        F.when(chosen, digest(F.translate("text", urls.UPPER, urls.LOWER))).alias("changed"),
    )
    siblings = F.transform("path", lambda step: F.concat(step["left"], step["right"]))
    return manifest.build_manifest(rows).select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"),
        (F.col("version_root") == F.col("root")).alias("verified"),
    )
