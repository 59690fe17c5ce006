"""Preparation of a training corpus, from raw documents to token ids.

Every stage takes the session, the documents that the stage before left, and
the folder of corpus tables. All but the last return documents with the same
columns; ``run`` writes each result and reads it again for the next stage, so
that a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import jaccard, jobs, mixing, pieces, quality, secret_scan
from gridspark.session import ship_package, work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects; those without text or words stay."""
    ship_package(spark)
    return quality.good_texts(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps, of each group of near-duplicates, the document with the smallest id.

    Rows that share an id stay or go together; rows without an id stay.
    """
    ship_package(spark)
    others = jaccard.similar_texts(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mask; no document is dropped. A null text stays null, and so does its length."""
    masked = secret_scan.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of languages that fall short of their target weight; each stays at least once.

    One without text or words counts as an average of the labelled documents.
    """
    ship_package(spark)
    labelled = jobs.labelled_languages(spark, sf_dir, docs)
    mixed = mixing.mix(docs, labelled, jobs.LANGUAGE_WEIGHTS, least_rate=1.0)
    more = mixed.where("copies > 1").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    more = more.select(F.col("doc_id").alias("repeated"), F.sequence(F.lit(1), "copies").alias("times"))
    joined = docs.alias("docs").join(more.alias("more"), F.col("docs.doc_id") == F.col("more.repeated"), "left")
    # One row per copy; the copies' numbers get no name that a column of the documents could have.
    each = F.explode(F.coalesce("more.times", F.array(F.lit(1))))
    return joined.select("docs.*", each.alias(uuid.uuid4().hex)).select(*[f"`{c}`" for c in docs.columns])


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as packed unsigned 32-bit integers, and their number.

    A null text counts as empty: it has the ids of begin and end only.
    """
    ship_package(spark)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL_NAME)
    ids = pieces.encode_texts(docs, model_file)
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("mixing", mix_languages),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; results lie in the session's shared working folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
