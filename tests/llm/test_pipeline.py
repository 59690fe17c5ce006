"""The corpus pipeline on a small folder with nulls and repeated rows."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_good_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "ids", "n_tokens"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    good = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert good.columns == docs.columns
    assert labels.join(good, "doc_id", "anti").count() == 0
    masked = corpus_pipeline.mask_secrets(spark, good, folder)
    assert masked.count() == good.count() and masked.schema == docs.schema


def test_stages_keep_rows_without_id_and_repeat_rows_evenly(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.unionByName(docs.limit(5)).unionByName(docs.limit(3).selectExpr("cast(null as bigint) doc_id", *docs.columns[1:]))
    kept = corpus_pipeline.keep_one_of_similar(spark, odd, folder)
    assert kept.where("doc_id is null").count() == 3
    mixed = corpus_pipeline.mix_languages(spark, odd, folder)
    assert mixed.columns == docs.columns and mixed.where("doc_id is null").count() >= 3
    assert odd.select("doc_id").exceptAll(mixed.select("doc_id")).isEmpty()


def test_stages_with_odd_texts_clashing_columns_and_empty_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    r = random.Random(2)
    long = " ".join(f"w{r.randint(0, 10**6)}" for _ in range(100_000))
    made_up = spark.createDataFrame([(-1, None), (-2, ""), (-3, long)], "doc_id bigint, text string")
    names = ("copies", "time", "times", "row", "base", "spans", "id", "size", "rate", "component_id")
    odd = docs.unionByName(made_up, allowMissingColumns=True).withColumns({n: F.lit(n) for n in names})
    *stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in stages:
        result = stage(spark, odd, folder)
        assert result.columns == odd.columns and stage(spark, odd.limit(0), folder).count() == 0
        kept = {row.doc_id: row.text for row in result.where("doc_id < 0").select("doc_id", "text").collect()}
        assert kept[-1] is None and kept[-2] == "" and (name == "quality" or kept[-3] == long)
        assert result.where("copies = 'copies' and time = 'time' and row = 'row'").count() == result.count()
    tokens = {row.doc_id: row.n_tokens for row in encode(spark, odd, folder).where("doc_id < 0").collect()}
    assert tokens[-1] == tokens[-2] == 2 and tokens[-3] > 100_000
    assert encode(spark, odd.limit(0), folder).count() == 0
