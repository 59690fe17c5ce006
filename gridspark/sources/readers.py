"""Readers of delivered tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.sources.schemas import DELIVERED


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet; with a schema, columns are read under the declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, date_format: str = "yyyy-MM-dd",
             timestamp_format: str = "yyyy-MM-dd HH:mm[:ss]") -> DataFrame:
    """Read comma-separated files with a header; empty fields, quoted or not, are missing.

    Quoted text may hold commas, line breaks and doubled quotes; white space
    around text is kept. Dirty numeric text (such as delivered energy) must be
    declared as a string column and parsed by the cleaning operators. As rows may
    span lines, one task reads a whole file: large deliveries come in many files.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("dateFormat", date_format)
        .option("timestampNTZFormat", timestamp_format)
        .csv(path)
    )
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.nullif(c, F.lit("")) for c in text})


def delivered(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A delivered table ``table`` from ``folder`` (``<folder>/<table>.parquet`` or ``.csv``)."""
    schema = DELIVERED[table]
    if fmt == "csv":
        return csv_scan(spark, f"{folder}/{table}.csv", schema)
    return parquet_scan(spark, f"{folder}/{table}.parquet", schema)
