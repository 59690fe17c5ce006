"""Writers for derived tables and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows of a comma-separated file at most: its reader takes each file whole in one task.
CSV_ROWS_PER_FILE = 1_000_000


def parquet_sink(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a derived Parquet table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite a comma-separated export with a header line per file.

    Text is written as it is, white space included; quotes in it are doubled.
    """
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"')
    writer = writer.option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def json_sink(df: DataFrame, path: str) -> None:
    """Overwrite a JSON-lines export; null fields are written as explicit nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", False).option("dateFormat", "yyyy-MM-dd").json(path)


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written rows, cutting the lineage."""
    parquet_sink(df, path)
    return spark.read.parquet(path)
