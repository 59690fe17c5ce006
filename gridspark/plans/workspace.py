"""A working area for one folder of delivered tables.

Jobs that read "the store after the nightly ingest" share one store built
from the folder's delivered tables, and derived tables (the analytic table,
the fraud features, out-of-fold scores, ...) are written once as Parquet and
read back by the jobs downstream, as a data team would schedule them. Every
location is keyed by a fingerprint of the input files and of this library's
code, so a changed input or a new release never reuses stale results.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridspark.plans import ingest
from gridspark.session import work_dir
from gridspark.sources import fs, readers
from gridspark.sources.sinks import parquet_sink
from gridspark.sources.store import Store

INPUT_TABLES = (
    "customers",
    "meters",
    "weather",
    "daily_readings",
    "hourly_readings",
    "incidents",
    "complaints",
    "fraud_cases",
    "terminations",
)


@lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of this library's source files."""
    root = Path(__file__).resolve().parents[1]
    h = hashlib.sha256()
    for path in sorted(root.rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


class Workspace:
    """Delivered tables of ``folder`` plus the store and stages derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        signature = "|".join(fs.file_signature(spark, f"{self.folder}/{t}.parquet") for t in INPUT_TABLES)
        digest = hashlib.sha256(f"{self.folder}|{signature}|{code_version()}".encode()).hexdigest()[:16]
        self.root = f"{work_dir(spark)}/ws-{digest}"

    def delivered(self, table: str) -> DataFrame:
        return readers.delivered(self.spark, self.folder, table)

    def inputs(self) -> dict[str, DataFrame]:
        return {t: self.delivered(t) for t in ("customers", "meters", "weather", "daily_readings")}

    def store(self) -> Store:
        """The store after a nightly ingest of this folder into empty tables (built once)."""
        store, _ = self.build_store()
        return store

    def build_store(self) -> tuple[Store, DataFrame | None]:
        """The shared store and, when this call built it, the report of that ingest."""
        root = f"{self.root}/store"
        marker = f"{root}/_COMPLETE"
        store = Store(self.spark, root)
        report = None
        if not fs.exists(self.spark, marker):
            report = ingest.nightly_ingest(self.spark, store, self.inputs())
            fs.write_text(self.spark, marker, "complete")
        return store, report

    def fresh_store(self, label: str) -> Store:
        """A new, empty store for a job that must start from empty tables."""
        return Store(self.spark, f"{self.root}/runs/{label}-{uuid.uuid4().hex[:12]}")

    def stage_path(self, name: str) -> str:
        return f"{self.root}/stages/{name}"

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A derived table written once under this workspace and read back."""
        path = self.stage_path(name)
        if not fs.exists(self.spark, f"{path}/_SUCCESS"):
            parquet_sink(build(), path)
        return self.spark.read.parquet(path)

    def output(self, name: str) -> str:
        """Folder for a job's exported files."""
        return f"{self.root}/outputs/{name}"
