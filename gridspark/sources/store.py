"""The Parquet store of loaded tables.

Layout under ``root``::

    customers/ meters/ weather/                     dimension tables
    readings/version=V/month_start=YYYY-MM-01/      daily readings, one folder per month
    quarantine/<table>/                              rejected rows with the names of the rules they broke
    _reports/                                        what every load did to every table
    _manifests/<number>.json                         versions in force, one file per rewrite
    archive/<version>/                               monthly totals of readings past their retention date
    _staging/<table>/<run>/                          classified rows of a load, before the append

A store outlives the deliveries that filled it: any later run that opens the same
``root`` continues it. Appends are insert-only and keyed; a rerun of a load compares
with what is stored and appends nothing twice.

A rewrite (a cascading delete, corrected values) writes new versions of what it
touches - whole tables, or single months of readings - and switches to them with
one small manifest file, so readers see all of them or none. Manifests are never
changed: the newest complete one counts, so a job that stops while it writes one
leaves the previous version in force.
"""

from __future__ import annotations

import json
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.sources import fs
from gridspark.sources.schemas import READING_DETAILS, STORED

PARTITION_COLUMN = "month_start"
TABLES = ("customers", "meters", "weather", "readings")


def stored_schema(table: str) -> T.StructType:
    schema = STORED[table]
    if table == "readings":
        return T.StructType(schema.fields + [T.StructField(PARTITION_COLUMN, T.DateType(), True)])
    return schema


class Versioned:
    """A folder whose numbered manifests say which versions of its data are in force."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> dict:
        for name in sorted(fs.names(self.spark, f"{self.root}/_manifests"), reverse=True):
            try:
                return json.loads(fs.read_text(self.spark, f"{self.root}/_manifests/{name}") or "")
            except json.JSONDecodeError:
                continue
        return {}

    def _switch(self, manifest: dict) -> None:
        number = 1 + max([int(n.split(".")[0]) for n in fs.names(self.spark, f"{self.root}/_manifests")], default=0)
        fs.write_text(self.spark, f"{self.root}/_manifests/{number:012d}.json", json.dumps(manifest))


class MonthlyTable(Versioned):
    """A derived table with one folder per month, of which some can be replaced at once.

    Beside each month stand notes of the writer's, such as what the month was made from.
    """

    def notes(self) -> dict[str, dict]:
        """Notes by month start (as ISO text) for every month ever written."""
        return self._manifest().get("months", {})

    def read(self, months: list[str] | None = None) -> DataFrame | None:
        """The table or some of its months; None if nothing is stored for them."""
        chosen = {m: n["version"] for m, n in self.notes().items() if months is None or m in months}
        paths = [f"{self.root}/version={v}/{PARTITION_COLUMN}={m}" for m, v in sorted(chosen.items())]
        paths = [path for path in paths if fs.exists(self.spark, path)]
        return self.spark.read.parquet(*paths) if paths else None

    def replace(self, rows: DataFrame | None, notes: dict[str, dict]) -> None:
        """Write ``rows`` as all there is for their months and switch to them, with the notes of all months given.

        Months that have notes but no rows keep what is stored if the notes name its version.
        """
        version = uuid.uuid4().hex[:12]
        if rows is not None:
            partitioned = rows.withColumn(PARTITION_COLUMN, F.trunc("date", "month")).hint("rebalance", PARTITION_COLUMN)
            partitioned.write.partitionBy(PARTITION_COLUMN).parquet(f"{self.root}/version={version}")
        newer = {m: {"version": version} | n for m, n in notes.items()}
        self._switch({"months": self.notes() | newer})


class Store(Versioned):
    """A folder of insert-only Parquet tables."""

    # -- versions ------------------------------------------------------------
    def _reading_versions(self) -> tuple[str, dict[str, str]]:
        """Version of the readings, and of the months that were rewritten since."""
        entry = self._manifest().get("readings", {})
        return entry.get("version", "0"), entry.get("months", {})

    def _reading_folders(self) -> list[str]:
        version, months = self._reading_versions()
        base = f"{self.root}/readings/version={version}"
        if not months:
            return [base] if fs.names(self.spark, base) else []
        folder = lambda m: f"{PARTITION_COLUMN}={m}"
        kept = [f"{base}/{n}" for n in fs.names(self.spark, base) if n.split("=")[-1] not in months and "=" in n]
        newer = [f"{self.root}/readings/version={v}/{folder(m)}" for m, v in sorted(months.items())]
        return kept + [path for path in newer if fs.exists(self.spark, path)]

    def month_files(self) -> dict[str, list[str]]:
        """Names of the files that hold each month's readings; any load or rewrite changes them."""
        version, months = self._reading_versions()
        stored = [n.split("=")[-1] for n in fs.names(self.spark, f"{self.root}/readings/version={version}") if "=" in n]
        of_month = dict.fromkeys(stored, version) | months
        files = {
            m: [n for n in fs.names(self.spark, f"{self.root}/readings/version={v}/{PARTITION_COLUMN}={m}") if n.endswith(".parquet")]
            for m, v in of_month.items()
        }
        return {m: sorted(names) for m, names in files.items() if names}

    # -- reads ---------------------------------------------------------------
    def read(self, table: str, with_partition: bool = False, details: bool = False) -> DataFrame:
        """The stored table (empty with its schema when nothing is stored yet).

        Readings come with their month, and with ``imputed`` and ``load``, on request.
        """
        schema = stored_schema(table)
        reader = self.spark.read
        if table == "readings":
            schema = T.StructType(schema.fields + READING_DETAILS.fields)
            paths = self._reading_folders()
            reader = reader.option("basePath", f"{self.root}/readings")
        else:
            path = f"{self.root}/{self._manifest().get(table, table)}"
            paths = [path] if fs.has_data(self.spark, path) else []
        df = reader.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        columns = [f.name for f in STORED[table].fields]
        if table == "readings":
            columns += [f.name for f in READING_DETAILS.fields] * details + [PARTITION_COLUMN] * with_partition
        return df.select(*columns)

    def readings_in_months(self, months: list) -> DataFrame:
        """Stored readings restricted to the given month starts (partition pruning)."""
        df = self.read("readings", with_partition=True)
        return df.where(F.col(PARTITION_COLUMN).isin(months)) if months else df.limit(0)

    # -- writes --------------------------------------------------------------
    def append(self, table: str, df: DataFrame) -> None:
        """Append rows already checked against the stored keys."""
        if table == "readings":
            self._write_readings(df, *self._reading_versions())
        else:
            df.select(*_typed(STORED[table])).write.mode("append").parquet(
                f"{self.root}/{self._manifest().get(table, table)}"
            )

    def _write_readings(self, df: DataFrame, version: str, months: dict[str, str]) -> None:
        """Add readings to the version that is in force for their month."""
        details = [
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in READING_DETAILS.fields
        ]
        out = df.select(*_typed(STORED["readings"]), *details).withColumn(PARTITION_COLUMN, F.trunc("date", "month"))
        of_month = F.lit(version)
        for month, newer in months.items():
            of_month = F.when(F.col(PARTITION_COLUMN) == F.lit(date.fromisoformat(month)), newer).otherwise(of_month)
        (
            out.withColumn("version", of_month)
            .hint("rebalance", PARTITION_COLUMN)
            .sortWithinPartitions("version", PARTITION_COLUMN, "zone", "date", "meter_id")
            .write.mode("append")
            .partitionBy("version", PARTITION_COLUMN)
            .parquet(f"{self.root}/readings")
        )

    def quarantine(self, table: str, rejected: DataFrame, run_id: str) -> None:
        """Keep rejected rows with their rule names for inspection."""
        rejected.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{self.root}/quarantine/{table}")

    def read_quarantine(self, table: str) -> DataFrame | None:
        path = f"{self.root}/quarantine/{table}"
        return self.spark.read.parquet(path) if fs.has_data(self.spark, path) else None

    def staging_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/_staging/{table}/{run_id}"

    def replace_tables(self, new_tables: dict[str, DataFrame]) -> None:
        """Write new versions of several tables, then switch to all of them at once."""
        version = uuid.uuid4().hex[:12]
        manifest = self._manifest()
        for table, df in new_tables.items():
            if table == "readings":
                self._write_readings(df, version, {})
                manifest[table] = {"version": version}
            else:
                manifest[table] = f"{table}@{version}"
                df.select(*_typed(STORED[table])).write.parquet(f"{self.root}/{manifest[table]}")
        self._switch(manifest)

    def replace_months(self, months: list[date], readings: DataFrame) -> None:
        """Write ``readings`` as all that is stored for these months, then switch to them at once.

        Other months are neither read nor written.
        """
        version = uuid.uuid4().hex[:12]
        self._write_readings(readings, version, {})
        manifest = self._manifest()
        entry = manifest.get("readings", {"version": "0"})
        newer = {m.isoformat(): version for m in months}
        manifest["readings"] = entry | {"months": entry.get("months", {}) | newer}
        self._switch(manifest)

    # -- retention -----------------------------------------------------------
    def keep_from(self) -> date | None:
        """First day of which daily readings are kept; None if they never expire."""
        kept = self._manifest().get("keep_from")
        return date.fromisoformat(kept) if kept else None

    def archive(self, totals: DataFrame, keep_from: date) -> DataFrame:
        """Let monthly ``totals`` take the place of all readings before ``keep_from``; returns them.

        One manifest takes the readings out and the totals in, so no energy is lost or
        doubled if the job stops midway.
        """
        version = uuid.uuid4().hex[:12]
        expired = [m for m in self.month_files() if date.fromisoformat(m) < keep_from]
        manifest = self._manifest() | {"keep_from": max(keep_from, self.keep_from() or keep_from).isoformat()}
        if expired:
            totals.write.parquet(f"{self.root}/archive/{version}")
            entry = manifest.get("readings", {"version": "0"})
            gone = dict.fromkeys(expired, version)
            manifest["readings"] = entry | {"months": entry.get("months", {}) | gone}
            manifest["archive"] = [*manifest.get("archive", []), version]
        self._switch(manifest)
        return self.spark.read.parquet(f"{self.root}/archive/{version}") if expired else totals.limit(0)

    def read_archive(self) -> DataFrame | None:
        """Monthly totals of all readings archived so far; None before the first."""
        paths = [f"{self.root}/archive/{version}" for version in self._manifest().get("archive", [])]
        return self.spark.read.parquet(*paths) if paths else None

    # -- loads ---------------------------------------------------------------
    def next_load(self) -> int:
        """Number of the load that comes after those reported so far, from 1."""
        path = f"{self.root}/_reports"
        done = self.spark.read.parquet(path).agg(F.max("load")).first()[0] if fs.has_data(self.spark, path) else None
        return (done or 0) + 1

    def add_report(self, report: DataFrame, load: int) -> None:
        report.coalesce(1).withColumn("load", F.lit(load)).write.mode("append").parquet(f"{self.root}/_reports")

    def reports(self) -> DataFrame:
        """What every load so far did to every table, with the load's number."""
        return self.spark.read.parquet(f"{self.root}/_reports")


def _typed(schema: T.StructType) -> list:
    return [F.col(f.name).cast(f.dataType) for f in schema.fields]
