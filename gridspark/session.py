"""Session settings and the shared working folder.

Jobs write intermediate and output tables under a working folder derived from
the cluster's shared checkpoint folder (``spark.checkpoint.dir``). Only when
the session names none (a local run or a test) is a private folder created and
registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "gridspark"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "gridspark", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_PRIVATE: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session that has none gets a private one.

    On a cluster every executor would write to its own disk, so there it must be set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app = spark.sparkContext.applicationId
    if app not in _PRIVATE:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            _PRIVATE[app] = current.rstrip("/")
        else:
            if spark.sparkContext.master.split("[")[0] != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            local = tempfile.mkdtemp(prefix="gridspark-ckpt-")
            spark.sparkContext.setCheckpointDir(local)
            _PRIVATE[app] = local
    return _PRIVATE[app]


def work_dir(spark: SparkSession) -> str:
    """Folder under the checkpoint folder where jobs keep stores and outputs."""
    return f"{checkpoint_dir(spark)}/{WORK_SUBDIR}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Operators that run Python on executors (grouped and batched pandas
    functions) need the package there. On a cluster it is normally shipped
    with ``--py-files``; when the checkpoint folder is a local path, a zip of
    the package is written there and added with ``addPyFile``.
    """
    import os
    import zipfile
    from pathlib import Path

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    folder = checkpoint_dir(spark)
    if "://" in folder and not folder.startswith("file:"):
        _SHIPPED.add(app)
        return
    local = folder.removeprefix("file:")
    package = Path(__file__).resolve().parent
    os.makedirs(local, exist_ok=True)
    target = os.path.join(local, f"gridspark-{app}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in package.rglob("*.py"):
            zf.write(path, path.relative_to(package.parent).as_posix())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a large intermediate feeds several branches of a plan, so it is
    computed once, and where lineage should be cut so that a lost executor
    does not force recomputation from the sources.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)
