"""Small file-system helpers over the Hadoop FileSystem API.

They work for any path scheme the cluster is configured for (local files,
HDFS, object stores), which plain ``os`` calls would not.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it if present."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder; none if it doesn't exist."""
    fs, hpath = _fs_and_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def file_signature(spark: SparkSession, path: str) -> str:
    """Length and modification time of a file or of every file below a folder."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return f"{path}:absent"
    parts = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join(sorted(parts))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one Parquet data file."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False
