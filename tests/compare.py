"""Row-set comparison of a Spark result with a DuckDB result, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("customers", "meters", "weather", "daily_readings", "hourly_readings", "incidents", "complaints", "fraud_cases",
          "terminations")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def compare_rows(spark_rows, spark_cols, duck_rows, duck_cols, rel=1e-7) -> list[str]:
    """Differences between two row sets (empty when they match)."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    s = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(s) != len(d):
        problems.append(f"row counts differ: spark {len(s)} vs duckdb {len(d)}")
        return problems
    for i, (a, b) in enumerate(zip(s, d)):
        for c, x, y in zip(spark_cols, a, b):
            if not _close(x, y, rel):
                problems.append(f"row {i} column {c}: spark {x!r} vs duckdb {y!r}")
                if len(problems) > 5:
                    return problems
    return problems
