"""Caller-supplied SELECT statements over the stored tables.

The stored tables are registered as temporary views named ``customers``,
``meters``, ``weather`` and ``readings``; statements run through Spark SQL
with named parameters (``:name``), so values are bound, never pasted into
the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.sources.store import Store

DEFAULT_STATEMENT = """
SELECT zone, trunc(date, 'MM') AS month, count(*) AS n_readings, sum(kwh) AS total_kwh
FROM readings
GROUP BY zone, trunc(date, 'MM')
"""

#: Plans that write or change something, by Spark's class names.
WRITES = ("Command", "ParsedStatement", "InsertIntoDir")


def check_select(spark: SparkSession, text: str) -> str:
    """The statement as given, if Spark's parser reads it as a single query that writes nothing."""
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(text)
    except Exception as error:
        raise ValueError(f"not a single valid statement: {error}") from error
    logical = "org.apache.spark.sql.catalyst.plans.logical."
    writes = [spark._jvm.java.lang.Class.forName(logical + name) for name in WRITES]
    pending = [plan]
    while pending:
        node = pending.pop()
        if any(kind.isInstance(node) for kind in writes):
            raise ValueError("only SELECT statements are allowed")
        children = node.children()
        pending += [children.apply(i) for i in range(children.size())]
    return text


def register_views(store: Store) -> None:
    for table in ("customers", "meters", "weather", "readings"):
        store.read(table).createOrReplaceTempView(table)


def run_select(spark: SparkSession, store: Store, text: str | None = None, params: dict | None = None) -> DataFrame:
    """Run a SELECT with named parameters over the store's tables."""
    if text is None:
        text = DEFAULT_STATEMENT
    check_select(spark, text)
    register_views(store)
    return spark.sql(text, args=params or {})
