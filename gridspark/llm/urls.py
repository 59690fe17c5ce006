"""URL filter: rules for hosts and paths looked up by hashed URL expressions.

Every URL is expanded into the expressions a rule could be written for: its
host and the parent domains, each with every leading directory of its path. A
short prefix of the expression's SHA-256 finds candidate rules by an equality
join; the full digest then confirms them and the longest fitting rule decides.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hex digits of the digest that the join compares.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """Lower-case host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    rest = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def directory(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"^(?s:.*)/", 0)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Verdict for every URL: that of the longest rule that fits it, else ``default``.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains where the URL's path starts with the rule's; of equally long
    rules the one with the longer host, then ``block``, wins. Returns one row
    per input row: id, host, path, rule (host and path joined, null when none
    fits) and verdict. A null URL, or one without ``://``, has an empty host and
    path. Other columns of ``pages`` are not read.
    """
    rules = rules.select(
        F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        F.coalesce("verdict", F.lit(default)).alias("rule_verdict"),
    )
    labels, depth = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split(directory(F.col("rule_path")), "/")))
    ).first()
    keyed = rules.withColumn("digest", F.sha2(F.concat("rule_host", directory(F.col("rule_path"))), 256)).withColumn(
        "prefix", F.substring("digest", 1, PREFIX_DIGITS)
    )

    urls = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias(id_column),
        host_of(F.col(url_column)).alias("host"),
        path_of(F.col(url_column)).alias("path"),
    )
    parts, folders = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels or 1))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(1), F.least(F.size(folders), F.lit(depth or 1))),
        lambda n: F.array_join(F.concat(F.slice(folders, 1, n - 1), F.array(F.lit(""))), "/"),
    )
    expressions = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.sha2(F.concat(h, p), 256))))
    expanded = urls.withColumn("expression", F.explode(F.array_distinct(expressions))).withColumn(
        "prefix", F.substring("expression", 1, PREFIX_DIGITS)
    )
    fits = (F.col("expression") == F.col("digest")) & F.col("path").startswith(F.col("rule_path"))
    best = F.max(
        F.when(
            fits,
            F.struct(
                (F.length("rule_host") + F.length("rule_path")).alias("length"),
                F.length("rule_host").alias("host_length"),
                F.col("rule_verdict").alias("verdict"),
                F.concat("rule_host", "rule_path").alias("rule"),
            ),
        )
    )
    return (
        expanded.join(keyed, "prefix", "left")
        .groupBy("row", id_column, "host", "path")
        .agg(best.alias("best"))
        .select(
            id_column,
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
