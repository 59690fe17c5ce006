"""Everything about one subject in one record: for a customer's request, and for a fraud reviewer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.marts import sized_broadcast
from gridspark.operators.stats import exact_mean
from gridspark.session import materialize


def _sorted_list(columns: list[str]) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _or_empty(rows: DataFrame, lists: dict[str, DataFrame], key: str) -> DataFrame:
    """Join one list per key and name; a key without rows gets an empty list."""
    for name, part in lists.items():
        kind = part.schema[name].dataType
        rows = rows.join(part, key, "left").withColumn(name, F.coalesce(name, F.array().cast(kind)))
    return rows


def customer_records(customers: DataFrame, meters: DataFrame, complaints: DataFrame, **by_meter: DataFrame) -> DataFrame:
    """One record per customer with lists of its meters, complaints and, by name, the given rows of its meters.

    Identical rows appear once and are reduced before they are collected, so a
    replayed history costs nothing. A list is sorted by its fields from left to
    right, nulls first, and is as long as what is held on the customer.
    """
    owners = sized_broadcast(meters.join(customers, "customer_id", "left_semi").select("meter_id", F.col("customer_id").alias("owner")))

    def of_owner(rows: DataFrame, name: str) -> DataFrame:
        columns = rows.columns
        owned = rows.distinct().join(owners, "meter_id")
        return owned.groupBy(F.col("owner").alias("customer_id")).agg(_sorted_list(columns).alias(name))

    complaint_columns = [c for c in complaints.columns if c != "customer_id"]
    own_complaints = complaints.distinct().join(customers.select("customer_id"), "customer_id", "left_semi")
    lists = {"meters": of_owner(meters.drop("customer_id"), "meters")}
    lists |= {name: of_owner(rows, name) for name, rows in by_meter.items()}
    lists["complaints"] = own_complaints.groupBy("customer_id").agg(_sorted_list(complaint_columns).alias("complaints"))
    return _or_empty(customers, lists, "customer_id")


def _middle_values(monthly: DataFrame) -> DataFrame:
    """Per customer type and month, the values from which the median without any one meter follows.

    Ranks come from a sort that spills to disk; only three or four values of a group are collected.
    """
    group = ["customer_type", "month"]
    sizes = monthly.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    ranks = monthly.withColumn("at", F.row_number().over(Window.partitionBy(*group).orderBy("mean_kwh")) - 1)
    first = F.floor((F.col("n") - 2) / 2)
    near = ranks.join(F.broadcast(sizes), group).where(F.col("at").between(first, F.floor((F.col("n") - 1) / 2) + 1))
    return near.groupBy(*group, "n").agg(F.sort_array(F.collect_list("mean_kwh")).alias("middle"))


def _median_of_others(own: Column) -> Column:
    """Median of a group without ``own``, from the group's ``middle`` values and its size ``n``."""
    left = lambda i: F.when(F.get("middle", F.lit(i)) < own, F.get("middle", F.lit(i))).otherwise(F.get("middle", F.lit(i + 1)))
    other = F.when(F.col("n") % 2 == 1, left(1)).otherwise(left(0))
    return F.when(F.col("n") > 1, (left(0) + other) / 2)


def suspect_files(suspects: DataFrame, readings: DataFrame, meters: DataFrame, terminations: DataFrame,
                  cases: DataFrame) -> DataFrame:
    """One file per suspect: its months beside its peers', its last day of supply and earlier cases.

    ``suspects`` is a short list with ``meter_id``; its columns come first. ``readings``
    carry ``imputed``. Readings are reduced to one row per meter and month once;
    a suspect is compared with the median of all other meters of its type.
    """
    of_type = sized_broadcast(meters.select("meter_id", "customer_type"))
    monthly = materialize(
        readings.groupBy("meter_id", F.trunc("date", "month").alias("month"))
        .agg(exact_mean("kwh").alias("mean_kwh"), F.count_if("imputed").alias("n_estimated"))
        .join(of_type, "meter_id")
    )
    chosen = sized_broadcast(suspects.select("meter_id"))
    own = monthly.join(chosen, "meter_id", "left_semi").join(
        F.broadcast(_middle_values(monthly)), ["customer_type", "month"], "left"
    )
    months = own.withColumn("peer_kwh", _median_of_others(F.col("mean_kwh"))).groupBy("meter_id").agg(
        _sorted_list(["month", "mean_kwh", "peer_kwh", "n_estimated"]).alias("months")
    )
    last = terminations.groupBy("meter_id").agg(
        F.max(F.struct("termination_id", "last_supply_day"))["last_supply_day"].alias("last_supply_day")
    )
    case_columns = ["detected_on", "fraud_type", "status"]
    past = cases.select("meter_id", *case_columns).distinct().join(chosen, "meter_id", "left_semi").groupBy("meter_id").agg(
        _sorted_list(case_columns).alias("past_cases")
    )
    files = _or_empty(suspects, {"months": months, "past_cases": past}, "meter_id").join(last, "meter_id", "left")
    return files.select(*suspects.columns, "months", "last_supply_day", "past_cases")
