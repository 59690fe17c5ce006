"""Data-quality rules of the store, reported as rows instead of aborting a load.

Every check is one projection (rules become an array of broken rule names,
exploded into rows) or a pre-aggregated anti join, so each runs in a single
pass over its table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.values import key_text, parse_kwh
from gridspark.sources.schemas import (
    CUSTOMER_TYPES,
    EXPORT_REQUIRED,
    HEATING_TYPES,
    KVA_VALUES,
    MAX_LENGTHS,
    METER_TYPES,
    REQUIRED,
    SEGMENTS,
    STATUSES,
    VALID_ZONES,
)

# -- helpers -------------------------------------------------------------------


def any_true(predicates: Iterable[Column]) -> Column:
    """True when one of the predicates is (NULL counts as false)."""
    return reduce(or_, [F.coalesce(pred, F.lit(False)) for pred in predicates])


def broken(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose violation predicate is true (NULL counts as false).

    Names are only gathered for rows that break a rule, since nearly all rows break none.
    """
    names = F.array_compact(F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules]))
    return F.when(any_true(pred for _, pred in rules), names).otherwise(F.array().cast("array<string>"))


def not_in(c: str, values: Sequence) -> Column:
    """True when the value is missing or outside ``values``."""
    return F.col(c).isNull() | ~F.col(c).isin(*values)


def outside(c: str, values: Sequence) -> Column:
    """True when the value is present and outside ``values`` (a NULL passes)."""
    return F.col(c).isNotNull() & ~F.col(c).isin(*values)


def too_long(c: str, n: int) -> Column:
    return F.char_length(F.col(c)) > n


def conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys carried by more than one distinct row (``df`` already holds distinct rows)."""
    return df.groupBy(*keys).count().where("count > 1").select(*keys, F.lit(True).alias("_conflict"))


def flag_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_conflict``: the key is shared by different rows."""
    return df.join(conflicting_keys(df, keys), list(keys), "left").withColumn(
        "_conflict", F.coalesce(F.col("_conflict"), F.lit(False))
    )


# -- load rules ------------------------------------------------------------------


def customer_load_rules() -> list[tuple[str, Column]]:
    return [
        ("customer_id", F.col("customer_id").isNull() | too_long("customer_id", 10)),
        ("segment", not_in("segment", SEGMENTS)),
        ("town", F.col("town").isNull() | too_long("town", 50)),
        ("postal_code", F.col("postal_code").isNull() | too_long("postal_code", 10)),
        ("household_size", F.col("household_size").isNotNull() & ~F.col("household_size").between(1, 5)),
        ("duplicate_key", F.col("_conflict")),
    ]


def meter_load_rules() -> list[tuple[str, Column]]:
    """Needs ``_customer_known``: the meter's customer is stored."""
    return [
        ("meter_id", F.col("meter_id").isNull() | too_long("meter_id", 12)),
        ("customer_id", F.col("customer_id").isNull() | too_long("customer_id", 10)),
        ("unknown_customer", ~F.col("_customer_known")),
        ("zone", not_in("zone", VALID_ZONES)),
        ("customer_type", not_in("customer_type", CUSTOMER_TYPES)),
        ("kva", not_in("kva", KVA_VALUES)),
        ("heating_type", outside("heating_type", HEATING_TYPES)),
        ("meter_type", not_in("meter_type", METER_TYPES)),
        ("status", not_in("status", STATUSES)),
        ("duplicate_key", F.col("_conflict")),
    ]


def temperature_overflow(c: str) -> Column:
    """The temperature does not fit 4 digits with 1 decimal."""
    return F.col(c).isNotNull() & (F.abs(F.round(F.col(c).cast("double"), 1)) >= 1000)


def weather_load_rules() -> list[tuple[str, Column]]:
    """Needs ``hdd``: the day's heating degree-days, null if they don't fit their column."""
    return [
        ("hdd", F.col("hdd").isNull()),
        ("zone", not_in("zone", VALID_ZONES)),
        ("temp_order", F.col("temp_min") > F.col("temp_max")),
        ("temp_mean", temperature_overflow("temp_mean")),
        ("temp_min", temperature_overflow("temp_min")),
        ("temp_max", temperature_overflow("temp_max")),
    ]


def reading_load_rules() -> list[tuple[str, Column]]:
    """Needs ``_meter_known``: the reading's meter is stored."""
    return [
        ("meter_id", F.col("meter_id").isNull() | too_long("meter_id", 12)),
        ("unknown_meter", ~F.col("_meter_known")),
        ("zone", outside("zone", VALID_ZONES)),
        ("kwh", F.col("kwh") > 999999.99),
    ]


# -- reports -----------------------------------------------------------------------


def _violations(df: DataFrame, table: str, row_id: Column, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """Rows (table, row_id, rule, value) for each check whose predicate is true."""
    items = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(pred, F.lit(False)), F.struct(F.lit(name).alias("rule"), value.cast("string").alias("value")))
                for name, pred, value in checks
            ]
        )
    )
    return (
        df.where(any_true(pred for _, pred, _ in checks))
        .select(row_id.alias("row_id"), F.explode(items).alias("v"))
        .select(F.lit(table).alias("table"), "row_id", "v.rule", "v.value")
    )


def rule_violations(customers: DataFrame, meters: DataFrame, weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Every business-rule violation, one row per (table, row, rule); a NULL value passes.

    ``customers``, ``meters`` and ``weather`` as delivered (identical repeats are
    counted once); ``readings`` cleaned.
    """
    def in_set(c: str, values: Sequence) -> tuple[str, Column, Column]:
        return (c, outside(c, values), F.col(c))

    c = _violations(
        customers.distinct(),
        "customers",
        F.col("customer_id"),
        [in_set("segment", SEGMENTS), ("household_size", ~F.col("household_size").between(1, 5), F.col("household_size"))],
    )
    m = _violations(
        meters.distinct(),
        "meters",
        F.col("meter_id"),
        [
            in_set("zone", VALID_ZONES),
            in_set("customer_type", CUSTOMER_TYPES),
            in_set("kva", KVA_VALUES),
            in_set("heating_type", HEATING_TYPES),
            in_set("meter_type", METER_TYPES),
            in_set("status", STATUSES),
        ],
    )
    w = _violations(
        weather.distinct(),
        "weather",
        F.col("seq").cast("string"),
        [
            in_set("zone", VALID_ZONES),
            (
                "temp_order",
                F.col("temp_min") > F.col("temp_max"),
                F.concat(F.col("temp_min").cast("string"), F.lit(">"), F.col("temp_max").cast("string")),
            ),
        ],
    )
    r = _violations(
        readings,
        "readings",
        key_text("meter_id", "date"),
        [in_set("zone", VALID_ZONES), ("kwh", F.col("kwh") < 0, F.col("kwh"))],
    )
    return c.unionByName(m).unionByName(w).unionByName(r)


def _schema_checks(df: DataFrame, table: str, row_id: Column, overflow: list[tuple[str, Column]]) -> DataFrame:
    checks: list[tuple[str, str, Column]] = []
    for c in REQUIRED[table]:
        checks.append((c, "null", F.col(c).isNull()))
    for c, n in MAX_LENGTHS[table].items():
        checks.append((c, "too_long", too_long(c, n)))
    for c, pred in overflow:
        checks.append((c, "overflow", pred))
    items = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(pred, F.lit(False)), F.struct(F.lit(c).alias("column"), F.lit(p).alias("problem")))
                for c, p, pred in checks
            ]
        )
    )
    found = df.where(any_true(pred for _, _, pred in checks)).select(row_id.alias("row_id"), F.explode(items).alias("v"))
    return found.select(F.lit(table).alias("table"), "row_id", "v.column", "v.problem")


def schema_violations(customers: DataFrame, meters: DataFrame, weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Missing required fields, over-long text and decimal overflow, one row per problem."""
    c = _schema_checks(customers.distinct(), "customers", F.col("customer_id"), [])
    m = _schema_checks(meters.distinct(), "meters", F.col("meter_id"), [])
    w = _schema_checks(
        weather.distinct(),
        "weather",
        F.col("seq").cast("string"),
        [(t, temperature_overflow(t)) for t in ("temp_mean", "temp_min", "temp_max")],
    )
    r = _schema_checks(
        readings,
        "readings",
        key_text("meter_id", "date"),
        [("kwh", F.col("kwh").isNotNull() & (F.abs(F.round(F.col("kwh"), 2)) >= 1000000))],
    )
    return c.unionByName(m).unionByName(w).unionByName(r)


def duplicate_keys_of(df: DataFrame, table: str, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Keys carried by more than one row, with the number of rows and of differing versions.

    Two aggregations, each combined map side: first per (key, version), then per key.
    """
    others = [c for c in df.columns if c not in keys and c not in ignore]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    keyed = df.where(present)
    per_version = keyed.groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_version.groupBy(*keys).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return per_key.where("n_rows > 1").select(
        F.lit(table).alias("table"), key_text(*keys).alias("key_value"), "n_rows", "n_versions"
    )


def duplicate_keys(customers: DataFrame, meters: DataFrame, weather: DataFrame, daily_readings: DataFrame) -> DataFrame:
    """Primary keys delivered more than once in the four core tables."""
    return (
        duplicate_keys_of(customers, "customers", ["customer_id"])
        .unionByName(duplicate_keys_of(meters, "meters", ["meter_id"]))
        .unionByName(duplicate_keys_of(weather, "weather", ["date", "zone"], ignore=["seq"]))
        .unionByName(duplicate_keys_of(daily_readings, "daily_readings", ["meter_id", "date"], ignore=["seq", "delivered_on"]))
    )


def orphans(child: DataFrame, name: str, ref: str, parent: DataFrame, key: str) -> DataFrame:
    """References of ``child.ref`` with no ``parent.key``; children are counted before the anti join."""
    counts = child.where(F.col(ref).isNotNull()).groupBy(ref).agg(F.count(F.lit(1)).alias("n_rows"))
    parents = parent.select(F.col(key).alias(ref)).where(F.col(ref).isNotNull()).distinct()
    return counts.join(parents, ref, "left_anti").select(F.lit(name).alias("child"), F.col(ref).alias("missing"), "n_rows")


def orphan_references(customers: DataFrame, meters: DataFrame, daily_readings: DataFrame,
                      hourly_readings: DataFrame, fraud_cases: DataFrame) -> DataFrame:
    """Meters without their customer and readings, hourly readings or fraud cases without their meter."""
    return (
        orphans(meters, "meters", "customer_id", customers, "customer_id")
        .unionByName(orphans(daily_readings, "daily_readings", "meter_id", meters, "meter_id"))
        .unionByName(orphans(hourly_readings, "hourly_readings", "meter_id", meters, "meter_id"))
        .unionByName(orphans(fraud_cases, "fraud_cases", "meter_id", meters, "meter_id"))
    )


def _missing_fields(df: DataFrame, table: str, row_id: Column) -> DataFrame:
    fields = EXPORT_REQUIRED[table]
    items = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields]))
    return df.select(row_id.alias("row_id"), F.explode(items).alias("field")).select(
        F.lit(table).alias("table"), "row_id", "field"
    )


def export_contract_violations(customers: DataFrame, meters: DataFrame, weather: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored rows missing a field that the export contract requires."""
    return (
        _missing_fields(customers, "customers", F.col("customer_id"))
        .unionByName(_missing_fields(meters, "meters", F.col("meter_id")))
        .unionByName(_missing_fields(weather, "weather", key_text("date", "zone")))
        .unionByName(_missing_fields(readings, "readings", key_text("meter_id", "date")))
    )


def supply_periods(meters: DataFrame, terminations: DataFrame, period_start: dt.date, period_end: dt.date) -> DataFrame:
    """``first_day`` and ``last_day`` of supply of every meter within a period.

    Supply runs from installation to the day that the meter's latest log entry
    names; an entry without a day cancels the termination.
    """
    ends = terminations.groupBy("meter_id").agg(
        F.max(F.struct("termination_id", "last_supply_day")).getField("last_supply_day").alias("end")
    )
    return meters.join(ends, "meter_id", "left").select(
        "meter_id",
        F.greatest("installed_on", F.lit(period_start)).alias("first_day"),
        F.least("end", F.lit(period_end)).alias("last_day"),
    )


def daily_availability(
    spark: SparkSession, daily_readings: DataFrame, supply: DataFrame, period_start: dt.date, period_end: dt.date
) -> DataFrame:
    """Per day: meters expected to report, and how many did so by the next day, later or never.

    Expected meters are counted by events - one more on a meter's first day, one
    less after its last - and a running sum over the days, so no row per meter and
    day is made. Delivered rows of a meter and day are reduced to the first usable
    one before they are shuffled.
    """
    active = supply.where("first_day <= last_day")
    events = active.select(F.col("first_day").alias("date"), F.lit(1).alias("change")).unionByName(
        active.select(F.date_add("last_day", 1).alias("date"), F.lit(-1).alias("change"))
    )
    days = spark.range((period_end - period_start).days + 1).select(
        F.date_add(F.lit(period_start), F.col("id").cast("int")).alias("date")
    )
    # One row per day of the period, whatever the size of the fleet.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = events.groupBy("date").agg(F.sum("change").alias("change"))
    expected = days.join(changes, "date", "left").select(
        "date", F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("n_expected")
    )
    usable = (
        daily_readings.where(parse_kwh("kwh").isNotNull())
        .groupBy("meter_id", "date")
        .agg(F.min("delivered_on").alias("delivered_on"))
        .join(active, "meter_id")
        .where(F.col("date").between(F.col("first_day"), F.col("last_day")))
    )
    in_time = F.col("delivered_on") <= F.date_add("date", 1)
    arrived = usable.groupBy("date").agg(F.count_if(in_time).alias("in_time"), F.count("*").alias("arrived"))
    n_next_day, n_arrived = (F.coalesce(c, F.lit(0)) for c in ("in_time", "arrived"))
    return expected.join(arrived, "date", "left").select(
        "date",
        "n_expected",
        n_next_day.alias("n_next_day"),
        (n_arrived - n_next_day).alias("n_late"),
        (F.col("n_expected") - n_arrived).alias("n_missing"),
        F.try_divide(n_next_day, F.col("n_expected")).alias("share_next_day"),
    )


def meter_expected_days(
    meters: DataFrame, readings: DataFrame, terminations: DataFrame, period_start: dt.date, period_end: dt.date
) -> DataFrame:
    """Days that every meter should have reported in a period, beside the days stored.

    Meters without readings are listed too.
    """
    supply = supply_periods(meters, terminations, period_start, period_end)
    expected = F.greatest(F.date_diff("last_day", "first_day") + 1, F.lit(0)).cast("long")
    return (
        supply.join(readings.select("meter_id", "date"), "meter_id", "left")
        .groupBy("meter_id", "first_day", "last_day")
        .agg(F.count_if(F.col("date").between(F.col("first_day"), F.col("last_day"))).alias("stored_days"), F.count("date").alias("n"))
        .withColumn("expected_days", expected)
        .select(
            "meter_id", "first_day", "last_day", "expected_days", "stored_days",
            (F.col("expected_days") - F.col("stored_days")).alias("missing_days"),
            (F.col("n") - F.col("stored_days")).alias("outside_days"),
            F.try_divide("stored_days", "expected_days").alias("stored_share"),
        )
    )


def meter_completeness(readings: DataFrame) -> DataFrame:
    """Per meter: first and last stored day, days stored, days missing in between, and the stored share.

    One aggregation per meter (combined map side); a silent stretch shows up
    as missing days before a fraud or vacancy is suspected.
    """
    per_meter = readings.where(F.col("meter_id").isNotNull()).groupBy("meter_id").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count_distinct("date").alias("days_stored"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return per_meter.select(
        "meter_id",
        "first_day",
        "last_day",
        "days_stored",
        (span - F.col("days_stored")).cast("long").alias("days_missing"),
        (F.col("days_stored") / span).alias("stored_share"),
    )
