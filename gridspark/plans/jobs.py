"""Jobs over a folder of delivered tables, one function per report or load.

Each job takes a Spark session and the folder holding the delivered tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that read "the
store" use the store built by one nightly ingest of that folder into empty
tables (see :class:`gridspark.plans.workspace.Workspace`); jobs that must
start from empty tables build a fresh store of their own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import (
    alerts,
    dossiers,
    lookup,
    losses,
    marts,
    pseudonyms,
    quality,
    registers,
    reports,
    weather,
)
from gridspark.operators.cleaning import clean_readings_with_levels
from gridspark.operators.load_profile import zone_hourly_load as zone_load
from gridspark.plans import ingest
from gridspark.plans.workspace import Workspace
from gridspark.sources import readers
from gridspark.sources.schemas import STORED
from gridspark.sources.sinks import json_sink, parquet_sink, written
from gridspark.sources.store import Store

DEFAULT_YEARS = 2
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2025, 12, 31)
KEEP_FROM = dt.date(2025, 1, 1)
#: Filtered rows that are sorted for a page in one task at most.
TOP_ROWS = 10_000
log = logging.getLogger("gridspark.jobs")


# -- loading ---------------------------------------------------------------------


def cleaned_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered readings cleaned as one batch, with imputation levels; written once per folder."""
    ws = Workspace(spark, folder)
    return ws.stage("cleaned_batch", lambda: clean_readings_with_levels(ws.delivered("daily_readings")))


def clean_daily_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered daily readings cleaned as one batch: one imputed reading per meter and day."""
    return cleaned_batch(spark, folder).select("meter_id", "date", "kwh", "zone", "imputed")


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers appended by a first load into an empty store."""
    ws = Workspace(spark, folder)
    store = ws.fresh_store("load_customers")
    return ingest.load_customers(spark, store, ws.delivered("customers")).appended


def load_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Meters appended by a first load, after the customers were loaded."""
    ws = Workspace(spark, folder)
    store = ws.fresh_store("load_meters")
    ingest.load_customers(spark, store, ws.delivered("customers"))
    return ingest.load_meters(spark, store, ws.delivered("meters")).appended


def load_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather days appended by a first load into an empty store."""
    ws = Workspace(spark, folder)
    store = ws.fresh_store("load_weather")
    return ingest.load_weather(spark, store, ws.delivered("weather")).appended


def load_daily_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings appended by a first load, after customers and meters were loaded."""
    ws = Workspace(spark, folder)
    store = ws.fresh_store("load_daily_readings")
    ingest.load_customers(spark, store, ws.delivered("customers"))
    ingest.load_meters(spark, store, ws.delivered("meters"))
    return ingest.load_daily_readings(spark, store, ws.delivered("daily_readings")).appended


def nightly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load report of a nightly ingest of the folder into empty tables.

    The first run for a folder builds the store that the reports read; later
    runs load into a new, empty store of their own.
    """
    ws = Workspace(spark, folder)
    _, report = ws.build_store()
    if report is not None:
        return report
    return ingest.nightly_ingest(spark, ws.fresh_store("nightly_ingest"), ws.inputs())


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of loading all delivered readings as one batch into an empty reading store."""
    ws = Workspace(spark, folder)
    store = ws.fresh_store("ingest_audit")
    return ingest.ingest_audit(store, ws.delivered("daily_readings"), cleaned_batch(spark, folder))


def ingest_delivery(spark: SparkSession, folder: str, store_path: str, fmt: str = "csv") -> DataFrame:
    """Load one delivery folder into the lasting store at ``store_path`` and report per table.

    The store is created by the first delivery and continued by every later one,
    in this run or another: only new keys are added. ``fmt`` is ``csv`` or ``parquet``.
    """
    tables = ("customers", "meters", "weather", "daily_readings")
    inputs = {table: readers.delivered(spark, folder.rstrip("/"), table, fmt) for table in tables}
    return ingest.nightly_ingest(spark, Store(spark, store_path), inputs)


def apply_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Restate a copy of the stored readings with the values that later deliveries corrected."""
    ws = Workspace(spark, folder)
    copy = ws.fresh_store("late_corrections")
    copy.replace_tables({"readings": ws.store().read("readings", details=True)})
    return ingest.apply_late_corrections(spark, copy, ws.delivered("daily_readings"), f"{copy.root}/restated")


def archive_old_readings(spark: SparkSession, folder: str, keep_from: dt.date = KEEP_FROM) -> DataFrame:
    """Archive readings before ``keep_from`` as monthly totals, in a copy of the store; returns the totals."""
    ws = Workspace(spark, folder)
    copy = ws.fresh_store("archive")
    copy.replace_tables({"readings": ws.store().read("readings", details=True)})
    return ingest.archive_old_readings(copy, keep_from)


def ignored_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Later deliveries carrying another value for a meter and day already received."""
    from gridspark.operators.corrections import late_corrections

    return late_corrections(Workspace(spark, folder).delivered("daily_readings"))


def cascade_delete_customers(spark: SparkSession, folder: str, customer_ids: list[str] | None = None) -> DataFrame:
    """Remove customers with their meters and readings from a copy of the store.

    Without an explicit list, the customers of the two stored meters with the
    most readings are removed, so the job exercises all three tables.
    """
    ws = Workspace(spark, folder)
    shared = ws.store()
    copy = ws.fresh_store("cascade_delete")
    copy.replace_tables({t: shared.read(t, details=True) for t in ("customers", "meters", "weather", "readings")})
    if customer_ids is None:
        busiest = (
            copy.read("readings").groupBy("meter_id").count().orderBy(F.col("count").desc(), "meter_id").limit(2)
            .join(copy.read("meters"), "meter_id").select("customer_id")
        )
        customer_ids = [r[0] for r in busiest.collect()]
    return ingest.cascade_delete(spark, copy, customer_ids)


# -- quality -----------------------------------------------------------------------


def rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every business-rule violation in delivered customers, meters, weather and cleaned readings."""
    ws = Workspace(spark, folder)
    return quality.rule_violations(
        ws.delivered("customers"), ws.delivered("meters"), ws.delivered("weather"),
        clean_daily_readings(spark, folder),
    )


def schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required fields, over-long text and decimal overflow in the delivered tables."""
    ws = Workspace(spark, folder)
    return quality.schema_violations(
        ws.delivered("customers"), ws.delivered("meters"), ws.delivered("weather"),
        clean_daily_readings(spark, folder),
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary keys delivered more than once, with their number of rows and of differing versions."""
    ws = Workspace(spark, folder)
    return quality.duplicate_keys(
        ws.delivered("customers"), ws.delivered("meters"), ws.delivered("weather"), ws.delivered("daily_readings")
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """References to absent parents: meters without customer; readings, hourly readings and fraud cases without meter."""
    ws = Workspace(spark, folder)
    return quality.orphan_references(
        ws.delivered("customers"), ws.delivered("meters"), ws.delivered("daily_readings"),
        ws.delivered("hourly_readings"), ws.delivered("fraud_cases"),
    )


def meter_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored meter: days stored and days missing between its first and last stored reading."""
    return quality.meter_completeness(Workspace(spark, folder).store().read("readings"))


def meter_expected_days(
    spark: SparkSession, folder: str, period_start: dt.date = PERIOD_START, period_end: dt.date = PERIOD_END
) -> DataFrame:
    """Per stored meter: days expected from installation to termination beside the days stored."""
    ws = Workspace(spark, folder)
    store = ws.store()
    return quality.meter_expected_days(
        store.read("meters"), store.read("readings"), ws.delivered("terminations"), period_start, period_end
    )


def daily_data_availability(
    spark: SparkSession, folder: str, period_start: dt.date = PERIOD_START, period_end: dt.date = PERIOD_END
) -> DataFrame:
    """Per day: the share of expected readings that was usable by the next day."""
    ws = Workspace(spark, folder)
    supply = quality.supply_periods(ws.store().read("meters"), ws.delivered("terminations"), period_start, period_end)
    return quality.daily_availability(spark, ws.delivered("daily_readings"), supply, period_start, period_end)


def export_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows missing a field that the stricter export contract requires."""
    store = Workspace(spark, folder).store()
    return quality.export_contract_violations(
        store.read("customers"), store.read("meters"), store.read("weather"), store.read("readings")
    )


# -- lookups -------------------------------------------------------------------------


def _rejected_lookup(spark: SparkSession, table: str, error: ValueError) -> DataFrame:
    log.error("lookup on %s rejected: %s", table, error)
    return spark.createDataFrame([], STORED[table])


def readings_by_zone_dates(spark: SparkSession, folder: str, zone: str | None = None, start=None, end=None) -> DataFrame:
    """Stored readings for an optional zone and an optional inclusive date range.

    An unknown zone or a start after the end is logged as an error and gives no rows.
    """
    try:
        return lookup.stored_readings_by_zone_dates(Workspace(spark, folder).store(), zone, start, end)
    except ValueError as error:
        return _rejected_lookup(spark, "readings", error)


def weather_by_zone_dates(spark: SparkSession, folder: str, zone: str | None = None, start=None, end=None) -> DataFrame:
    """Stored weather rows for an optional zone and an optional inclusive date range.

    An unknown zone or a start after the end is logged as an error and gives no rows.
    """
    try:
        return lookup.filter_zone_dates(Workspace(spark, folder).store().read("weather"), zone, start, end)
    except ValueError as error:
        return _rejected_lookup(spark, "weather", error)


def _page_of_copy(spark: SparkSession, folder: str, name: str, rows: DataFrame, order: list[str], skip: int,
                  limit: int) -> DataFrame:
    """One page of ``rows``, cut from their copy with row positions (written once under ``name``)."""
    lookup.check_page(skip, limit)
    ws = Workspace(spark, folder)
    build = lambda: lookup.with_positions(rows, order, ws.output(f"sorted/{name}-{uuid.uuid4().hex}"))
    return lookup.page_of(ws.stage(f"positions_{name}", build), skip, limit)


def _stored_page(spark: SparkSession, folder: str, table: str, order: list[str], skip: int, limit: int) -> DataFrame:
    """One page of a whole stored table."""
    return _page_of_copy(spark, folder, table, Workspace(spark, folder).store().read(table), order, skip, limit)


def _filtered_page(spark: SparkSession, folder: str, table: str, rows: DataFrame, asked: tuple, order: list[str],
                   skip: int, limit: int) -> DataFrame:
    """One page of the rows found for ``asked``.

    The first pages are the top rows of one sort. Later ones would keep all rows before
    them in one task, so they come from a copy with row positions.
    """
    lookup.check_page(skip, limit)
    if skip + limit <= TOP_ROWS:
        return lookup.paginate(rows, order, skip, limit)
    key = hashlib.sha256("|".join(map(str, asked)).encode()).hexdigest()[:16]
    return _page_of_copy(spark, folder, f"{table}-{key}", rows, order, skip, limit)


def readings_page(spark: SparkSession, folder: str, zone: str | None = None, start=None, end=None,
                  skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of stored readings in (meter_id, date) order, with 1-based positions."""
    if zone is None and start is None and end is None:
        return _stored_page(spark, folder, "readings", ["meter_id", "date"], skip, limit)
    rows = readings_by_zone_dates(spark, folder, zone, start, end)
    return _filtered_page(spark, folder, "readings", rows, (zone, start, end), ["meter_id", "date"], skip, limit)


def global_reading_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total stored energy, mean per reading and number of stored readings."""
    return lookup.global_stats(Workspace(spark, folder).store().read("readings"))


def zone_reading_stats(spark: SparkSession, folder: str, zone: str | None = None) -> DataFrame:
    """Per valid zone: total and mean stored energy, the largest reading and its latest date."""
    return lookup.zone_stats(spark, Workspace(spark, folder).store().read("readings"), zone)


def zone_reading_stats_by_month(spark: SparkSession, folder: str, zone: str | None = None) -> DataFrame:
    """Per zone and month with stored readings: their number, total, mean, largest value and its latest date."""
    return lookup.zone_stats_by_month(Workspace(spark, folder).store().read("readings"), zone)


def customers_page(spark: SparkSession, folder: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of stored customers by customer_id, with 1-based positions."""
    return _stored_page(spark, folder, "customers", ["customer_id"], skip, limit)


def meters_page(spark: SparkSession, folder: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of stored meters by meter_id, with 1-based positions."""
    return _stored_page(spark, folder, "meters", ["meter_id"], skip, limit)


def weather_page(spark: SparkSession, folder: str, zone: str | None = None, start=None, end=None,
                 skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of stored weather by date and zone, with 1-based positions."""
    rows = weather_by_zone_dates(spark, folder, zone, start, end)
    return _filtered_page(spark, folder, "weather", rows, (zone, start, end), ["date", "zone"], skip, limit)


def export_readings_json(spark: SparkSession, folder: str, zone: str | None = None, start=None, end=None) -> DataFrame:
    """Write the stored readings of a zone and date range as JSON records and return them.

    An unknown zone or a start after the end is logged as an error and gives no rows.
    """
    ws = Workspace(spark, folder)
    rows = readings_by_zone_dates(spark, folder, zone, start, end)
    path = ws.output("readings_json")
    json_sink(rows, path)
    return spark.read.schema(rows.schema).option("dateFormat", "yyyy-MM-dd").json(path)


def sql_over_store(spark: SparkSession, folder: str, text: str | None = None, params: dict | None = None) -> DataFrame:
    """Run a SELECT with named parameters over the stored tables.

    Without a statement, reports the stored energy per zone and month.
    """
    from gridspark.plans.sql import run_select

    return run_select(spark, Workspace(spark, folder).store(), text, params)


# -- analytic table and reports -----------------------------------------------------


def measured_readings(ws: Workspace) -> DataFrame:
    """Stored readings whose energy was delivered, not imputed."""
    return ws.store().read("readings", details=True).where("not imputed").drop("imputed", "load")


def _analytic_of(ws: Workspace, readings: DataFrame | None = None) -> DataFrame:
    store = ws.store()
    readings = store.read("readings") if readings is None else readings
    return marts.analytic_table(readings, store.read("meters"), store.read("customers"),
                                store.read("weather"))


def analytic(spark: SparkSession, folder: str) -> DataFrame:
    """The analytic table that the reports read: the one last written by ``build_analytic_table``."""
    ws = Workspace(spark, folder)
    return ws.stage("analytic_table", lambda: _analytic_of(ws))


def build_analytic_table(spark: SparkSession, folder: str) -> DataFrame:
    """Join stored readings with meter, customer and weather attributes; overwrite the analytic table."""
    ws = Workspace(spark, folder)
    path = ws.stage_path("analytic_table")
    parquet_sink(_analytic_of(ws), path)
    return spark.read.parquet(path)


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reading per calendar month, all years pooled, aligned to months 1 to 12."""
    return reports.monthly_seasonality(spark, analytic(spark, folder))


def winter_summer_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage by which the winter monthly means exceed the summer ones."""
    return reports.winter_summer_uplift(monthly_seasonality(spark, folder))


def cold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Per heating type, correlation of daily total energy with daily mean degree-days."""
    return reports.cold_sensitivity(analytic(spark, folder))


def median_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median reading per customer type."""
    return reports.median_by_customer_type(analytic(spark, folder))


def median_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median reading per zone, ranked from highest."""
    return reports.median_by_zone(analytic(spark, folder))


def weekend_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Median residential reading on weekdays and on weekends."""
    return reports.weekend_effect(analytic(spark, folder))


def approx_median_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median reading per zone, within one percent of the middle rank."""
    return reports.approx_median_by(analytic(spark, folder), "zone")


def approx_median_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median reading per customer type, within one percent of the middle rank."""
    return reports.approx_median_by(analytic(spark, folder), "customer_type")


def demand_vs_degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily network demand in MWh beside the day's mean degree-days and season."""
    return reports.demand_vs_degree_days(analytic(spark, folder))


def hourly_load_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hourly energy per hour of day and customer type from the hourly sample."""
    ws = Workspace(spark, folder)
    return reports.hourly_load_curve(ws.delivered("hourly_readings"), analytic(spark, folder))


def peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The hour with the highest sum of the customer types' mean hourly curves."""
    return reports.peak_hour(hourly_load_curve(spark, folder))


def zone_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated MWh per zone, date and hour, from stored energy and the hourly sample."""
    ws = Workspace(spark, folder)
    store = ws.store()
    return zone_load(store.read("readings"), store.read("meters"), ws.delivered("hourly_readings"))


def early_drop_alerts(spark: SparkSession, folder: str, threshold: float = alerts.THRESHOLD) -> DataFrame:
    """Sudden falls of a meter's consumption against its peers, with the fraud case that followed."""
    ws = Workspace(spark, folder)
    return alerts.drop_alerts(measured_readings(ws), ws.store().read("meters"), ws.delivered("fraud_cases"), threshold)


def stuck_registers(spark: SparkSession, folder: str, least: int = registers.LEAST_READINGS) -> DataFrame:
    """Stretches of readings in which a meter showed the same energy every day, for field service to check."""
    ws = Workspace(spark, folder)
    return registers.stuck_registers(measured_readings(ws), ws.store().read("meters"), least)


def fraud_energy_loss(spark: SparkSession, folder: str, price: float = losses.PRICE) -> DataFrame:
    """Likely first day of each confirmed fraud, and the energy and money lost until it was detected."""
    ws = Workspace(spark, folder)
    return losses.fraud_energy_loss(measured_readings(ws), ws.store().read("meters"), ws.delivered("fraud_cases"), price)


def customer_data_access(spark: SparkSession, folder: str, customer_ids: list[str] | None = None) -> DataFrame:
    """Write one record per requested customer (all by default) with everything held on it, and return the records.

    Fraud cases and scores are left out; unknown and repeated ids add nothing.
    """
    ws = Workspace(spark, folder)
    store = ws.store()
    customers = store.read("customers")
    if customer_ids is not None:
        asked = spark.createDataFrame([(c,) for c in sorted(set(customer_ids))], "customer_id string")
        customers = customers.join(asked, "customer_id", "left_semi")
    records = dossiers.customer_records(
        customers, store.read("meters"), ws.delivered("complaints"), readings=store.read("readings"),
        hourly=ws.delivered("hourly_readings"), terminations=ws.delivered("terminations"),
    )
    return written(spark, records, ws.output(f"customer_records/{uuid.uuid4().hex}"))


def weather_adjusted_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter's mean daily energy per year, corrected to normal degree-days."""
    ws = Workspace(spark, folder)
    return weather.weather_adjusted_energy(_analytic_of(ws, measured_readings(ws)), ws.store().read("weather"))


def pseudonymised_export(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """Write the analytic table under pseudonyms, without customer details, and return it."""
    path = Workspace(spark, folder).output(f"pseudonymised/{uuid.uuid4().hex}")
    return written(spark, pseudonyms.pseudonymised(analytic(spark, folder), secret), path)


def incidents_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct network incidents per type, most frequent first."""
    return reports.incidents_by_type(Workspace(spark, folder).delivered("incidents"))


def incidents_per_year(spark: SparkSession, folder: str, years: int = DEFAULT_YEARS) -> DataFrame:
    """Distinct network incidents per year over the period, rounded down."""
    return reports.incidents_per_year(Workspace(spark, folder).delivered("incidents"), years)


def incident_impact_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and affected meters per zone and month beside the zone's demand."""
    ws = Workspace(spark, folder)
    return reports.incident_impact(ws.delivered("incidents"), ws.store().read("readings"))


def annual_energy_by_customer_type(spark: SparkSession, folder: str, years: int = DEFAULT_YEARS) -> DataFrame:
    """Energy delivered per year to each customer type, in GWh."""
    return reports.annual_energy_by(analytic(spark, folder), "customer_type", years)


def annual_energy_by_zone(spark: SparkSession, folder: str, years: int = DEFAULT_YEARS) -> DataFrame:
    """Energy delivered per year in each zone, in GWh."""
    return reports.annual_energy_by(analytic(spark, folder), "zone", years)


def monthly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Total MWh per calendar month summed over all years, aligned to months 1 to 12."""
    return reports.monthly_energy(spark, analytic(spark, folder))


def finance_kpis(spark: SparkSession, folder: str, years: int = DEFAULT_YEARS) -> DataFrame:
    """Annual GWh, industrial share of energy and number of fraud case records."""
    ws = Workspace(spark, folder)
    return reports.finance_kpis(analytic(spark, folder), ws.delivered("fraud_cases"), years)


def fraud_cases_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud case records per fraud type, most frequent first."""
    return reports.fraud_cases_by_type(Workspace(spark, folder).delivered("fraud_cases"))


def monthly_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month with complaints: their number and mean satisfaction."""
    return reports.monthly_complaints(Workspace(spark, folder).delivered("complaints"))


def complaints_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints per contact channel text, most frequent first."""
    return reports.complaints_by_channel(Workspace(spark, folder).delivered("complaints"))


def satisfaction_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints per observed satisfaction score."""
    return reports.satisfaction_histogram(Workspace(spark, folder).delivered("complaints"))


def complaint_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Complaint count, mean satisfaction, share dissatisfied and the main channel."""
    return reports.complaint_kpis(Workspace(spark, folder).delivered("complaints"))


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily network demand in MWh with mean temperature, degree-days and calendar fields."""
    return reports.daily_demand(analytic(spark, folder)).select(
        "date", "mwh", "temp", "hdd", "month", "weekday", "weekend"
    )


def zone_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand per zone with the number of meters read that day."""
    return reports.daily_demand(analytic(spark, folder), by=("zone",)).select(
        "zone", "date", "mwh", "temp", "hdd", "month", "weekday", "weekend", "n_meters"
    )
