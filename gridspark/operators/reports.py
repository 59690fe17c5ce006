"""Descriptive reports over the analytic table and the service logs.

Groupings drop rows with a NULL grouping key; ungrouped totals keep every row.
Energy is summed exactly (see :mod:`gridspark.operators.stats`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.calendar import SUMMER_MONTHS, WINTER_MONTHS, season, weekday
from gridspark.operators.marts import complete_months, enrich_hourly
from gridspark.operators.stats import exact_mean, exact_median, exact_sum, ranked

# Relative difference of daily figures that comes from rounding alone.
CONSTANT_WITHIN = 1e-9


def with_energy(analytic: DataFrame) -> DataFrame:
    return analytic.where(F.col("kwh").isNotNull())


def select_cohort(analytic: DataFrame, customer_type: str | None = None, heating_type: str | None = None) -> DataFrame:
    """Rows with known energy, optionally for one customer type or heating type (exact text)."""
    rows = with_energy(analytic)
    if customer_type is not None:
        rows = rows.where(F.col("customer_type") == customer_type)
    if heating_type is not None:
        rows = rows.where(F.col("heating_type") == heating_type)
    return rows


def monthly_seasonality(spark: SparkSession, analytic: DataFrame) -> DataFrame:
    """Mean reading per month of year, all years pooled, aligned to months 1 to 12."""
    monthly = with_energy(analytic).groupBy("month").agg(
        exact_mean("kwh").alias("mean_kwh"), F.count(F.lit(1)).alias("n_rows")
    )
    out = complete_months(spark, monthly)
    return out.select("month", "mean_kwh", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def winter_summer_uplift(monthly: DataFrame) -> DataFrame:
    """Unweighted mean of the monthly means of winter and summer months, and the uplift in percent."""
    winter = F.avg(F.when(F.col("month").isin(*WINTER_MONTHS), F.col("mean_kwh")))
    summer = F.avg(F.when(F.col("month").isin(*SUMMER_MONTHS), F.col("mean_kwh")))
    sides = monthly.agg(winter.alias("winter_mean"), summer.alias("summer_mean"))
    return sides.withColumn(
        "uplift_pct", 100 * (F.try_divide(F.col("winter_mean"), F.col("summer_mean")) - 1)
    )


def cold_sensitivity(analytic: DataFrame, min_days: int = 11) -> DataFrame:
    """Per heating type: Pearson correlation of daily total energy with daily mean degree-days.

    Null when either series is constant, but for rounding in the daily means.
    """
    daily = (
        with_energy(analytic)
        .where(F.col("heating_type").isNotNull())
        .groupBy("heating_type", "date")
        .agg(exact_sum("kwh").cast("double").alias("total_kwh"), exact_mean("hdd").alias("hdd"))
    )
    per_type = daily.groupBy("heating_type").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_samp("total_kwh", "hdd").alias("_cov"),
        F.stddev_samp("total_kwh").alias("_sx"),
        F.stddev_samp("hdd").alias("_sy"),
        *[(F.max(c) - F.min(c) > CONSTANT_WITHIN * F.max(F.abs(c))).alias(f"_{c}_varies") for c in ("total_kwh", "hdd")],
    )
    return per_type.where(F.col("n_days") >= min_days).select(
        "heating_type",
        "n_days",
        F.when(F.col("_total_kwh_varies") & F.col("_hdd_varies"), F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias(
            "correlation"
        ),
    )


def median_by(analytic: DataFrame, group: str) -> DataFrame:
    """Exact median reading and row count per group."""
    rows = with_energy(analytic).where(F.col(group).isNotNull())
    return exact_median(rows, [group], "kwh").select(group, F.col("median").alias("median_kwh"), F.col("n").alias("n_rows"))


def median_by_customer_type(analytic: DataFrame) -> DataFrame:
    return median_by(analytic, "customer_type")


def median_by_zone(analytic: DataFrame) -> DataFrame:
    """Exact median reading per zone, ranked from highest (ties by zone)."""
    med = median_by(analytic, "zone")
    return ranked(med, [F.col("median_kwh").desc(), F.col("zone")]).select("zone", "median_kwh", "rank")


def weekend_effect(analytic: DataFrame, customer_type: str = "residentiel") -> DataFrame:
    """Median reading of one customer type on weekdays and on weekends."""
    return median_by(select_cohort(analytic, customer_type=customer_type), "weekend")


def approx_median_by(analytic: DataFrame, group: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per group: a value of the group whose rank is within n / accuracy of the middle."""
    rows = with_energy(analytic).where(F.col(group).isNotNull())
    return rows.groupBy(group).agg(
        F.percentile_approx("kwh", 0.5, accuracy).alias("median_kwh"), F.count(F.lit(1)).alias("n_rows")
    )


def demand_vs_degree_days(analytic: DataFrame) -> DataFrame:
    """Per day: total MWh, degree-days averaged over readings, and season."""
    return (
        with_energy(analytic)
        .groupBy("date")
        .agg((exact_sum("kwh").cast("double") / 1000).alias("mwh"), exact_mean("hdd").alias("hdd"))
        .withColumn("season", season("date"))
    )


def hourly_load_curve(hourly: DataFrame, analytic: DataFrame) -> DataFrame:
    """Mean energy per hour of day and customer type; hourly rows of unknown meters drop out."""
    enriched = enrich_hourly(hourly, analytic).where(F.col("customer_type").isNotNull())
    return enriched.groupBy(F.hour("ts").alias("hour"), "customer_type").agg(
        exact_mean("kwh").alias("mean_kwh"), F.count("kwh").alias("n_rows")
    )


def peak_hour(curve: DataFrame) -> DataFrame:
    """The hour with the largest sum of per-type mean curves; the earliest hour wins ties."""
    load = curve.groupBy("hour").agg(F.sum("mean_kwh").alias("load")).where(F.col("load").isNotNull())
    return load.orderBy(F.col("load").desc(), F.col("hour")).limit(1)


def incidents_by_type(incidents: DataFrame) -> DataFrame:
    """Distinct incidents per type, most frequent first (ties by type)."""
    counts = incidents.distinct().where(F.col("type").isNotNull()).groupBy("type").agg(
        F.count(F.lit(1)).alias("n_incidents")
    )
    return ranked(counts, [F.col("n_incidents").desc(), F.col("type")])


def incidents_per_year(incidents: DataFrame, years: int = 2) -> DataFrame:
    """Distinct incidents over the period, floor-divided by the number of years."""
    n = incidents.distinct().agg(F.count(F.lit(1)).alias("n_incidents"))
    return n.select(
        "n_incidents", F.lit(years).cast("int").alias("years"), F.floor(F.col("n_incidents") / years).cast("long").alias("per_year")
    )


def incident_impact(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Incidents of every zone and month beside the zone's demand.

    An incident counts once however often it was exported, in the month it
    started; a meter hit by two incidents counts twice. Open incidents have no
    duration and add no meter minutes. Both sides are aggregated before they meet.
    """
    affected = F.col("meters_affected").cast("long")
    hit = (
        incidents.distinct()
        .where("zone is not null and started_at is not null")
        .groupBy("zone", F.trunc("started_at", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_incidents"),
            F.sum(affected).alias("meters_affected"),
            F.sum(F.col("duration_min") * affected).alias("meter_minutes"),
            F.count_if(F.col("duration_min").isNull()).alias("n_open"),
        )
    )
    demand = (
        readings.where("zone is not null")
        .groupBy("zone", F.trunc("date", "month").alias("month"))
        .agg((exact_sum("kwh").cast("double") / 1000).alias("demand_mwh"))
    )
    counts = ("n_incidents", "meters_affected", "meter_minutes", "n_open")
    return hit.join(demand, ["zone", "month"], "full").select(
        "zone",
        "month",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        "demand_mwh",
        F.try_divide(1000.0 * F.coalesce("n_incidents", F.lit(0)), F.col("demand_mwh")).alias("incidents_per_gwh"),
    )


def annual_energy_by(analytic: DataFrame, group: str, years: int = 2) -> DataFrame:
    """GWh per year for each group value."""
    rows = with_energy(analytic).where(F.col(group).isNotNull())
    return rows.groupBy(group).agg((exact_sum("kwh").cast("double") / years / 1e6).alias("gwh_per_year"))


def monthly_energy(spark: SparkSession, analytic: DataFrame) -> DataFrame:
    """MWh per month of year summed over all years; NULL for a month without rows."""
    monthly = with_energy(analytic).groupBy("month").agg((exact_sum("kwh").cast("double") / 1000).alias("mwh"))
    return complete_months(spark, monthly).select("month", "mwh")


def finance_kpis(analytic: DataFrame, fraud_cases: DataFrame, years: int = 2, industrial: str = "industriel") -> DataFrame:
    """GWh per year, industrial share of energy in percent, and number of fraud case rows."""
    energy = with_energy(analytic).agg(
        F.coalesce(exact_sum("kwh"), F.lit(0)).cast("double").alias("_total"),
        F.coalesce(exact_sum(F.when(F.col("customer_type") == industrial, F.col("kwh"))), F.lit(0)).cast("double").alias("_ind"),
    )
    cases = fraud_cases.agg(F.count(F.lit(1)).alias("n_fraud_cases"))
    return energy.crossJoin(cases).select(
        (F.col("_total") / years / 1e6).alias("gwh_per_year"),
        F.when(F.col("_total") != 0, 100 * F.col("_ind") / F.col("_total")).alias("industrial_share_pct"),
        "n_fraud_cases",
    )


def fraud_cases_by_type(fraud_cases: DataFrame) -> DataFrame:
    counts = fraud_cases.where(F.col("fraud_type").isNotNull()).groupBy("fraud_type").agg(
        F.count(F.lit(1)).alias("n_cases")
    )
    return ranked(counts, [F.col("n_cases").desc(), F.col("fraud_type")])


def monthly_complaints(complaints: DataFrame) -> DataFrame:
    """Per calendar month with complaints: count and mean satisfaction."""
    return (
        complaints.where(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_complaints"), exact_mean("satisfaction").alias("mean_satisfaction"))
    )


def complaints_by_channel(complaints: DataFrame) -> DataFrame:
    """Complaints per channel text, exactly as stored; most frequent first (ties by channel)."""
    counts = complaints.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_complaints")
    )
    return ranked(counts, [F.col("n_complaints").desc(), F.col("channel")])


def satisfaction_histogram(complaints: DataFrame) -> DataFrame:
    return (
        complaints.where(F.col("satisfaction").isNotNull())
        .groupBy("satisfaction")
        .agg(F.count(F.lit(1)).alias("n_complaints"))
    )


def complaint_kpis(complaints: DataFrame) -> DataFrame:
    """Count, mean score, share scoring 2 or less (NULL scores stay in the denominator), top channel."""
    totals = complaints.agg(
        F.count(F.lit(1)).alias("n_complaints"),
        exact_mean("satisfaction").alias("mean_satisfaction"),
        F.count_if(F.col("satisfaction") <= 2).alias("_low"),
    )
    top = (
        complaints_by_channel(complaints)
        .where(F.col("rank") == 1)
        .select(F.col("channel").alias("top_channel"), F.col("n_complaints").alias("top_channel_count"))
    )
    return totals.join(top, how="left").select(
        "n_complaints",
        "mean_satisfaction",
        F.when(F.col("n_complaints") > 0, 100 * F.col("_low") / F.col("n_complaints")).alias("pct_dissatisfied"),
        "top_channel",
        "top_channel_count",
    )


def daily_demand(analytic: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per day (and per ``by`` group): MWh, mean temperature and degree-days, calendar fields."""
    rows = with_energy(analytic)
    for b in by:
        rows = rows.where(F.col(b).isNotNull())
    aggs = [
        (exact_sum("kwh").cast("double") / 1000).alias("mwh"),
        exact_mean("temp_mean").alias("temp"),
        exact_mean("hdd").alias("hdd"),
    ]
    if by:
        aggs.append(F.count_distinct("meter_id").alias("n_meters"))
    out = rows.groupBy(*by, "date").agg(*aggs)
    return out.withColumns(
        {
            "month": F.month("date"),
            "weekday": weekday("date"),
            "weekend": (weekday("date") >= 5).cast("int"),
        }
    )
