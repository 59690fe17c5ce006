import datetime as dt
from decimal import Decimal

from gridspark.functions.calendar import calendar_features
from gridspark.operators import marts


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 12, 1),), (dt.date(2024, 7, 14),)], "date date")
    out = {r.date: r for r in calendar_features(df).collect()}
    jan, dec, jul = out[dt.date(2024, 1, 1)], out[dt.date(2024, 12, 1)], out[dt.date(2024, 7, 14)]
    assert (jan.weekday, jan.weekend, jan.season, jan.month, jan.year) == (0, False, "winter", 1, 2024)
    assert (dec.weekday, dec.weekend, dec.season) == (6, True, "winter")
    assert (jul.weekday, jul.season) == (6, "summer")


def test_reading_without_weather_leaves_the_analytic_table_only(spark):
    d = dt.date(2024, 1, 2)
    readings = spark.createDataFrame(
        [("PDL-1", d, Decimal("5.00"), "Docks"), ("PDL-1", d + dt.timedelta(days=1), Decimal("6.00"), "Docks"),
         ("PDL-1", d + dt.timedelta(days=2), Decimal("7.00"), None)],
        "meter_id string, date date, kwh decimal(8,2), zone string",
    )
    meters = spark.createDataFrame(
        [("PDL-1", "CLI-1", "Docks", "residentiel", 6, None, "communicant", None, "actif")],
        "meter_id string, customer_id string, zone string, customer_type string, kva int, heating_type string, "
        "meter_type string, installed_on date, status string",
    )
    customers = spark.createDataFrame(
        [("CLI-1", "particulier", "T", "01000", None, 2, 50)],
        "customer_id string, segment string, town string, postal_code string, joined_on date, household_size int, "
        "floor_area_m2 int",
    )
    weather = spark.createDataFrame(
        [(d, "Docks", Decimal("3.0"), Decimal("14.0"))], "date date, zone string, temp_mean decimal(4,1), hdd decimal(4,1)"
    )
    analytic = marts.analytic_table(readings, meters, customers, weather).collect()
    assert [(r.date, r.kwh, r.hdd, r.segment) for r in analytic] == [(d, 5.0, 14.0, "particulier")]
    assert marts.readings_with_meter(readings, meters).count() == 3


def test_complete_months_keeps_absent_months_null(spark):
    monthly = spark.createDataFrame([(3, 1.5)], "month int, v double")
    rows = marts.complete_months(spark, monthly).collect()
    assert [r.month for r in rows] == list(range(1, 13))
    assert [r.v for r in rows if r.v is not None] == [1.5]
