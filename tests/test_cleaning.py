import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gridspark.functions.values import as_energy, heating_degree_days, parse_kwh
from gridspark.operators.cleaning import clean_daily_readings, first_arrival

D = dt.date(2024, 1, 1)
READING_SCHEMA = "meter_id string, date date, kwh string, zone string, delivered_on date, seq bigint"


def day(n):
    return D + dt.timedelta(days=n)


def readings(spark, rows):
    """rows: (meter, day offset, kwh text, zone); seq follows the list order."""
    data = [(m, day(d), k, z, day(d + 1), i) for i, (m, d, k, z) in enumerate(rows)]
    return spark.createDataFrame(data, READING_SCHEMA)


def cleaned_map(df):
    return {(r.meter_id, r.date): r for r in df.collect()}


def test_energy_text_validity(spark):
    texts = ["12.5", "0", "-1", "abc", "", "NaN", "1,5", " 7 ", None, "12.34", "#VALEUR!", "n/a", "0.00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(as_energy(parse_kwh("t"))).collect()]
    want = [Decimal("12.50"), Decimal("0.00"), None, None, None, None, None, Decimal("7.00"), None,
            Decimal("12.34"), None, None, Decimal("0.00")]
    assert got == want


def test_first_arrival_keeps_the_smallest_seq_even_when_invalid(spark):
    df = readings(spark, [("A", 0, None, "Docks"), ("A", 0, "7", "Docks"), ("A", 1, "3", "Docks")])
    kept = {r.date: r for r in first_arrival(df, ["meter_id", "date"]).collect()}
    assert kept[day(0)].kwh is None and kept[day(0)].seq == 0
    out = cleaned_map(clean_daily_readings(df))
    assert out[("A", day(0))].imputed is True
    assert out[("A", day(0))].kwh == Decimal("3.00")


def test_cascading_imputation_includes_earlier_fills(spark):
    rows = [
        ("A", 0, "10", "N"), ("A", 1, None, "N"), ("A", 2, "-5", "N"),
        ("B", 0, "40", "N"),
        ("C", 0, None, "N"),
        ("E", 0, "100", "S"),
        ("D", 0, None, "W"),
    ]
    out = cleaned_map(clean_daily_readings(readings(spark, rows)))
    assert out[("A", day(1))].kwh == Decimal("10.00")
    assert out[("A", day(2))].kwh == Decimal("10.00")
    assert out[("C", day(0))].kwh == Decimal("17.50")
    assert out[("D", day(0))].kwh == Decimal("31.25")
    assert out[("B", day(0))].imputed is False


def test_null_zone_skips_the_zone_level(spark):
    rows = [("A", 0, "10", "N"), ("B", 0, "30", None), ("C", 0, None, None)]
    out = cleaned_map(clean_daily_readings(readings(spark, rows)))
    assert out[("C", day(0))].kwh == Decimal("20.00")


def test_every_value_invalid_gives_zero(spark):
    rows = [("A", 0, "x", "N"), ("B", 0, "", "S"), ("C", 0, None, None)]
    out = cleaned_map(clean_daily_readings(readings(spark, rows)))
    assert {r.kwh for r in out.values()} == {Decimal("0.00")}


def test_fill_rounds_half_away_from_zero(spark):
    rows = [("A", 0, "10.00", "N"), ("A", 1, "10.01", "N"), ("A", 2, "bad", "N")]
    out = cleaned_map(clean_daily_readings(readings(spark, rows)))
    assert out[("A", day(2))].kwh == Decimal("10.01")


def test_degree_days(spark):
    df = spark.createDataFrame([(10.0,), (16.9,), (17.0,), (25.0,), (None,)], "t double")
    got = [r[0] for r in df.select(heating_degree_days("t")).collect()]
    assert got == [Decimal("7.0"), Decimal("0.1"), Decimal("0.0"), Decimal("0.0"), Decimal("0.0")]


def test_zone_text_is_compared_exactly(spark):
    rows = [("A", 0, "10", "Docks"), ("B", 0, "50", "docks"), ("C", 0, None, "docks")]
    out = cleaned_map(clean_daily_readings(readings(spark, rows)))
    assert out[("C", day(0))].kwh == Decimal("50.00")


def test_cleaning_does_not_depend_on_partitioning(spark):
    rows = [("M%d" % (i % 7), i % 40, None if i % 9 == 0 else str(i % 13), "Z%d" % (i % 3)) for i in range(400)]
    df = readings(spark, rows)
    a = sorted(map(tuple, clean_daily_readings(df).collect()))
    b = sorted(map(tuple, clean_daily_readings(df.repartition(13, F.rand(7))).collect()))
    assert a == b
