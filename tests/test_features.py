import datetime as dt

import pytest

from gridspark.operators.features import forecast_frame, fraud_features, meter_profile

D0 = dt.date(2024, 1, 1)


def series(spark, meter, values, kva=6, customer_type="residentiel"):
    rows = [(meter, D0 + dt.timedelta(days=i), float(v), kva, customer_type) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "meter_id string, date date, kwh double, kva int, customer_type string")


@pytest.mark.parametrize(
    "values, expected",
    [([10] * 90 + [4] * 90, 0.4), ([0] * 90 + [4] * 90, None), ([5, 7] * 25, 1.0)],
)
def test_drop_ratio(spark, values, expected):
    row = meter_profile(series(spark, "A", values)).first()
    if expected is None:
        assert row.drop_ratio is None
    else:
        assert row.drop_ratio == pytest.approx(expected)


def test_one_reading_has_no_deviation(spark):
    row = meter_profile(series(spark, "A", [3])).first()
    assert row.std_kwh is None and row.n_days == 1


def test_lags_and_trailing_mean_count_rows(spark):
    rows = [(D0 + dt.timedelta(days=i if i < 5 else i + 3), float(i + 1), 1.0, 1.0, 1, 0, 0) for i in range(9)]
    daily = spark.createDataFrame(rows, "date date, mwh double, temp double, hdd double, month int, weekday int, weekend int")
    from gridspark.operators.features import lag_features

    framed = lag_features(daily).orderBy("date").collect()
    assert [r.roll7 for r in framed] == [None] * 7 + [4.0, 5.0]
    assert framed[7].lag7 == 1.0
    assert len(forecast_frame(daily).collect()) == 2


def test_fraud_features_label_once_per_meter(spark):
    readings = spark.createDataFrame(
        [("A", D0 + dt.timedelta(days=i), 5.0 + i % 3) for i in range(10)]
        + [("B", D0 + dt.timedelta(days=i), 50.0) for i in range(10)],
        "meter_id string, date date, kwh double",
    )
    meters = spark.createDataFrame([("A", "residentiel", 6), ("B", "residentiel", 6)], "meter_id string, customer_type string, kva int")
    cases = spark.createDataFrame([("A",), ("A",), ("Z",)], "meter_id string")
    out = {r.meter_id: r for r in fraud_features(readings, meters, cases).collect()}
    assert out["A"].is_fraud == 1 and out["B"].is_fraud == 0
    # the median of two meter means is their average
    assert out["B"].peer_ratio == pytest.approx(50.0 / ((5.9 + 50.0) / 2))
    assert out["A"].kwh_per_kva == pytest.approx(out["A"].mean_kwh / 6)
