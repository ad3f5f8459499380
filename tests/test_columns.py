"""Scalar rules: ids, pollutant names, reading times, rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airlens.functions import columns as C
from airlens.functions.aggregates import exact_mean


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_integer_ids(spark):
    cases = {"0159": 159, " 159 ": 159, "159.0": 159, "12.7": 12, "\t42\t": 42, "n/a": None,
             "sensor-5": None, None: None, "": None, "x": None, "+7": 7}
    for text, expected in cases.items():
        assert _one(spark, C.integer_id("x"), text) == expected, text


def test_pollutant_names(spark):
    cases = {"pm2.5": "pm25", "NO2": "no2", " PM2.5 ": "pm25", "Pm2.5": "pm25", "so2": "so2", None: None}
    for text, expected in cases.items():
        assert _one(spark, C.normalize_pollutant("x"), text) == expected, text
    assert _one(spark, C.is_allowed_pollutant(C.normalize_pollutant("x")), None) is False


def test_reading_times(spark):
    ts = C.parse_measurement_time("x")
    assert _one(spark, ts, "2024-01-01T02:00:00+05:30") == dt.datetime(2023, 12, 31, 20, 30)
    assert _one(spark, C.utc_date(ts), "2024-01-01T02:00:00+05:30") == dt.date(2023, 12, 31)
    assert _one(spark, ts, "2024-01-01T02:00:00Z") == dt.datetime(2024, 1, 1, 2, 0)
    assert _one(spark, ts, "2024-01-01T02:00:00-05:00") == dt.datetime(2024, 1, 1, 7, 0)
    for bad in ["2024-01-01T02:00:00", "2024-01-01T02:00:00+0530", "2024-01-01T02:00:00.000Z",
                "2024-01-01T02:00:00+05:30 ", "2024-02-30T00:00:00Z", "not-a-time", "", None,
                "2024-01-01 02:00:00+05:30"]:
        assert _one(spark, ts, bad) is None, bad


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, C.utc_date(C.parse_measurement_time("x")), "2024-01-01T02:00:00Z") == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_file_day_and_key_parts(spark):
    key = "records/csv.gz/locationid=0159/year=2024/month=03/location-159-20240305.csv.gz"
    assert _one(spark, C.file_day("x"), key) == dt.date(2024, 3, 5)
    assert _one(spark, C.file_day("x"), "location_metadata.csv") is None
    assert _one(spark, C.key_location_text("x"), key) == "0159"
    loc, year, month = C.key_parts("x")
    assert _one(spark, F.struct(loc, year, month), key) == (159, 2024, 3)


def test_strip_and_casefold(spark):
    assert _one(spark, C.strip_ws("x"), "\t Berlin \n") == "Berlin"
    assert _one(spark, C.casefold("x"), "Straße") == "strasse"
    assert _one(spark, C.is_blank("x"), " \t ") is True


def test_exact_mean_rounds_half_away_from_zero(spark):
    def mean(values):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        return df.agg(exact_mean("v", 3).alias("m")).first()["m"]

    assert mean([0.5005]) == 0.501
    assert mean([-0.5005]) == -0.501
    assert mean([10.0, 10.001]) == 10.001
    assert mean([1.0, float("nan")]) != mean([1.0, float("nan")])
    assert mean([1.0, float("inf")]) == float("inf")
    assert mean([float("-inf"), 2.0]) == float("-inf")
    assert mean([None]) is None
