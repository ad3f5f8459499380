"""Figures in one unit, spells and uptime, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from airlens.operators import analytics, cleanse, ingest, units
from airlens.operators.scope import load_scope
from airlens.plans.reporting import CITY_COLUMNS
from samples import file_key, raw_frame, registry_frame

NAN, INF = float("nan"), float("inf")


def readings(spark, rows, registry=(("12", "Porto", "PT"), ("13", "Porto", "PT"), ("14", "Porto", "PT"))):
    silver = cleanse.silver_rows(units.rank_units(raw_frame(spark, rows)), load_scope(registry_frame(spark, list(registry))),
                                 columns=(*CITY_COLUMNS, "measurement_unit"))
    return units.in_micrograms(silver)


def at(hour, day=1, month=1):
    return f"2024-{month:02}-{day:02}T{hour:02}:00:00Z"


def test_means_in_one_unit(spark):
    gas = {"parameter": "no2"}
    rows = [
        {**gas, "units": " PPM ", "value": 0.02}, {**gas, "units": "µG/m³", "value": 10.0, "datetime": at(1)},
        {**gas, "units": "ppb", "value": 3.0, "datetime": at(2)}, {**gas, "units": "ppm", "value": -1.0, "datetime": at(3)},
        {**gas, "units": None, "value": 4.0, "datetime": at(4)}, {**gas, "units": "ug/m3", "value": 4.0, "datetime": at(4)},
        {**gas, "units": "ppm", "value": 4.0, "datetime": at(4)}, {"units": "ppm", "value": 1.0}, {"units": "ug/m3", "value": NAN},
    ]
    got = {r.pollutant: (r.avg_ugm3, r.readings, r.left_out) for r in units.unit_harmonized_city_means(readings(spark, rows)).collect()}
    assert got["no2"] == (pytest.approx((0.02 * 46.01 * 1000 / 24.45 + 10 + 4) / 3), 3, 2)
    assert got["pm25"] == (None, 0, 2)


def test_index_at_between_and_above_breakpoints(spark):
    cases = [("pm25", 35.0, 50.0), ("pm25", 0.0, 0.0), ("pm25", 95.0, 125.0), ("pm25", 500.0, 500.0), ("co", 99000.0, 500.0), ("pm10", 385.0, 250.0)]
    rows = [{"parameter": p, "value": v, "datetime": at(1, day)} for day, (p, v, _) in enumerate(cases, 1)]
    rows += [{"parameter": "o3", "value": v, "datetime": at(h, 20)} for h, v in ((1, 100.0), (1, 220.0), (2, 0.0))]  # the first hour is at 160
    rows += [{"parameter": p, "value": v, "datetime": at(1, 21)} for p, v in (("pm25", 35.0), ("no2", 40.0), ("pm10", 25.0))]
    got = {r.measurement_date.day: (r.aqi, r.main_pollutant) for r in units.city_aqi_daily(readings(spark, rows)).collect()}
    assert got == {day: (index, p) for day, (p, _, index) in enumerate(cases, 1)} | {20: (50.0, "o3"), 21: (50.0, "no2")}


def test_bias_against_the_other_stations(spark):
    rows = [{"location_id": s, "value": v, "datetime": at(h)} for h, levels in enumerate([(10.0, 16.0), (10.0, 12.0), (10.0, 13.0), (1.0, 2.0)])
            for s, v in zip(("12", "13"), levels)]
    rows += [{"location_id": "12", "value": 99.0, "datetime": at(9)}]  # alone in its hour
    got = {r.location_id: (r.hours, r.bias) for r in units.station_city_bias(readings(spark, rows)).collect()}
    assert got == {12: (4, -2.5), 13: (4, 2.5)}
    rows += [{"location_id": "14", "value": 4.0, "datetime": at(0, 1, 2)}, {"location_id": "13", "value": 1.0, "datetime": at(0, 1, 2)},
             {"location_id": "12", "value": 2.0, "datetime": at(0, 1, 2)}]
    february = {r.location_id: r.bias for r in units.station_city_bias(readings(spark, rows)).where("month = '2024-02-01'").collect()}
    assert february == {14: 2.5, 13: -2.0, 12: -0.5}


def test_spells_of_bad_days(spark):
    means = {1: 20.0, 2: 30.0, 3: 30.0, 4: 15.0, 5: INF, 6: 16.0, 8: 17.0, 9: NAN}
    silver = readings(spark, [{"value": v, "datetime": at(1, day)} for day, v in means.items()])
    got = sorted((r.start_date.day, r.end_date.day, r.days, r.peak_mean, r.peak_date.day) for r in analytics.pollution_episodes(silver).collect())
    assert got == [(1, 3, 3, 30.0, 2), (5, 6, 2, INF, 5), (8, 8, 1, 17.0, 8)]
    assert sum(r[2] for r in got) == analytics.exceedance_days(silver).first().exceedance_days


def test_uptime_covers_months_without_readings(spark):
    rows = [{"datetime": at(22, 31)}, {"datetime": at(22, 31), "value": 1.0}, {"datetime": at(1, 2, 3)}, {"location_id": "13", "datetime": at(3, 2, 3)}]
    registry = [("12", "Porto", "PT"), ("12", "Oporto", "PT"), ("13", "Porto", "PT")]
    got = sorted((r.location_id, r.month.month, r.expected_hours, r.reported_hours) for r in analytics.station_uptime_by_month(readings(spark, rows, registry)).collect())
    assert got == [(12, 1, 2, 1), (12, 2, 29 * 24, 0), (12, 3, 28, 1), (13, 3, 1, 1)]
    assert analytics.station_uptime_by_month(readings(spark, [])).count() == 0


def test_daily_ingest_report(spark):
    now = dt.datetime(2026, 1, 1)
    old, new, other = file_key(12, "20250101"), file_key(12, "20260101"), file_key(640, "20250301")
    archive = spark.createDataFrame([(k, 1, now) for k in (old, new, other, file_key(12, "20230101"))], "object_key string, size_bytes long, last_modified timestamp")
    landed = spark.createDataFrame([(old, 1, now), (other, 1, now)], "object_key string, size_bytes long, landed_at timestamp")
    registry = registry_frame(spark, [("12", "Porto", "PT"), (" 12", "Porto", "PT"), ("640", "Osaka", "JP"), ("77", "Lyon", "FR"), (" ", "x", "y")])
    rows = {r.location_id: tuple(r)[2:] for r in ingest.daily_ingest_report(registry, archive, landed, "2026-03-10").select("level", "location_id", "files_scanned", "files_downloaded", "stations_without_files").collect()}
    assert rows == {"12": (2, 1, 0), "640": (1, 0, 0), "77": (0, 0, 1), None: (3, 1, 1)}
    assert ingest.daily_ingest_report(registry, archive, landed, "2026-03-10", True).where("level = 'total'").first().files_downloaded == 2
