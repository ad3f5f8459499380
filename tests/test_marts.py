"""Marts, dimensions and the table test on hand-computed inputs."""

from __future__ import annotations

import datetime as dt

from airlens.operators import warehouse
from airlens.operators.scope import load_scope
from airlens.operators.cleanse import silver_rows
from samples import raw_frame, registry_frame


def _staging(spark, rows):
    silver = silver_rows(raw_frame(spark, rows), load_scope(registry_frame(spark)), batch_date="2024-02-01")
    return warehouse.staging_readings(warehouse.fact_projection(silver))


def _at(hour: int, day: int = 1) -> str:
    return f"2024-01-{day:02d}T{hour:02d}:00:00Z"


def test_dim_city_weights_by_readings(spark):
    registry = registry_frame(spark, [("12", "Porto", "PT"), ("13", "Porto", "PT")])
    rows = [{"lat": 10.0, "datetime": _at(h)} for h in range(3)] + [{"lat": 20.0, "location_id": "13"}]
    silver = silver_rows(raw_frame(spark, rows), load_scope(registry), batch_date="2024-02-01")
    dim = warehouse.dim_city(warehouse.fact_projection(silver)).first()
    assert dim["station_count"] == 2 and dim["avg_latitude"] == 12.5


def test_fact_projection_types_text_columns_and_fills_sensor(spark):
    df = spark.createDataFrame(
        [("Porto", "PT", 1, "x", "PM25", 1.0, "u", "2020-01-01T00:00:00+00:00", "2020-01-01", 1.0, 2.0, "f"),
         ("Porto", "PT", 1, "x", "pm25", 2.0, "u", "garbage", "2020-01-01", 1.0, 2.0, "f")],
        "city string, country string, location_id long, location_name string, pollutant string, "
        "measurement_value double, measurement_unit string, measurement_datetime string, measurement_date string, "
        "latitude double, longitude double, source_file string")
    fact = warehouse.fact_projection(df)
    rows = fact.collect()
    assert len(rows) == 1 and rows[0]["pollutant"] == "pm25" and rows[0]["sensor_id"] is None
    assert rows[0]["measurement_datetime"] == dt.datetime(2020, 1, 1) and rows[0]["batch_date"] is None
