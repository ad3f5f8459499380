"""Schemas of the raw readings, Silver and the registry."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a raw station-day CSV file, applied by position.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("sensors_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Raw readings together with the file each row came from.
BRONZE_WITH_SOURCE_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields + [T.StructField("source_file", T.StringType())]
)

BRONZE_COLUMNS = tuple(f.name for f in BRONZE_WITH_SOURCE_SCHEMA.fields)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("measurement_value", T.DoubleType()),
        T.StructField("measurement_unit", T.StringType()),
        T.StructField("measurement_datetime", T.TimestampType()),
        T.StructField("measurement_date", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
    ]
)
