"""The reading fact table, its dimensions and the staging view over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.config import SILVER_COLUMNS
from airlens.functions.aggregates import exact_mean
from airlens.schemas import SILVER_SCHEMA

STAGING_COLUMNS: tuple[str, ...] = (
    "city",
    "country",
    "measurement_datetime",
    "measurement_date",
    "location_id",
    "location_name",
    "sensor_id",
    "latitude",
    "longitude",
    "pollutant",
    "measurement_value",
    "measurement_unit",
    "batch_date",
    "source_file",
)

_TEMPORAL = {"measurement_datetime", "measurement_date", "batch_date"}


def _typed(df: DataFrame, field: T.StructField):
    """A Silver column in its declared type; temporal text that fails to convert is null."""
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    c = F.col(field.name)
    if df.schema[field.name].dataType == field.dataType:
        return c.alias(field.name)
    if field.name in _TEMPORAL or isinstance(field.dataType, (T.LongType, T.DoubleType)):
        return c.try_cast(field.dataType).alias(field.name)
    return c.cast(field.dataType).alias(field.name)


def fact_projection(silver: DataFrame, drop_incomplete: bool = True) -> DataFrame:
    """Silver as fact rows: all 14 columns in their declared types.

    Pollutant is lower-cased; a Silver table stored without sensor_id gets
    null there. Rows whose reading time or day cannot be converted are
    dropped; a missing batch date stays. Repeated Silver rows stay repeated.
    `drop_incomplete=False` skips that check for Silver just built by
    silver_rows, which never lacks a time or day; the check would otherwise
    be pushed down to the raw scan and parse every reading time twice.
    """
    cols = []
    for field in SILVER_SCHEMA.fields:
        c = _typed(silver, field)
        if field.name == "pollutant":
            c = F.lower(F.col("pollutant")).alias("pollutant")
        cols.append(c)
    typed = silver.select(*cols)
    if not drop_incomplete:
        return typed
    return typed.where(F.col("measurement_datetime").isNotNull() & F.col("measurement_date").isNotNull())


def staging_readings(fact: DataFrame) -> DataFrame:
    """Reading-grain input of every mart: fact columns reordered, no filter."""
    return fact.select(
        *(
            F.lower("pollutant").alias("pollutant")
            if c == "pollutant"
            else F.col("measurement_value").cast("double").alias("measurement_value")
            if c == "measurement_value"
            else F.col(c)
            for c in STAGING_COLUMNS
        )
    )


def dim_city(fact: DataFrame) -> DataFrame:
    """Stations per city and the reading-weighted mean coordinates (6 decimals).

    The means are over readings, not stations, so busy stations weigh more.
    """
    return fact.groupBy("city", "country").agg(
        F.count_distinct("location_id").alias("station_count"),
        exact_mean("latitude", 6).alias("avg_latitude"),
        exact_mean("longitude", 6).alias("avg_longitude"),
    )


def dim_pollutant(fact: DataFrame) -> DataFrame:
    """Each pollutant with one unit it is reported in (the least, for repeatability)."""
    return fact.groupBy("pollutant").agg(F.min("measurement_unit").alias("measurement_unit"))


def fact_row_count(fact: DataFrame) -> DataFrame:
    """Rows in the fact table."""
    return fact.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def fact_layout(fact: DataFrame) -> DataFrame:
    """Rows arranged for the day-partitioned, city-and-pollutant ordered fact files.

    Rows are range-partitioned on (day, city, pollutant, station, time):
    the leading keys keep each file's rows in day, city and pollutant
    order, so files carry tight min/max statistics for pruning, and the
    trailing keys let a busy city-day split across several tasks instead
    of landing in one.
    """
    keys = ["measurement_date", "city", "pollutant", "location_id", "measurement_datetime"]
    return fact.repartitionByRange(*keys).sortWithinPartitions(*keys)


__all__ = [
    "SILVER_COLUMNS",
    "STAGING_COLUMNS",
    "dim_city",
    "dim_pollutant",
    "fact_layout",
    "fact_projection",
    "fact_row_count",
    "staging_readings",
]
