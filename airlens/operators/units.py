"""Readings brought to one unit, and the figures that only make sense in one unit.

Stations report gases in ppm or in µg/m³. Here ppm is converted at 25 °C and one
atmosphere, and readings that have no usable value or unit count for nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlens.functions.aggregates import exact_mean
from airlens.functions.columns import is_finite, strip_ws, utc_hour_start

# Grams per mole of the gases that are reported in ppm, and litres of one mole of gas.
MOLAR_MASSES: dict[str, float] = {"no2": 46.01, "o3": 48.00, "co": 28.01}
MOLAR_VOLUME = 24.45

# Index values, and for each pollutant the levels in µg/m³ at which it has them.
INDEX_POINTS: tuple[float, ...] = (0, 50, 100, 150, 200, 300, 400, 500)
BREAKPOINTS: dict[str, tuple[float, ...]] = {
    "pm25": (0, 35, 75, 115, 150, 250, 350, 500),
    "pm10": (0, 50, 150, 250, 350, 420, 500, 600),
    "no2": (0, 40, 80, 180, 280, 565, 750, 940),
    "co": (0, 2000, 4000, 14000, 24000, 36000, 48000, 60000),
    "o3": (0, 160, 200, 300, 400, 800, 1000, 1200),
}

# Units as `rank_units` writes them; the first in order is kept where copies of a reading differ.
MICROGRAMS, PPM, OTHER = "1 µg/m³", "2 ppm", "3 other"


def rank_units(raw: DataFrame) -> DataFrame:
    """Raw readings with `units` reduced to three names that sort in order of preference.

    Case and surrounding white space don't matter. The micro sign, the Greek letter mu and u are alike.
    """
    unit = F.lower(strip_ws("units"))
    ranked = F.when(unit.isin("µg/m³", "μg/m³", "ug/m3"), MICROGRAMS).when(unit == "ppm", PPM).otherwise(OTHER)
    return raw.withColumn("units", ranked)


def in_micrograms(silver: DataFrame) -> DataFrame:
    """Add `ugm3`, the value in µg/m³, to Silver built from ranked units; null where the reading doesn't count."""
    value, unit = F.col("measurement_value"), F.col("measurement_unit")
    converted = F.when(unit == MICROGRAMS, value)
    for gas, mass in MOLAR_MASSES.items():
        converted = converted.when((unit == PPM) & (F.col("pollutant") == gas), value * F.lit(1000 * mass / MOLAR_VOLUME))
    return silver.withColumn("ugm3", F.when(is_finite("measurement_value") & (value >= 0), converted))


def unit_harmonized_city_means(readings: DataFrame) -> DataFrame:
    """Mean in µg/m³ per day, city, country and pollutant, with the readings counted and left out."""
    return readings.groupBy("measurement_date", "city", "country", "pollutant").agg(
        exact_mean("ugm3").alias("avg_ugm3"),
        F.count("ugm3").alias("readings"),
        F.count_if(F.col("ugm3").isNull()).alias("left_out"),
    )


def _index(level: Column, levels: Sequence[float], points: Sequence[float]) -> Column:
    """The index of a level, linear between breakpoints and at most the last point."""
    found = F.when(level >= levels[-1], F.lit(float(points[-1])))
    for low, high, start, end in zip(levels, levels[1:], points, points[1:]):
        found = found.when(level < high, F.lit(float(start)) + (level - low) * F.lit((end - start) / (high - low)))
    return found


def city_aqi_daily(readings: DataFrame, breakpoints: Mapping[str, Sequence[float]] = BREAKPOINTS) -> DataFrame:
    """Air-quality index per city and day, and the pollutant that sets it (the first by name on ties).

    A pollutant's level is its mean over the day; for ozone, the highest mean of an hour.
    """
    hour = F.when(F.col("pollutant") == "o3", utc_hour_start("measurement_datetime")).alias("hour")
    place = ["measurement_date", "city", "country", "pollutant"]
    means = readings.where("ugm3 is not null").groupBy(*place, hour).agg(exact_mean("ugm3").alias("mean"))
    index = F.coalesce(*(F.when(F.col("pollutant") == p, _index(F.col("mean"), levels, INDEX_POINTS)) for p, levels in breakpoints.items()))
    highest = F.min(F.struct((-index).alias("minus"), "pollutant"))
    found = means.where(index.isNotNull()).groupBy(*place[:3]).agg(highest.alias("top"))
    return found.select(*place[:3], (-F.col("top.minus")).alias("aqi"), F.col("top.pollutant").alias("main_pollutant"))


def station_city_bias(readings: DataFrame) -> DataFrame:
    """Median difference of each station's hourly level from the mean of its city's other stations, by month.

    Totals per city and hour give every station the mean of the others, so stations are never paired.
    """
    hourly = (
        readings.where("ugm3 is not null")
        .groupBy("city", "country", "location_id", "pollutant", utc_hour_start("measurement_datetime").alias("hour"))
        .agg(exact_mean("ugm3").alias("level"), F.min("measurement_date").alias("day"))
    )
    city = Window.partitionBy("city", "country", "pollutant", "hour")
    compared = hourly.select("*", F.count("level").over(city).alias("stations"), F.sum("level").over(city).alias("total")).where("stations > 1")
    difference = F.col("level") - (F.col("total") - F.col("level")) / (F.col("stations") - 1)
    return compared.groupBy("city", "country", "location_id", "pollutant", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.round(F.median(difference), 6).alias("bias")
    )
