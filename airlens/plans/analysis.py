"""Analysis jobs over the staging readings and the landed-file listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airlens.config import DEFAULT_AS_OF, prepare_session
from airlens.operators import analytics, cleanse, iterative, marts, models, series, units
from airlens.operators import scope as scope_ops
from airlens.plans import transform
from airlens.plans.reporting import CITY_COLUMNS, city_staging, staging
from airlens.sources import tables


# A reading's key and sensor. Country and station name rank copies before the sensor does,
# so with them the sensor is that of the full Silver row.
SENSOR_COLUMNS = (
    "city", "country", "location_id", "location_name", "sensor_id", "pollutant", "measurement_value", "measurement_datetime",
)


def station_daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Per station, day and pollutant: mean, minimum, maximum and count."""
    return analytics.station_daily_means(staging(spark, root))


def city_monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean, readings and days with data per city and pollutant."""
    return analytics.city_monthly_trends(city_staging(spark, root))


def rolling_7day_city_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day PM2.5 average per city."""
    return analytics.rolling_7day_city_pm25(city_staging(spark, root))


def city_daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each city's daily pollutant mean."""
    return analytics.city_daily_change(marts.mart_city_pollution_trends(city_staging(spark, root)))


def city_daily_pm25_rank(spark: SparkSession, root: str) -> DataFrame:
    """Cities ranked by daily mean PM2.5, worst first."""
    return analytics.city_daily_pm25_rank(marts.mart_pm25_city_daily(city_staging(spark, root)))


def station_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Hours with data per station, pollutant and day."""
    return analytics.station_completeness(city_staging(spark, root))


def station_freshness(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, max_age_days: int = 2
) -> DataFrame:
    """Latest reading and landed file per registered station, and whether it is stale."""
    prepare_session(spark)
    scope = scope_ops.load_scope(tables.registry(spark, root))
    return analytics.station_freshness(
        scope, transform.silver(spark, root), tables.landed(spark, root), as_of, max_age_days
    )


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Readings per station by days between reading and file day."""
    return analytics.late_arrivals(staging(spark, root))


def sensor_value_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Instants with two or more different values for one station and pollutant."""
    return analytics.sensor_value_conflicts(transform.silver(spark, root, columns=SENSOR_COLUMNS))


def unit_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Units per pollutant with row and station counts."""
    return analytics.unit_consistency(staging(spark, root))


def suspect_values(spark: SparkSession, root: str) -> DataFrame:
    """Counts of sentinel, negative, NaN and infinite values per station and pollutant."""
    return analytics.suspect_values(staging(spark, root))


def diurnal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean level by local hour of day per city and pollutant."""
    return analytics.diurnal_profile(transform.silver(spark, root, keep=("datetime",)))


def exceedance_days(spark: SparkSession, root: str, threshold: float = 15.0) -> DataFrame:
    """Days each city's daily PM2.5 mean exceeded a threshold."""
    return analytics.exceedance_days(city_staging(spark, root), threshold)


def city_pollutant_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of hourly PM2.5 and PM10 per city."""
    return analytics.city_pollutant_correlation(city_staging(spark, root))


def year_over_year_city_means(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means against the same month a year earlier."""
    return analytics.year_over_year_city_means(analytics.city_monthly_trends(city_staging(spark, root)))


def station_coordinate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose reported coordinates change."""
    return analytics.station_coordinate_drift(staging(spark, root))


def approx_distinct_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sensors per city and day."""
    return analytics.approx_distinct_sensors(staging(spark, root))


def approx_station_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly percentiles per station and pollutant."""
    return analytics.approx_station_percentiles(city_staging(spark, root))


def sample_readings_by_city(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample of Silver readings at the same rate in every city."""
    return analytics.sample_readings(transform.silver(spark, root), fraction, seed)




def sigma_clipped_station_baseline(spark: SparkSession, root: str, sigmas: float = 3.0) -> DataFrame:
    """Robust level per station and pollutant by repeated three-sigma clipping."""
    return iterative.sigma_clipped_baseline(city_staging(spark, root), sigmas=sigmas)


def colocated_station_groups(spark: SparkSession, root: str, radius_km: float = 1.0) -> DataFrame:
    """Stations within a radius of each other, directly or through a chain, as groups."""
    return iterative.colocated_station_groups(staging(spark, root), radius_km)


def gap_filled_hourly_series(spark: SparkSession, root: str, max_gap_hours: int = 6) -> DataFrame:
    """Hourly series per station and pollutant with short gaps interpolated."""
    return series.gap_filled_hourly_series(city_staging(spark, root), max_gap_hours)


def pm25_next_day_forecast(spark: SparkSession, root: str, cutoff: dt.date | str = "2025-12-01") -> DataFrame:
    """Next-day PM2.5 forecast per city from days before each forecast day."""
    return models.pm25_next_day_forecast(city_staging(spark, root), cutoff)


def reading_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust anomaly score of each Silver reading against its station's hourly pattern."""
    return models.reading_anomaly_scores(transform.silver(spark, root, columns=(*SENSOR_COLUMNS, "measurement_unit")))


def station_profile_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Stations clustered by the shape of their daily PM2.5 cycle."""
    return models.station_profile_clusters(transform.silver(spark, root, keep=("datetime",)), k=k)


def station_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per station and pollutant: first and last reading, days with data, readings and units."""
    return analytics.station_inventory(staging(spark, root))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean level by day of week per city and pollutant."""
    return analytics.weekday_profile(city_staging(spark, root))


def readings_in_micrograms(spark: SparkSession, root: str) -> DataFrame:
    """Silver readings with their value in µg/m³, from the copy with the best unit."""
    prepare_session(spark)
    raw = units.rank_units(tables.readings(spark, root))
    scope = scope_ops.load_scope(tables.registry(spark, root))
    return units.in_micrograms(cleanse.silver_rows(raw, scope, columns=(*CITY_COLUMNS, "measurement_unit")))


def unit_harmonized_city_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily city means in µg/m³, whatever unit stations report in."""
    return units.unit_harmonized_city_means(readings_in_micrograms(spark, root))


def city_aqi_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily air-quality index per city and the pollutant that sets it."""
    return units.city_aqi_daily(readings_in_micrograms(spark, root))


def station_city_bias(spark: SparkSession, root: str) -> DataFrame:
    """How far each station reads from its city's other stations, by month."""
    return units.station_city_bias(readings_in_micrograms(spark, root))


def pollution_episodes(spark: SparkSession, root: str, threshold: float = 15.0) -> DataFrame:
    """Spells of consecutive days with PM2.5 above a threshold, per city."""
    return analytics.pollution_episodes(city_staging(spark, root), threshold)


def station_uptime_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of expected hours that each station reported, by month."""
    return analytics.station_uptime_by_month(city_staging(spark, root))
