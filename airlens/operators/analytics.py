"""Analyses over the staging readings: station maps, trends, gaps, lateness, data smells.

Every analysis is aggregation first: readings collapse to small per-group
rows before any window or join, so windows run over days or months of a
city or station, never over raw readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.config import DEFAULT_AS_OF, materialize
from airlens.functions.aggregates import exact_mean, max_ignoring_nan, nan_min
from airlens.functions.columns import (
    SECONDS_PER_HOUR,
    decimal_ratio,
    file_day,
    integer_id,
    is_finite,
    is_nan,
    is_station_file,
    key_location_text,
    month_start,
    round_half_away,
    utc_date,
    utc_hour,
    utc_hour_start,
)

# Threshold of the PM2.5 exceedance count, in the readings' own units.
DEFAULT_PM25_THRESHOLD = 15.0
# Days a station may stay silent before it counts as stale.
DEFAULT_MAX_AGE_DAYS = 2
# Sentinel some stations send for a missing value.
SENTINEL_VALUE = -999.0


def station_daily_means(staging: DataFrame) -> DataFrame:
    """Per station, day and pollutant: mean (3 decimals), min, max and count."""
    v = "measurement_value"
    return staging.groupBy("measurement_date", "city", "country", "location_id", "pollutant").agg(
        exact_mean(v, 3).alias("avg_value"),
        nan_min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.count(F.lit(1)).alias("readings"),
    )


def city_monthly_trends(staging: DataFrame) -> DataFrame:
    """Monthly mean, readings and days with data per city and pollutant."""
    return staging.groupBy(
        month_start("measurement_date").alias("month"), "city", "country", "pollutant"
    ).agg(
        exact_mean("measurement_value", 3).alias("avg_value"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("measurement_date").alias("days_with_data"),
    )


def city_daily_pm25_means(staging: DataFrame, finite_only: bool = False) -> DataFrame:
    """Exact, unrounded daily PM2.5 mean per city."""
    rows = staging.where(F.col("pollutant") == "pm25")
    if finite_only:
        rows = rows.where(is_finite("measurement_value"))
    return rows.groupBy("city", "country", "measurement_date").agg(
        exact_mean("measurement_value").alias("daily_mean")
    )


def rolling_7day_city_pm25(staging: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of the daily PM2.5 means over the last `days` calendar days."""
    daily = city_daily_pm25_means(staging).withColumn("_day", F.unix_date("measurement_date"))
    w = Window.partitionBy("city", "country").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "city",
        "country",
        "measurement_date",
        round_half_away(F.avg("daily_mean").over(w), 3).alias("rolling_avg_pm25"),
        F.count("daily_mean").over(w).cast("int").alias("days_in_window"),
    )


def city_daily_change(trends: DataFrame) -> DataFrame:
    """Day-over-day change of each city's daily pollutant mean (previous day with data)."""
    w = Window.partitionBy("city", "country", "pollutant").orderBy("measurement_date")
    prev_date = F.lag("measurement_date").over(w)
    prev_avg = F.lag("avg_measurement_value").over(w)
    return trends.select(
        "city", "country", "pollutant", "measurement_date", "avg_measurement_value",
        prev_date.alias("previous_date"),
        prev_avg.alias("previous_avg"),
    ).withColumn(
        "change", round_half_away(F.col("avg_measurement_value") - F.col("previous_avg"), 3)
    )


def city_daily_pm25_rank(pm25_daily: DataFrame) -> DataFrame:
    """Rank cities per day by mean PM2.5, worst first; ties share a rank, NaN last."""
    w = Window.partitionBy("measurement_date").orderBy(is_nan("avg_pm25").asc(), F.col("avg_pm25").desc())
    return pm25_daily.select(
        "measurement_date", "city", "country", "avg_pm25",
        F.rank().over(w).cast("int").alias("pm25_rank"),
        F.count(F.lit(1)).over(Window.partitionBy("measurement_date")).alias("cities_that_day"),
    )


def station_completeness(staging: DataFrame) -> DataFrame:
    """Distinct UTC hours with data per station, pollutant and day, and their share of 24."""
    counted = staging.groupBy("location_id", "pollutant", "measurement_date").agg(
        F.count_distinct(utc_hour("measurement_datetime")).cast("int").alias("hours_reported"),
        F.count(F.lit(1)).alias("readings"),
    )
    return counted.select(
        "location_id", "pollutant", "measurement_date", "hours_reported",
        decimal_ratio("hours_reported", F.lit(24), 4).alias("completeness"),
        "readings",
    )


def station_freshness(
    scope: DataFrame,
    silver: DataFrame,
    landed: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    max_age_days: int = DEFAULT_MAX_AGE_DAYS,
) -> DataFrame:
    """Per registered station: latest reading, latest landed file day, age and staleness."""
    ids = scope.select(integer_id("location_id").alias("location_id")).where(
        F.col("location_id").isNotNull()
    ).distinct()
    latest = silver.groupBy("location_id").agg(F.max("measurement_datetime").alias("latest_reading"))
    files = (
        landed.where(is_station_file("object_key"))
        .select(key_location_text("object_key").alias("_loc_text"), file_day("object_key").alias("_day"))
        .groupBy("_loc_text")
        .agg(F.max("_day").alias("latest_file_day"))
    )
    d = F.lit(str(as_of)).cast("date")
    age = F.datediff(d, utc_date("latest_reading"))
    return (
        ids.join(latest, "location_id", "left")
        .join(files, F.col("location_id").cast("string") == F.col("_loc_text"), "left")
        .select(
            "location_id",
            "latest_reading",
            "latest_file_day",
            age.cast("int").alias("age_days"),
            (F.col("latest_reading").isNull() | (age > max_age_days)).alias("stale"),
        )
    )


def late_arrivals(staging: DataFrame) -> DataFrame:
    """Readings per station by how many days after the reading its file was dated."""
    day = file_day("source_file")
    return (
        staging.where(day.isNotNull())
        .groupBy("location_id", F.datediff(day, F.col("measurement_date")).cast("int").alias("lateness_days"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def sensor_value_conflicts(staging: DataFrame) -> DataFrame:
    """Instants where a station reports two or more different values for a pollutant.

    Distinct values and sensors are counted only where the least and the greatest
    value of an instant differ, so the readings are shuffled once, as they are.
    """
    v = "measurement_value"
    instant = ["city", "location_id", "measurement_datetime", "pollutant"]
    readings = Window.partitionBy(*instant)
    differing = (
        staging.select(*instant, v, "sensor_id")
        .withColumn("_differs", F.min(v).over(readings) < F.max(v).over(readings))
        .where("_differs")
    )
    return (
        differing.groupBy(*instant)
        .agg(
            F.count_distinct(v).alias("distinct_values"),
            F.min(v).alias("min_value"),
            max_ignoring_nan(v).alias("max_value"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def unit_consistency(staging: DataFrame) -> DataFrame:
    """Units each pollutant is reported in, with rows, stations and units per pollutant."""
    per_unit = staging.groupBy("pollutant", "measurement_unit").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("location_id").alias("stations"),
    )
    return per_unit.withColumn(
        "units_for_pollutant", F.count(F.lit(1)).over(Window.partitionBy("pollutant"))
    )


def suspect_values(staging: DataFrame, sentinel: float = SENTINEL_VALUE) -> DataFrame:
    """Per station and pollutant, counts of sentinel, negative, NaN and infinite values."""
    v = F.col("measurement_value")
    sent = v == F.lit(sentinel)
    counts = staging.groupBy("city", "location_id", "pollutant").agg(
        F.count_if(sent).alias("sentinel"),
        F.count_if(~sent & (v < 0) & ~is_nan(v)).alias("negative"),
        F.count_if(is_nan(v)).alias("not_a_number"),
        F.count_if(v == F.lit(float("inf"))).alias("infinite"),
        F.count(F.lit(1)).alias("readings"),
    )
    return counts.where(
        (F.col("sentinel") + F.col("negative") + F.col("not_a_number") + F.col("infinite")) > 0
    )


def diurnal_profile(silver_with_raw_time: DataFrame) -> DataFrame:
    """Mean level by the station's local clock hour, per city and pollutant.

    The local hour is read from the raw reading text, which carries the
    station's own clock and offset.
    """
    hour = F.substring("raw_datetime", 12, 2).cast("int")
    return silver_with_raw_time.groupBy("city", "country", "pollutant", hour.alias("local_hour")).agg(
        exact_mean("measurement_value", 3).alias("avg_value"),
        F.count(F.lit(1)).alias("readings"),
    )


def exceedance_days(staging: DataFrame, threshold: float = DEFAULT_PM25_THRESHOLD) -> DataFrame:
    """Days each city's daily PM2.5 mean is strictly above a threshold (NaN never is)."""
    daily = city_daily_pm25_means(staging)
    above = ~is_nan("daily_mean") & (F.col("daily_mean") > F.lit(threshold))
    counts = daily.groupBy("city", "country").agg(
        F.count(F.lit(1)).alias("days_with_data"),
        F.count_if(above).alias("exceedance_days"),
    )
    return counts.withColumn("exceedance_share", decimal_ratio("exceedance_days", "days_with_data", 4))


def pollution_episodes(staging: DataFrame, threshold: float = DEFAULT_PM25_THRESHOLD) -> DataFrame:
    """Runs of consecutive days on which a city's PM2.5 mean was above a threshold, with length and peak.

    Days of a run keep one distance between their date and their rank, so runs are groups.
    """
    bad = city_daily_pm25_means(staging).where(~is_nan("daily_mean") & (F.col("daily_mean") > F.lit(threshold)))
    rank = F.row_number().over(Window.partitionBy("city", "country").orderBy("measurement_date"))
    runs = bad.withColumn("run", F.date_sub("measurement_date", rank))
    # The peak is the highest mean; on ties, the day furthest back.
    peak = F.max(F.struct("daily_mean", (-F.unix_date("measurement_date")).alias("back")))
    return runs.groupBy("city", "country", "run").agg(
        F.min("measurement_date").alias("start_date"), F.max("measurement_date").alias("end_date"),
        F.count(F.lit(1)).alias("days"), peak.alias("peak"),
    ).select(
        "city", "country", "start_date", "end_date", "days", F.col("peak.daily_mean").alias("peak_mean"),
        F.date_from_unix_date((-F.col("peak.back")).cast("int")).alias("peak_date"),
    )


def station_uptime_by_month(staging: DataFrame) -> DataFrame:
    """Share of the clock hours of each month in which a station reported anything.

    Counted from its first hour to the newest hour of any station, in months without readings too.
    """
    hour = F.floor(F.unix_seconds("measurement_datetime") / SECONDS_PER_HOUR).alias("hour")  # since 1970, as everywhere below
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    months = staging.select("location_id", hour).distinct().groupBy("location_id", month_start(day).alias("month")).agg(
        F.count(F.lit(1)).alias("reported_hours"), F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    months = materialize(months, "reported-hours")
    newest = months.agg(F.coalesce(F.max("last"), F.lit(0))).first()[0]
    end = month_start(F.date_from_unix_date(F.lit(newest // 24)))
    due = months.groupBy("location_id").agg(F.min("first").alias("since"), F.min("month").alias("start"))
    due = due.withColumn("month", F.explode(F.sequence("start", end, F.expr("interval 1 month"))))
    stop = F.least(F.lit(newest + 1), F.unix_date(F.add_months("month", 1)) * 24)
    expected = (stop - F.greatest("since", F.unix_date("month") * 24)).cast("bigint")
    reported = F.coalesce("reported_hours", F.lit(0)).cast("bigint")
    return due.join(months.select("location_id", "month", "reported_hours"), ["location_id", "month"], "left").select(
        "location_id", "month", expected.alias("expected_hours"), reported.alias("reported_hours"), (reported / expected).alias("uptime")
    )


def city_pollutant_correlation(staging: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Pearson correlation of hourly PM2.5 and PM10 means within each city; null if either never changes."""
    rows = staging.where(F.col("pollutant").isin("pm25", "pm10") & is_finite("measurement_value"))
    hourly = rows.groupBy("city", "country", utc_hour_start("measurement_datetime").alias("hour")).agg(
        exact_mean(F.when(F.col("pollutant") == "pm25", F.col("measurement_value"))).alias("x"),
        exact_mean(F.when(F.col("pollutant") == "pm10", F.col("measurement_value"))).alias("y"),
    )
    paired = F.col("x").isNotNull() & F.col("y").isNotNull()
    stats = hourly.groupBy("city", "country").agg(
        F.count_if(paired).alias("paired_hours"),
        F.covar_pop(F.when(paired, F.col("x")), F.when(paired, F.col("y"))).alias("_together"),
        (F.stddev_pop(F.when(paired, F.col("x"))) * F.stddev_pop(F.when(paired, F.col("y")))).alias("_apart"),
        *((F.max(F.when(paired, F.col(c))) > F.min(F.when(paired, F.col(c)))).alias(f"_{c}_varies") for c in ("x", "y")),
    )
    ok = (F.col("paired_hours") >= min_pairs) & F.col("_x_varies") & F.col("_y_varies")
    return stats.select(
        "city", "country", F.col("paired_hours").cast("bigint"),
        F.when(ok, F.try_divide("_together", "_apart")).alias("correlation"),
    )


def year_over_year_city_means(monthly: DataFrame) -> DataFrame:
    """Each city's monthly mean next to the same month a year earlier, with the change in percent."""
    keys = ["city", "country", "pollutant"]
    prior = monthly.select(
        *keys, F.add_months("month", 12).alias("month"), F.col("avg_value").alias("prior_avg")
    )
    joined = monthly.join(prior, [*keys, "month"], "left")
    pct = F.when(
        F.col("prior_avg").isNotNull() & (F.col("prior_avg") != 0),
        round_half_away(F.lit(100.0) * (F.col("avg_value") - F.col("prior_avg")) / F.abs("prior_avg"), 2),
    )
    return joined.select("month", *keys, "avg_value", "prior_avg", pct.alias("change_pct"))


def station_coordinate_drift(staging: DataFrame) -> DataFrame:
    """Stations reporting more than one coordinate pair, and where they last settled.

    Readings first collapse to one row per (station, pair) with its first
    and last time, so the per-station step sees only distinct positions.
    """
    pairs = staging.groupBy("location_id", "latitude", "longitude").agg(
        F.min("measurement_datetime").alias("_first"),
        F.max("measurement_datetime").alias("_last"),
    )
    full = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    last_pair = F.max(F.when(full, F.struct("_last", "latitude", "longitude", "_first")))
    per_station = pairs.groupBy("location_id").agg(
        F.count_if(full).alias("positions"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        last_pair.getField("_first").alias("first_seen_last_position"),
    )
    return per_station.where(F.col("positions") > 1)


def approx_distinct_sensors(staging: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct reporting sensors per city and day, from mergeable HLL sketches.

    The sketch keeps exact coupons while a group is small, so counts below
    a few hundred are exact, and merges map-side for large groups.
    """
    counts = staging.groupBy("city", "country", "measurement_date").agg(
        F.hll_sketch_agg("sensor_id", lg_config_k).alias("_sketch"),
        F.count(F.lit(1)).alias("readings"),
    )
    return counts.select(
        "city", "country", "measurement_date",
        F.round(F.hll_sketch_estimate("_sketch")).cast("bigint").alias("sensors_estimate"),
        "readings",
    )


def approx_station_percentiles(
    staging: DataFrame, percentiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate monthly percentiles per station and pollutant, NaN excluded."""
    rows = staging.where(~is_nan("measurement_value") & F.col("measurement_value").isNotNull())
    q = F.percentile_approx("measurement_value", list(percentiles), accuracy)
    out = rows.groupBy("location_id", "pollutant", month_start("measurement_date").alias("month")).agg(
        q.alias("_q"), F.count(F.lit(1)).alias("readings")
    )
    names = ["p50", "p90", "p99"]
    return out.select(
        "location_id", "pollutant", "month",
        *(F.col("_q")[i].alias(names[i]) for i in range(len(percentiles))),
        "readings",
    )


def sample_readings(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample: a row is kept when a seeded hash of its key falls below fraction.

    The decision depends only on the row's reading key and the seed, never
    on partitioning or task order, so the same input and seed always give
    the same sample; every city is sampled at the same rate.
    """
    key = [F.col(c) for c in ("city", "location_id", "measurement_datetime", "pollutant", "measurement_value")]
    h = F.xxhash64(F.lit(seed), *key)
    # 53 low bits of the hash as a uniform number in [0, 1).
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return silver.where(u < F.lit(fraction))



def station_inventory(staging: DataFrame) -> DataFrame:
    """What each station reports: per pollutant, first and last reading, days with data, units.

    A catalogue of the network for analysts choosing stations; one
    aggregation pass with map-side combine.
    """
    return staging.groupBy("city", "country", "location_id", "pollutant").agg(
        F.min("measurement_datetime").alias("first_reading"),
        F.max("measurement_datetime").alias("last_reading"),
        F.count_distinct("measurement_date").alias("days_with_data"),
        F.count(F.lit(1)).alias("readings"),
        F.sort_array(F.collect_set("measurement_unit")).alias("units"),
    )


def weekday_profile(staging: DataFrame) -> DataFrame:
    """Mean level by UTC day of week (1 = Monday) per city and pollutant: the weekly cycle.

    Traffic-related pollutants drop at weekends; the profile shows how
    much. Means are exact and rounded to 3 decimals like the marts.
    """
    weekday = ((F.dayofweek("measurement_date") + 5) % 7 + 1).cast("int")
    return staging.groupBy("city", "country", "pollutant", weekday.alias("weekday")).agg(
        exact_mean("measurement_value", 3).alias("avg_value"),
        F.count(F.lit(1)).alias("readings"),
    )
