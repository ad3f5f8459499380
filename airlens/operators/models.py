"""Learned views of the readings: next-day forecast, anomaly scores, station clusters.

The fitting work is aggregation over Spark DataFrames (or Spark MLlib for
clustering); no group of readings is ever collected to one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.config import materialize
from airlens.functions.aggregates import exact_mean
from airlens.functions.columns import is_finite, utc_hour

DEFAULT_FORECAST_CUTOFF = dt.date(2025, 12, 1)
# Robust z-score above which a reading is flagged for review.
DEFAULT_ANOMALY_THRESHOLD = 3.5
# Scale that makes the median absolute deviation comparable to a standard deviation.
MAD_TO_SD = 1.4826


def daily_city_pm25(staging: DataFrame) -> DataFrame:
    """Exact daily mean of finite PM2.5 values per city."""
    return (
        staging.where((F.col("pollutant") == "pm25") & is_finite("measurement_value"))
        .groupBy("city", "country", "measurement_date")
        .agg(exact_mean("measurement_value").alias("y"))
    )


def forecast_features(daily: DataFrame) -> DataFrame:
    """Per city-day: the previous day's mean and trailing 7- and 28-day means of earlier days.

    Only days before the forecast day are used. Windows run per city over
    its days, which are few next to its readings.
    """
    day = F.unix_date("measurement_date")
    w = Window.partitionBy("city", "country").orderBy("_d")
    return daily.withColumn("_d", day).select(
        "city", "country", "measurement_date", "y",
        F.avg("y").over(w.rangeBetween(-1, -1)).alias("prev"),
        F.avg("y").over(w.rangeBetween(-7, -1)).alias("mean7"),
        F.avg("y").over(w.rangeBetween(-28, -1)).alias("mean28"),
    ).where(F.col("prev").isNotNull())


# Candidate weights (previous day, 7-day mean, 28-day mean), in tenths summing to ten.
_WEIGHTS = [(a, b, 10 - a - b) for a in range(11) for b in range(11 - a)]


def _blend(a: int, b: int, c: int):
    return (F.col("prev") * a + F.col("mean7") * b + F.col("mean28") * c) / 10.0


def pm25_next_day_forecast(staging: DataFrame, cutoff: dt.date | str = DEFAULT_FORECAST_CUTOFF) -> DataFrame:
    """Forecast each city's next-day PM2.5 mean as a fitted blend of recent history.

    The model predicts a weighted mean of the previous day's value and the
    trailing 7- and 28-day means. Its weights are fitted on days before
    `cutoff` by least absolute error over all candidate weightings in one
    aggregation pass; persistence (all weight on the previous day) is one
    of the candidates. Days on or after `cutoff` with a value on the
    preceding day get a prediction next to the actual mean.
    """
    feats = forecast_features(daily_city_pm25(staging))
    cut = F.lit(str(cutoff)).cast("date")
    train = feats.where(F.col("measurement_date") < cut)
    errors = train.agg(*[
        F.avg(F.abs(_blend(a, b, c) - F.col("y"))).alias(f"e_{a}_{b}_{c}") for a, b, c in _WEIGHTS
    ])
    # Pick the weighting with the least training error (persistence on ties or no data).
    candidates = F.array(*[
        F.struct(
            F.coalesce(F.col(f"e_{a}_{b}_{c}"), F.lit(float("inf"))).alias("err"),
            F.lit(-a).alias("neg_a"), F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"),
        )
        for a, b, c in _WEIGHTS
    ])
    best = errors.select(F.array_min(candidates).alias("w")).select("w.a", "w.b", "w.c").withColumn("_one", F.lit(1))
    test = feats.where(F.col("measurement_date") >= cut).withColumn("_one", F.lit(1))
    scored = test.join(best, "_one")
    pred = (F.col("prev") * F.col("a") + F.col("mean7") * F.col("b") + F.col("mean28") * F.col("c")) / 10.0
    return scored.select(
        "city", "country", "measurement_date",
        pred.alias("predicted_pm25"),
        F.col("y").alias("actual_pm25"),
    )


def reading_anomaly_scores(
    silver: DataFrame,
    threshold: float = DEFAULT_ANOMALY_THRESHOLD,
    accuracy: int = 10_000,
) -> DataFrame:
    """Score each reading against its station's usual level for that pollutant and hour of day.

    The pattern is the median and median absolute deviation of finite
    values per (station, pollutant, UTC hour), from mergeable quantile
    sketches. The score is the robust z-score |value - median| / (1.4826 *
    MAD); with no spread, any different value scores infinity. Non-finite
    values score null and are flagged. Each reading keeps its Silver key.
    """
    g = ["location_id", "pollutant", "_hour"]
    # Three passes read the readings: they are stored once, with the columns the result has.
    needed = ["city", "location_id", "measurement_datetime", "pollutant", "measurement_value", "sensor_id", "measurement_unit"]
    rows = materialize(silver.select(*needed), "anomaly-readings").withColumn("_hour", utc_hour("measurement_datetime"))
    finite = rows.where(is_finite("measurement_value"))
    centre = finite.groupBy(*g).agg(
        F.percentile_approx("measurement_value", 0.5, accuracy).alias("expected_value"),
        F.count(F.lit(1)).alias("pattern_readings"),
    )
    # The pattern has one row per station, pollutant and hour. It is written
    # to the shared folder once, size-checked and broadcast, so the
    # readings (one station may hold a third of them) are never shuffled
    # to meet it.
    centre = materialize(centre, "anomaly-centre")
    spread = (
        finite.join(centre, g)
        .groupBy(*g)
        .agg(F.percentile_approx(F.abs(F.col("measurement_value") - F.col("expected_value")), 0.5, accuracy).alias("_mad"))
    )
    pattern = materialize(centre.join(spread, g), "anomaly-pattern")
    scale = F.col("_mad") * MAD_TO_SD
    dev = F.abs(F.col("measurement_value") - F.col("expected_value"))
    score = (
        F.when(~is_finite("measurement_value"), F.lit(None).cast("double"))
        .when(scale > 0, dev / scale)
        .when(dev == 0, F.lit(0.0))
        .otherwise(F.lit(float("inf")))
    )
    scored = rows.join(pattern, g, "left").withColumn("anomaly_score", score)
    return scored.select(
        "city", "location_id", "measurement_datetime", "pollutant", "measurement_value",
        "sensor_id", "measurement_unit", "expected_value",
        (scale).alias("expected_spread"),
        "anomaly_score",
        (~is_finite("measurement_value") | (F.col("anomaly_score") > threshold)).alias("is_anomaly"),
    )


def station_hour_profiles(silver_with_raw_time: DataFrame, pollutant: str = "pm25") -> DataFrame:
    """Per station, the shape of its daily cycle: mean by local hour over its overall mean.

    Hours without readings take the overall mean (a flat profile there).
    """
    rows = silver_with_raw_time.where((F.col("pollutant") == pollutant) & is_finite("measurement_value"))
    hour = F.substring("raw_datetime", 12, 2).cast("int")
    by_hour = rows.groupBy("location_id", "city", "country", hour.alias("h")).agg(
        F.avg("measurement_value").alias("m"), F.count(F.lit(1)).alias("n")
    )
    overall = by_hour.groupBy("location_id", "city", "country").agg(
        (F.sum(F.col("m") * F.col("n")) / F.sum("n")).alias("_mean"),
        F.sum("n").alias("readings"),
        F.map_from_entries(F.collect_list(F.struct("h", "m"))).alias("_by_hour"),
    )
    ratio = [
        F.when(F.abs(F.col("_mean")) > 0, F.coalesce(F.col("_by_hour")[h], F.col("_mean")) / F.col("_mean"))
        .otherwise(F.lit(1.0))
        for h in range(24)
    ]
    return overall.select("location_id", "city", "country", "readings", F.array(*ratio).alias("profile"))


def station_profile_clusters(
    silver_with_raw_time: DataFrame, k: int = 4, pollutant: str = "pm25", seed: int = 7
) -> DataFrame:
    """Cluster stations by the shape of their daily cycle with Spark MLlib k-means.

    Each station's 24 hourly ratios form its feature vector. The number of
    clusters is capped by the number of stations. Returns each station's
    cluster and its distance to the cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    profiles = station_hour_profiles(silver_with_raw_time, pollutant).withColumn(
        "features", array_to_vector("profile")
    )
    n = profiles.count()
    if n == 0:
        return profiles.select(
            "location_id", "city", "country", F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("distance"), "readings",
        )
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    centres = model.clusterCenters()
    centre_map = F.create_map(*[
        x for i, c in enumerate(centres) for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))
    ])
    assigned = model.transform(profiles).withColumn("_c", centre_map[F.col("cluster")])
    dist = F.sqrt(F.aggregate(
        F.zip_with(vector_to_array("features"), F.col("_c"), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x,
    ))
    return assigned.select(
        "location_id", "city", "country", F.col("cluster").cast("int"), dist.alias("distance"), "readings"
    )
