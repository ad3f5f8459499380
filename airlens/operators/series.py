"""Regular hourly series with short gaps filled by linear interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.aggregates import exact_mean
from airlens.functions.columns import is_finite, utc_hour_start

# Longest run of missing hours that is still filled.
DEFAULT_MAX_GAP_HOURS = 6


def gap_filled_hourly_series(
    staging: DataFrame,
    max_gap_hours: int = DEFAULT_MAX_GAP_HOURS,
    group: tuple[str, ...] = ("location_id", "pollutant"),
) -> DataFrame:
    """One row per hour from each group's first to last observed hour.

    Observed hours carry the exact mean of their readings. A missing hour
    between observed hours a and b is interpolated linearly in time when
    b - a is at most max_gap_hours + 1 hours, and null otherwise. Readings
    collapse to hours before the window, so a window sees at most one row
    per hour of a group's history; the missing hours are generated from
    each observed hour towards the next.
    """
    g = list(group)
    hourly = (
        staging.where(is_finite("measurement_value"))
        .groupBy(*g, utc_hour_start("measurement_datetime").alias("hour_start"))
        .agg(exact_mean("measurement_value").alias("value"))
    )
    w = Window.partitionBy(*g).orderBy("hour_start")
    with_next = hourly.select(
        *g, "hour_start", "value",
        F.lead("hour_start").over(w).alias("_next_hour"),
        F.lead("value").over(w).alias("_next_value"),
    )
    observed = with_next.select(*g, "hour_start", "value", F.lit(False).alias("filled"))
    gap = (F.unix_seconds("_next_hour") - F.unix_seconds("hour_start")) / 3600
    missing = with_next.where(F.col("_next_hour").isNotNull() & (gap > 1)).select(
        *g, "hour_start", "value", "_next_hour", "_next_value", gap.alias("_gap"),
        F.explode(F.sequence(F.lit(1), (gap - 1).cast("int"))).alias("_k"),
    )
    fillable = F.col("_gap") <= F.lit(max_gap_hours + 1)
    interpolated = F.col("value") + (F.col("_next_value") - F.col("value")) * F.col("_k") / F.col("_gap")
    filled_rows = missing.select(
        *g,
        F.timestamp_seconds(F.unix_seconds("hour_start") + F.col("_k") * 3600).alias("hour_start"),
        F.when(fillable, interpolated).alias("value"),
        fillable.alias("filled"),
    )
    return observed.unionByName(filled_rows)
