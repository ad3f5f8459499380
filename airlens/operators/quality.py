"""Quality checks on Silver and the marts, and the summary of a Silver build.

Checks return DataFrames of metrics or offending rows; only the jobs turn
a failing check into a stopped run. Each check is one aggregation pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.config import ALLOWED_POLLUTANTS, READING_KEY, SILVER_COLUMNS
from airlens.functions.columns import is_nan

# Silver columns a stored dataset must have; sensor_id is optional.
REQUIRED_SILVER_COLUMNS: tuple[str, ...] = tuple(c for c in SILVER_COLUMNS if c != "sensor_id")

# Error codes of the Silver report, in the order they are listed.
REPORT_ERRORS: tuple[str, ...] = (
    "missing_columns",
    "empty",
    "city_mismatch",
    "unexpected_pollutants",
    "duplicates",
    "nulls",
)


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_SILVER_COLUMNS) -> list[str]:
    """Required column names absent from a DataFrame's schema (types are not checked)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def city_counts(silver: DataFrame) -> DataFrame:
    """Readings per city (exact city text), ordered by city."""
    return silver.groupBy("city").agg(F.count(F.lit(1)).alias("readings")).orderBy("city")


def dq_city_coverage(silver: DataFrame, scope: DataFrame) -> DataFrame:
    """Cities expected by the scope but absent from Silver, and the reverse.

    Compared case-sensitively on distinct values; no row means coverage holds.
    """
    observed = silver.select("city").where(F.col("city").isNotNull()).distinct().withColumn("_obs", F.lit(True))
    expected = scope.select("city").distinct().withColumn("_exp", F.lit(True))
    return (
        observed.join(expected, "city", "full_outer")
        .where(F.col("_obs").isNull() | F.col("_exp").isNull())
        .select("city", F.when(F.col("_obs").isNull(), F.lit("missing")).otherwise(F.lit("unexpected")).alias("side"))
    )


def _key_null_checks(df: DataFrame, key: Sequence[str]) -> list[tuple[str, Column]]:
    checks = []
    for c in key:
        if c not in df.columns:
            continue
        missing = F.col(c).isNull()
        if c == "measurement_value":
            missing = missing | is_nan(c)
        checks.append((c, F.count_if(missing).cast("bigint")))
    return checks


def silver_quality_report(
    silver: DataFrame,
    scope: DataFrame,
    allowed: Iterable[str] = ALLOWED_POLLUTANTS,
    key: Sequence[str] = READING_KEY,
) -> DataFrame:
    """One report row: status, row count, observed cities and pollutants,
    surplus duplicates, missing key values and the error codes that apply.

    Checks that need a missing column are skipped. Duplicates are counted
    as rows minus distinct keys, with nulls and NaN equal.
    """
    allowed = list(allowed)
    absent = missing_columns(silver)
    has = set(silver.columns)
    present_key = [c for c in key if c in has]

    # Collapse to one row per (present) reading key first: map-side combine
    # shrinks the data, and every measure of the report follows from the
    # per-key counts (city, pollutant and the null-checked columns are all
    # key columns). Grouping keeps nulls and NaN equal.
    per_key = silver.groupBy(*present_key).agg(F.count(F.lit(1)).alias("_n"))
    null_checks = _key_null_checks(per_key, present_key)
    aggs = [
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct_keys"),
        (F.sort_array(F.collect_set("city")) if "city" in has else F.array().cast("array<string>")).alias("cities"),
        (
            F.sort_array(F.collect_set(F.lower("pollutant"))) if "pollutant" in has
            else F.array().cast("array<string>")
        ).alias("pollutants"),
    ]
    for c, _ in null_checks:
        missing = F.col(c).isNull() | (is_nan(c) if c == "measurement_value" else F.lit(False))
        aggs.append(F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).cast("bigint").alias(f"_null_{c}"))
    stats = per_key.agg(*aggs).withColumn("_one", F.lit(1))
    if len(present_key) == len(key):
        dup = (F.col("row_count") - F.col("_distinct_keys")).alias("duplicate_count")
    else:
        dup = F.lit(0).cast("bigint").alias("duplicate_count")

    # Expected cities: one row from the scope, joined on a constant key.
    expected = scope.agg(F.sort_array(F.collect_set("city")).alias("_expected")).withColumn("_one", F.lit(1))
    stats = stats.join(expected, "_one")

    if null_checks:
        null_map = F.map_from_arrays(
            F.array(*(F.lit(c) for c, _ in null_checks)),
            F.array(*(F.col(f"_null_{c}") for c, _ in null_checks)),
        )
        any_null = F.greatest(*(F.col(f"_null_{c}") for c, _ in null_checks), F.lit(0)) > 0
    else:
        null_map = F.create_map().cast("map<string,bigint>")
        any_null = F.lit(False)

    allowed_arr = F.array(*(F.lit(p) for p in allowed))
    errors = F.array_compact(
        F.array(
            F.when(F.lit(bool(absent)), F.lit(REPORT_ERRORS[0])),
            F.when(F.col("row_count") == 0, F.lit(REPORT_ERRORS[1])),
            F.when(
                F.lit("city" in has) & (F.col("cities") != F.col("_expected")), F.lit(REPORT_ERRORS[2])
            ),
            F.when(
                F.lit("pollutant" in has) & (F.size(F.array_except("pollutants", allowed_arr)) > 0),
                F.lit(REPORT_ERRORS[3]),
            ),
            F.when(F.col("duplicate_count") > 0, F.lit(REPORT_ERRORS[4])),
            F.when(any_null, F.lit(REPORT_ERRORS[5])),
        )
    )
    return (
        stats.select("*", dup)
        .select(
            "row_count", "cities", "pollutants", "duplicate_count",
            null_map.alias("null_checks"), errors.alias("error_codes"),
        )
        .select(
            F.when(F.size("error_codes") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
            "row_count", "cities", "pollutants", "duplicate_count", "null_checks", "error_codes",
        )
    )


def run_summary(
    silver: DataFrame,
    silver_dataset: str,
    pollutants: Sequence[str] = ALLOWED_POLLUTANTS,
) -> DataFrame:
    """One row summarizing a Silver build.

    Row count, readings per city as a map, the configured pollutant list
    and the earliest and latest reading time as UTC text. Per-city counts
    are aggregated first, so the final step only sees one row per city.
    """
    fmt = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"
    per_city = silver.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("measurement_datetime").alias("lo"),
        F.max("measurement_datetime").alias("hi"),
    )
    total = per_city.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct(F.col("city"), F.col("n").cast("bigint"))))
        ).alias("city_counts"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return total.select(
        F.lit(silver_dataset).alias("silver_dataset"),
        "row_count",
        "city_counts",
        F.array(*(F.lit(p) for p in pollutants)).alias("pollutants"),
        F.struct(
            F.date_format("lo", fmt).alias("min"),
            F.date_format("hi", fmt).alias("max"),
        ).alias("date_range"),
    )


def not_null_failures(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One test row per column: rows where it is null (NaN is not null)."""
    wide = df.agg(*(F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns))
    return wide.unpivot([], list(columns), "column", "failures").select(
        F.concat(F.lit(f"not_null:{table}:"), F.col("column")).alias("test_name"), "failures"
    )


def accepted_values_failures(df: DataFrame, table: str, column: str, values: Iterable[str]) -> DataFrame:
    """One test row: non-null values outside the accepted list."""
    bad = F.col(column).isNotNull() & ~F.col(column).isin(*list(values))
    return df.agg(F.count_if(bad).cast("bigint").alias("failures")).select(
        F.lit(f"accepted_values:{table}:{column}").alias("test_name"), "failures"
    )


def supported_metric_failures(comparison: DataFrame, table: str) -> DataFrame:
    """One test row: comparison rows whose three means are all null."""
    bad = F.coalesce("avg_pm25", "avg_pm10", "avg_no2").isNull()
    return comparison.agg(F.count_if(bad).cast("bigint").alias("failures")).select(
        F.lit(f"supported_metric:{table}:").alias("test_name"), "failures"
    )
