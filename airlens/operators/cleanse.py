"""Bronze to Silver: conform, scope, filter and deduplicate raw readings.

The transform is one declarative plan: a projection that types and
normalizes every raw column, an equi-join to the (broadcast, size-checked)
scope, row filters, and a single shuffle that keeps one row per reading
key. Row-level diagnostics (rejects, duplicates, missing values) reuse the
same projection so they always agree with what the transform keeps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.config import ALLOWED_POLLUTANTS, POLLUTANT_ALIASES, READING_KEY, SILVER_COLUMNS
from airlens.functions.columns import (
    integer_id,
    is_allowed_pollutant,
    is_nan,
    normalize_pollutant,
    parse_measurement_time,
    utc_date,
)
from airlens.operators.scope import scope_for_join
from airlens.schemas import BRONZE_COLUMNS

# Reasons a raw row does not reach deduplication, in the order they are tested.
REJECT_REASONS: tuple[str, ...] = (
    "bad_location_id",
    "unknown_location",
    "bad_datetime",
    "null_value",
    "unsupported_pollutant",
)
PASSED = "passed"


def conform_readings(
    raw: DataFrame,
    aliases: dict[str, str] = POLLUTANT_ALIASES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Type and normalize raw readings, one output row per input row.

    Ids become integers, the parameter a pollutant name, the reading time
    an instant with its UTC day; name and unit are trimmed and coordinates
    renamed. Columns named in `keep` are carried along unchanged.
    """
    ts = parse_measurement_time("datetime")
    return raw.select(
        integer_id("location_id").alias("location_id"),
        integer_id("sensors_id").alias("sensor_id"),
        F.trim("location").alias("location_name"),
        normalize_pollutant("parameter", aliases).alias("pollutant"),
        F.col("value").cast("double").alias("measurement_value"),
        F.trim("units").alias("measurement_unit"),
        ts.alias("measurement_datetime"),
        utc_date(ts).alias("measurement_date"),
        F.col("lat").cast("double").alias("latitude"),
        F.col("lon").cast("double").alias("longitude"),
        F.col("source_file"),
        *(F.col(c).alias(f"raw_{c}") for c in keep),
    )


def enrich_with_scope(conformed: DataFrame, scope: DataFrame) -> DataFrame:
    """Inner join to every scope row with the reading's station id.

    Unknown and unparsable stations drop out; an id listed twice in the
    scope yields one row per listing. A scope from load_scope carries its
    size-checked broadcast hint, so the readings are not shuffled here.
    """
    return conformed.join(scope_for_join(scope), "location_id", "inner")


def keep_usable(df: DataFrame, allowed: Iterable[str] = ALLOWED_POLLUTANTS) -> DataFrame:
    """Rows with a time, a value and a supported pollutant.

    Negative, sentinel, NaN and infinite values are kept on purpose: Silver
    records what stations sent, and the quality checks report it.
    """
    return df.where(
        F.col("measurement_datetime").isNotNull()
        & F.col("measurement_value").isNotNull()
        & is_allowed_pollutant("pollutant", allowed)
    )


def dedup_readings(df: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """One row per reading key; NaN values compare equal, as do nulls.

    The survivor is the row with the least remaining columns (in column
    order, nulls first), so a rerun over the same input always writes the
    same Silver. Rows are shuffled once by the key and ordered within it;
    the key includes the timestamp, so no single key is hot even when one
    station sends a large share of all rows.

    The survivor is found as the row with none before it. A filter on a row
    number would make Spark sort every input split before the shuffle too,
    which takes the memory of a whole split and removes next to nothing.
    """
    rest = [c for c in df.columns if c not in key]
    order = Window.partitionBy(*key).orderBy(*(F.col(c).asc_nulls_first() for c in rest))
    return df.withColumn("_earlier", F.lag(F.lit(1)).over(order)).where(F.col("_earlier").isNull()).drop("_earlier")


def stamp_batch_date(df: DataFrame, batch_date: dt.date | str | None = None) -> DataFrame:
    """Add the batch date: the given one, or today's date in UTC."""
    value = F.lit(str(batch_date)).cast("date") if batch_date else F.current_date()
    return df.withColumn("batch_date", value)


def silver_rows(
    raw: DataFrame,
    scope: DataFrame,
    batch_date: dt.date | str | None = None,
    allowed: Iterable[str] = ALLOWED_POLLUTANTS,
    expected_cities: Iterable[str] | None = None,
    aliases: dict[str, str] = POLLUTANT_ALIASES,
    keep: Sequence[str] = (),
    columns: Sequence[str] = SILVER_COLUMNS,
) -> DataFrame:
    """Typed, scoped, normalized and deduplicated Silver readings.

    `expected_cities` narrows the result to listed cities (case-sensitive);
    by default every scope city is kept. Columns named in `keep` travel
    along as raw_<name>, taken from the surviving row.

    `columns` narrows the result before the shuffle. It must hold the reading
    key. Copies are ranked by the columns left, country first, so the key, the
    country and the day come out as in the full result; other columns may be
    taken from another copy.

    The cheap filters (a value, a supported pollutant) run at the scan. The
    reading-time check is applied after deduplication through a flag
    column: the time is part of the key, so the result is the same, and the
    optimizer cannot push the parse down next to the scan, where it would
    run a second time and, on coarse input, in one task.
    """
    rows = enrich_with_scope(conform_readings(raw, aliases, keep), scope).where(
        F.col("measurement_value").isNotNull() & is_allowed_pollutant("pollutant", allowed)
    )
    if expected_cities is not None:
        rows = rows.where(F.col("city").isin(*list(expected_cities)))
    rows = stamp_batch_date(rows, batch_date)
    extra = [f"raw_{c}" for c in keep]
    flagged = rows.select(*columns, *extra, F.col("measurement_datetime").isNotNull().alias("_timed"))
    return dedup_readings(flagged).where(F.col("_timed")).drop("_timed")


def conformed_with_scope(raw: DataFrame, scope: DataFrame) -> DataFrame:
    """Conformed readings left-joined to the scope, unfiltered.

    Unknown stations get a null city; repeated scope ids multiply rows.
    This is what the raw-data checks measure.
    """
    return conform_readings(raw).join(scope_for_join(scope), "location_id", "left")


def classify_readings(raw: DataFrame, scope: DataFrame) -> DataFrame:
    """Every raw row, unchanged, with the transform's outcome for it.

    Membership in the scope is tested against distinct ids, so a station
    listed twice does not duplicate its raw rows here.
    """
    ids = scope_for_join(scope).select(F.col("location_id").alias("_scope_id")).distinct()
    conformed = raw.select(
        *BRONZE_COLUMNS,
        integer_id("location_id").alias("_loc"),
        parse_measurement_time("datetime").alias("_ts"),
        normalize_pollutant("parameter").alias("_pollutant"),
    )
    joined = conformed.join(ids, F.col("_loc") == F.col("_scope_id"), "left")
    outcome = (
        F.when(F.col("_loc").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("_scope_id").isNull(), F.lit(REJECT_REASONS[1]))
        .when(F.col("_ts").isNull(), F.lit(REJECT_REASONS[2]))
        .when(F.col("value").isNull(), F.lit(REJECT_REASONS[3]))
        .when(~is_allowed_pollutant("_pollutant"), F.lit(REJECT_REASONS[4]))
        .otherwise(F.lit(PASSED))
    )
    return joined.select(*BRONZE_COLUMNS, outcome.alias("outcome"))


def bronze_rejects(raw: DataFrame, scope: DataFrame) -> DataFrame:
    """Raw rows the transform drops, with the first reason each one fails."""
    return (
        classify_readings(raw, scope)
        .where(F.col("outcome") != PASSED)
        .withColumnRenamed("outcome", "reason")
    )


def bronze_reject_counts(raw: DataFrame, scope: DataFrame) -> DataFrame:
    """Raw rows per outcome: 'passed' or a reject reason. Counts sum to the raw rows."""
    return (
        classify_readings(raw, scope)
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def bronze_duplicate_count(raw: DataFrame, scope: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """Surplus raw readings repeating a reading key, before any filter.

    Nulls and NaN compare equal, so the distinct count groups on the key
    (a plain count of distinct tuples would skip rows holding a null).
    """
    rows = conformed_with_scope(raw, scope)
    per_key = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
    ).select(
        F.coalesce("total_rows", F.lit(0).cast("bigint")).alias("total_rows"),
        "distinct_keys",
        (F.coalesce("total_rows", F.lit(0).cast("bigint")) - F.col("distinct_keys")).alias("duplicate_count"),
    )


def null_counts(df: DataFrame, columns: Sequence[str], nan_columns: Sequence[str] = ()) -> DataFrame:
    """Rows missing each column, NaN counted as missing for `nan_columns`.

    One aggregation pass over the data, then unpivoted to one row per column.
    """
    present = [c for c in columns if c in df.columns]
    aggs = []
    for c in present:
        missing = F.col(c).isNull()
        if c in nan_columns:
            missing = missing | is_nan(c)
        aggs.append(F.count_if(missing).cast("bigint").alias(c))
    wide = df.agg(*aggs)
    return wide.unpivot([], present, "column_name", "null_count")


def bronze_null_counts(raw: DataFrame, scope: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """Missing values per reading-key column of the conformed, unfiltered readings."""
    return null_counts(conformed_with_scope(raw, scope), key, nan_columns=("measurement_value",))


def parameter_name_profile(raw: DataFrame, allowed: Iterable[str] = ALLOWED_POLLUTANTS) -> DataFrame:
    """Each raw parameter spelling, its normalized name, whether it is kept, and its rows."""
    counted = raw.groupBy(F.col("parameter").alias("raw_parameter")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    pollutant = normalize_pollutant("raw_parameter")
    return counted.select(
        "raw_parameter",
        pollutant.alias("pollutant"),
        is_allowed_pollutant(pollutant, allowed).alias("supported"),
        "row_count",
    )


def unexpected_pollutants(raw: DataFrame, allowed: Iterable[str] = ALLOWED_POLLUTANTS) -> DataFrame:
    """Normalized quantities outside the supported pollutants, with raw row counts."""
    pollutant = normalize_pollutant("parameter")
    return (
        raw.select(pollutant.alias("pollutant"))
        .where(F.col("pollutant").isNotNull() & ~F.col("pollutant").isin(*list(allowed)))
        .groupBy("pollutant")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
