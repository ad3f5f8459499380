"""The station registry: the scope of stations the jobs process.

The registry is small next to the readings (a row per station), but it is
still read as a table, never as driver-side Python rows, so the same code
serves a registry of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.config import DEFAULT_EXPECTED_SCOPE_ROWS
from airlens.functions.columns import casefold, integer_id, is_blank, strip_ws


class EmptyScopeError(ValueError):
    """No usable registry row remains."""


def load_scope(registry: DataFrame, require_rows: bool = True) -> DataFrame:
    """The transform's scope: trimmed fields, country upper-cased, incomplete rows dropped.

    Rows whose id, city or country is blank after removing surrounding
    whitespace (tabs included) are dropped; null counts as blank. Repeated
    rows and repeated ids stay. Raises EmptyScopeError when no row remains
    and `require_rows` is set.
    """
    scope = registry.select(
        strip_ws("location_id").alias("location_id"),
        strip_ws("city").alias("city"),
        F.upper(strip_ws("country")).alias("country"),
    ).where(~is_blank("location_id") & ~is_blank("city") & ~is_blank("country"))
    if require_rows and scope.isEmpty():
        raise EmptyScopeError("the station registry has no row with an id, a city and a country")
    return scope


def scope_for_join(scope: DataFrame) -> DataFrame:
    """Scope rows keyed by the integer station id, as readings are joined to it."""
    return scope.select(
        integer_id("location_id").alias("location_id"), "city", "country"
    ).where(F.col("location_id").isNotNull())


def registry_ids(registry: DataFrame) -> DataFrame:
    """Distinct registry ids, trimmed, blanks dropped, kept as written."""
    return (
        registry.select(strip_ws("location_id").alias("location_id"))
        .where(~is_blank("location_id"))
        .distinct()
    )


def validate_scope(registry: DataFrame, expected_rows: int | None = DEFAULT_EXPECTED_SCOPE_ROWS) -> DataFrame:
    """One row of registry checks, run before ingest.

    Counts all rows, rows with a blank id, rows with a blank city or
    country, surplus rows of repeated non-blank ids and distinct
    (case-folded city, upper-cased country) pairs. `valid` holds when no
    row is blank or repeated and, unless `expected_rows` is None, the row
    count and the number of city-country pairs both equal it.
    """
    r = registry.select(
        strip_ws("location_id").alias("id"),
        strip_ws("city").alias("city"),
        strip_ws("country").alias("country"),
    )
    id_blank = is_blank("id")
    place_blank = is_blank("city") | is_blank("country")
    pair = F.when(~place_blank, F.struct(casefold("city").alias("c"), F.upper("country").alias("k")))
    stats = r.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(id_blank).alias("blank_id_rows"),
        F.count_if(place_blank).alias("blank_city_or_country_rows"),
        (F.count_if(~id_blank) - F.count_distinct(F.when(~id_blank, F.col("id")))).alias("repeated_id_rows"),
        F.count_distinct(pair).alias("distinct_city_country"),
    )
    clean = (
        (F.col("blank_id_rows") == 0)
        & (F.col("blank_city_or_country_rows") == 0)
        & (F.col("repeated_id_rows") == 0)
    )
    if expected_rows is not None:
        clean = clean & (F.col("row_count") == expected_rows) & (F.col("distinct_city_country") == expected_rows)
    return stats.select(
        *(F.col(c).cast("bigint").alias(c) for c in (
            "row_count", "blank_id_rows", "blank_city_or_country_rows",
            "repeated_id_rows", "distinct_city_country",
        )),
        clean.alias("valid"),
    )


def _comparable(df: DataFrame) -> DataFrame:
    """Registry rows as compared with the snapshot: complete, trimmed, folded."""
    return (
        df.select(
            strip_ws("location_id").alias("location_id"),
            casefold(strip_ws("city")).alias("city"),
            F.upper(strip_ws("country")).alias("country"),
        )
        .where(~is_blank("location_id") & ~is_blank("city") & ~is_blank("country"))
        .distinct()
    )


def reconcile_scope(registry: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Tuples found on exactly one side of registry and saved snapshot.

    No row means the snapshot still describes the registry; any row means
    the scope is stale and the transform must stop.
    """
    reg = _comparable(registry)
    snap = _comparable(snapshot)
    keys = ["location_id", "city", "country"]
    return (
        reg.withColumn("in_registry", F.lit(True))
        .join(snap.withColumn("in_snapshot", F.lit(True)), keys, "full_outer")
        .where(F.col("in_registry").isNull() | F.col("in_snapshot").isNull())
        .select(
            F.when(F.col("in_snapshot").isNull(), F.lit("registry_only"))
            .otherwise(F.lit("snapshot_only"))
            .alias("side"),
            *keys,
        )
    )
