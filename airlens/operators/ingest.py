"""Ingest selection: which archive files to land, and checks on the landed tree.

The archive listing and the landed-file listing are tables with one row per
object. Selection is a join of that listing with the registry's station ids
and the months a run covers, so it scales with the number of files, not
with a loop over stations. Keys are compared as written: a zero-padded
registry id matches only keys written the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.config import BACKFILL_YEARS, DEFAULT_AS_OF
from airlens.functions.columns import (
    casefold,
    file_day,
    is_blank,
    is_station_file,
    key_location_text,
    key_parts,
    parse_measurement_time,
    strip_ws,
)
from airlens.operators.scope import registry_ids

# Station, year and month text of a key under the records prefix.
_PARTITION_PREFIX = r"^records/csv\.gz/locationid=([^/]+)/year=([^/]+)/month=([^/]+)/"


def _as_of_col(as_of: dt.date | str | None) -> Column:
    return F.lit(str(as_of or DEFAULT_AS_OF)).cast("date")


def partition_text(key: str | Column) -> tuple[Column, Column, Column]:
    """(station text, year text, month text) of a key under the records prefix, else nulls."""
    k = F.col(key) if isinstance(key, str) else key
    ok = k.rlike(_PARTITION_PREFIX)
    return tuple(F.when(ok, F.regexp_extract(k, _PARTITION_PREFIX, i)) for i in (1, 2, 3))


def backfill_partitions(
    registry: DataFrame, as_of: dt.date | str | None = None, years_back: int = BACKFILL_YEARS
) -> DataFrame:
    """Every (station, year, month) from January `years_back` years before as_of through its month.

    Each registry id expands into its months with a generator, not a join.
    """
    d = _as_of_col(as_of)
    months = F.sequence(
        F.make_date(F.year(d) - years_back, F.lit(1), F.lit(1)),
        F.trunc(d, "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    return registry_ids(registry).select("location_id", F.explode(months).alias("_m")).select(
        "location_id", F.year("_m").alias("year"), F.month("_m").alias("month")
    )


def archive_station_files(listing: DataFrame) -> DataFrame:
    """Listing rows of station-day files, with the partition text parsed from the key."""
    loc, year, month = partition_text("object_key")
    return listing.where(F.col("object_key").endswith(".csv.gz")).select(
        "*",
        loc.alias("_loc"),
        year.alias("_year"),
        month.alias("_month"),
    ).where(F.col("_loc").isNotNull())


def select_backfill_files(
    registry: DataFrame, archive: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Archive files inside the backfill months of registered stations.

    The grain is the month, so files dated after as_of in its month count.
    The partition table is small (stations x months) and is broadcast
    after a size check; the listing itself is never shuffled.
    """
    parts = backfill_partitions(registry, as_of).select(
        F.col("location_id").alias("_loc"),
        F.lpad(F.col("year").cast("string"), 4, "0").alias("_year"),
        F.lpad(F.col("month").cast("string"), 2, "0").alias("_month"),
        "location_id",
        "year",
        "month",
    )
    files = archive_station_files(archive)
    return files.join(parts, ["_loc", "_year", "_month"], "inner").select(
        "object_key", "location_id", "year", "month", "size_bytes"
    )


def landed_keys(landed: DataFrame) -> DataFrame:
    """Distinct keys of the landed tree."""
    return landed.select("object_key").distinct()


def mark_landed(candidates: DataFrame, landed: DataFrame, flag: str = "already_landed") -> DataFrame:
    """Candidates with a flag telling whether their key is already landed (exact text)."""
    keys = landed_keys(landed).withColumn(flag, F.lit(True))
    return candidates.join(keys, "object_key", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def select_new_files(candidates: DataFrame, landed: DataFrame, overwrite: bool = False) -> DataFrame:
    """Idempotent ingest: candidates not landed yet, or all of them under overwrite.

    Identity is the key only; size and time are ignored. Landing the
    result and selecting again returns nothing.
    """
    if overwrite:
        return candidates
    return candidates.join(landed_keys(landed), "object_key", "left_anti")


def latest_file_per_location(
    registry: DataFrame, archive: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Per registered station, the greatest key of as_of's year or the year before.

    Keys are compared in plain character order and are not bounded by
    as_of. Stations without such a file give no row.
    """
    d = _as_of_col(as_of)
    files = archive_station_files(archive).where(
        F.col("_year").isin(F.year(d).cast("string"), (F.year(d) - 1).cast("string"))
    )
    ids = registry_ids(registry).select(F.col("location_id").alias("_loc"))
    return (
        files.join(ids, "_loc", "left_semi")
        .groupBy(F.col("_loc").alias("location_id"))
        .agg(F.max("object_key").alias("object_key"))
    )


def daily_ingest_report(
    registry: DataFrame, archive: DataFrame, landed: DataFrame, as_of: dt.date | str | None = None, overwrite: bool = False
) -> DataFrame:
    """What a daily ingest scans and downloads, per registered station and in total.

    A station's files are those of as_of's year and the year before. It downloads
    its newest one unless that has landed already, or in any case under overwrite.
    """
    d = _as_of_col(as_of)
    files = archive_station_files(archive).where(F.col("_year").isin(F.year(d).cast("string"), (F.year(d) - 1).cast("string")))
    scanned = files.groupBy(F.col("_loc").alias("location_id")).agg(F.count_distinct("object_key").alias("files_scanned"), F.max("object_key").alias("object_key"))
    stations = mark_landed(registry_ids(registry).join(scanned, "location_id", "left"), landed, "_landed").select(
        F.lit("station").alias("level"),
        "location_id",
        F.coalesce("files_scanned", F.lit(0)).cast("bigint").alias("files_scanned"),
        (F.col("object_key").isNotNull() & (F.lit(overwrite) | ~F.col("_landed"))).cast("bigint").alias("files_downloaded"),
        F.col("object_key").isNull().cast("bigint").alias("stations_without_files"),
    )
    counts = ("files_scanned", "files_downloaded", "stations_without_files")
    total = stations.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts))
    return stations.unionByName(total.withColumns({"level": F.lit("total"), "location_id": F.lit(None).cast("string")}))


def missing_locations(registry: DataFrame, landed: DataFrame) -> DataFrame:
    """Registered stations with no landed station-day file, judged by key only.

    An empty landed file still covers its station.
    """
    rows = registry.select(
        strip_ws("location_id").alias("location_id"),
        strip_ws("city").alias("city"),
        strip_ws("country").alias("country"),
    ).where(~is_blank("location_id")).distinct()
    covered = (
        landed.where(is_station_file("object_key"))
        .select(key_location_text("object_key").alias("location_id"))
        .where(F.col("location_id").isNotNull())
        .distinct()
    )
    return rows.join(covered, "location_id", "left_anti")


def ingest_counts(
    registry: DataFrame,
    archive: DataFrame,
    landed: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Files scanned and still to download per station-month, per station and in total.

    Month rows cover every backfill partition (zeros where no file
    exists); station rows have null year and month; the total row has all
    three null.
    """
    parts = backfill_partitions(registry, as_of)
    files = mark_landed(select_backfill_files(registry, archive, as_of), landed, "_landed")
    per_month = files.groupBy("location_id", "year", "month").agg(
        F.count(F.lit(1)).alias("files_scanned"),
        F.count_if(~F.col("_landed")).alias("files_downloaded"),
    )
    months = parts.join(per_month, ["location_id", "year", "month"], "left").select(
        F.lit("month").alias("level"),
        "location_id",
        "year",
        "month",
        F.coalesce("files_scanned", F.lit(0)).cast("bigint").alias("files_scanned"),
        F.coalesce("files_downloaded", F.lit(0)).cast("bigint").alias("files_downloaded"),
    )
    stations = months.groupBy("location_id").agg(
        F.sum("files_scanned").alias("files_scanned"), F.sum("files_downloaded").alias("files_downloaded")
    ).select(
        F.lit("station").alias("level"), "location_id",
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
        F.col("files_scanned").cast("bigint"), F.col("files_downloaded").cast("bigint"),
    )
    total = months.agg(
        F.coalesce(F.sum("files_scanned"), F.lit(0)).cast("bigint").alias("files_scanned"),
        F.coalesce(F.sum("files_downloaded"), F.lit(0)).cast("bigint").alias("files_downloaded"),
    ).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("location_id"),
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
        "files_scanned", "files_downloaded",
    )
    return months.unionByName(stations).unionByName(total)


def file_manifest(archive: DataFrame, landed: DataFrame) -> DataFrame:
    """Station-day files of the archive and the landed tree, with station, year and month.

    Only well-formed keys ending '.csv.gz' are listed; a key listed twice
    gives one row with its largest size.
    """
    sides = archive.select(F.lit("archive").alias("side"), "object_key", "size_bytes").unionByName(
        landed.select(F.lit("landed").alias("side"), "object_key", "size_bytes")
    )
    loc, year, month = key_parts("object_key")
    return (
        sides.where(F.col("object_key").endswith(".csv.gz") & loc.isNotNull())
        .groupBy("side", "object_key")
        .agg(F.max("size_bytes").alias("size_bytes"))
        .select(
            "side", "object_key",
            key_parts("object_key")[0].alias("location_id"),
            key_parts("object_key")[1].alias("year"),
            key_parts("object_key")[2].alias("month"),
            F.col("size_bytes").cast("bigint").alias("size_bytes"),
        )
    )


def landed_archive_reconciliation(archive: DataFrame, landed: DataFrame) -> DataFrame:
    """Every key of either listing: archive size, latest landed size, landings and status.

    The latest landing is the one with the greatest landed_at, the larger
    size on equal times. Status is not_landed, gone_upstream,
    size_mismatch or match.
    """
    a = archive.groupBy("object_key").agg(F.max("size_bytes").alias("archive_size"))
    latest = F.max(F.struct("landed_at", "size_bytes"))
    b = landed.groupBy("object_key").agg(
        latest.getField("size_bytes").alias("landed_size"),
        F.count(F.lit(1)).alias("landings"),
    )
    j = a.withColumn("_in_a", F.lit(True)).join(b.withColumn("_in_b", F.lit(True)), "object_key", "full_outer")
    status = (
        F.when(F.col("_in_b").isNull(), F.lit("not_landed"))
        .when(F.col("_in_a").isNull(), F.lit("gone_upstream"))
        .when(~F.col("archive_size").eqNullSafe(F.col("landed_size")), F.lit("size_mismatch"))
        .otherwise(F.lit("match"))
    )
    return j.select(
        "object_key",
        F.col("archive_size").cast("bigint"),
        F.col("landed_size").cast("bigint"),
        F.coalesce("landings", F.lit(0)).cast("bigint").alias("landings"),
        status.alias("status"),
    )


def bronze_file_profile(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per landed station-day file: rows read, unparsable times, and the span of times.

    The readings are aggregated per source file before the join, so the
    join sees one row per file.
    """
    ts = parse_measurement_time("datetime")
    per_file = raw.groupBy(F.col("source_file").alias("object_key")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(ts.isNull()).alias("bad_time_rows"),
        F.min(ts).alias("min_time"),
        F.max(ts).alias("max_time"),
    )
    files = landed.where(F.col("object_key").endswith(".csv.gz")).select("object_key").distinct()
    return files.join(per_file, "object_key", "left").select(
        "object_key",
        file_day("object_key").alias("file_day"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("bad_time_rows", F.lit(0)).cast("bigint").alias("bad_time_rows"),
        "min_time",
        "max_time",
    )


def verify_bronze(registry: DataFrame, snapshot: DataFrame, landed: DataFrame) -> DataFrame:
    """Ordered checks of the landed tree, up to and including the first failure.

    1 files_exist, 2 snapshot_valid, 3 snapshot_matches_registry,
    4 locations_covered. Each check is one small aggregation; the four
    one-row results are stacked and cut after the first failing check.
    """
    files = landed.where(is_station_file("object_key")).agg(
        F.count_distinct("object_key").cast("bigint").alias("n")
    ).select(F.lit(1).alias("check_order"), F.lit("files_exist").alias("check_name"),
             (F.col("n") > 0).alias("passed"), F.col("n").alias("detail_count"))

    blank_row = is_blank("location_id") | is_blank("city") | is_blank("country")
    snap = snapshot.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(blank_row).cast("bigint").alias("n")
    ).select(F.lit(2).alias("check_order"), F.lit("snapshot_valid").alias("check_name"),
             ((F.col("rows") > 0) & (F.col("n") == 0)).alias("passed"), F.col("n").alias("detail_count"))

    def tuples(df: DataFrame, drop_blank_id: bool) -> DataFrame:
        t = df.select(
            strip_ws("location_id").alias("location_id"),
            casefold(strip_ws("city")).alias("city"),
            strip_ws("country").alias("country"),
        )
        if drop_blank_id:
            t = t.where(~is_blank("location_id"))
        return t.distinct()

    keys = ["location_id", "city", "country"]
    reg_t = tuples(registry, True).withColumn("_r", F.lit(True))
    snap_t = tuples(snapshot, False).withColumn("_s", F.lit(True))
    diff = reg_t.join(snap_t, [reg_t[k].eqNullSafe(snap_t[k]) for k in keys], "full_outer").agg(
        F.count_if(F.col("_r").isNull() | F.col("_s").isNull()).cast("bigint").alias("n")
    ).select(F.lit(3).alias("check_order"), F.lit("snapshot_matches_registry").alias("check_name"),
             (F.col("n") == 0).alias("passed"), F.col("n").alias("detail_count"))

    covered = (
        landed.where(is_station_file("object_key"))
        .select(key_location_text("object_key").alias("location_id"))
        .distinct()
    )
    uncovered = registry_ids(registry).join(covered, "location_id", "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    ).select(F.lit(4).alias("check_order"), F.lit("locations_covered").alias("check_name"),
             (F.col("n") == 0).alias("passed"), F.col("n").alias("detail_count"))

    checks = files.unionByName(snap).unionByName(diff).unionByName(uncovered)
    first_fail = checks.agg(
        F.coalesce(F.min(F.when(~F.col("passed"), F.col("check_order"))), F.lit(4)).alias("_stop")
    ).withColumn("_one", F.lit(1))
    return (
        checks.withColumn("_one", F.lit(1))
        .join(first_fail, "_one")
        .where(F.col("check_order") <= F.col("_stop"))
        .select(F.col("check_order").cast("int"), "check_name", "passed", "detail_count")
    )
