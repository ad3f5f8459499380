"""Jobs of the ingest step: validate the registry, choose files to land, verify Bronze.

Landing a file means recording it in the landed-files log kept next to the
run's other outputs; a transfer tool copies the recorded keys. Because the
log is a table, a rerun after a stop selects only keys not yet recorded.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import DEFAULT_AS_OF, DEFAULT_EXPECTED_SCOPE_ROWS, materialize, new_output_dir, prepare_session
from airlens.functions.columns import is_blank, strip_ws
from airlens.operators import ingest as ops
from airlens.operators import scope as scope_ops
from airlens.sources import sinks, tables

log = logging.getLogger(__name__)


def validate_scope(
    spark: SparkSession, root: str, expected_rows: int | None = DEFAULT_EXPECTED_SCOPE_ROWS
) -> DataFrame:
    """Registry checks run before ingest: size, blanks, repeats, city-country pairs."""
    prepare_session(spark)
    return scope_ops.validate_scope(tables.registry(spark, root), expected_rows)


def reconcile_scope(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the saved registry snapshot and the current registry."""
    prepare_session(spark)
    return scope_ops.reconcile_scope(tables.registry(spark, root), tables.snapshot(spark, root))


def backfill_partitions(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Year-month partitions a backfill must cover, per registered station."""
    return ops.backfill_partitions(tables.registry(spark, root), as_of)


def select_backfill_files(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Archive station-day files inside the backfill partitions."""
    return ops.select_backfill_files(tables.registry(spark, root), tables.archive(spark, root), as_of).drop(
        "size_bytes"
    )


def select_new_files(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, overwrite: bool = False
) -> DataFrame:
    """Backfill candidates not landed yet (or all under overwrite)."""
    candidates = ops.select_backfill_files(tables.registry(spark, root), tables.archive(spark, root), as_of)
    return ops.select_new_files(candidates, tables.landed(spark, root), overwrite).select(
        "object_key", F.col("size_bytes").cast("bigint")
    )


def latest_file_per_location(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per registered station, the newest archive file of the current or previous year."""
    return ops.latest_file_per_location(tables.registry(spark, root), tables.archive(spark, root), as_of)


def missing_locations(spark: SparkSession, root: str) -> DataFrame:
    """Registered stations without any landed station-day file."""
    return ops.missing_locations(tables.registry(spark, root), tables.landed(spark, root))


def ingest_counts(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Files scanned and to download per station-month, per station and in total."""
    return ops.ingest_counts(
        tables.registry(spark, root), tables.archive(spark, root), tables.landed(spark, root), as_of
    )


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Station-day files of archive and landed tree as a table."""
    return ops.file_manifest(tables.archive(spark, root), tables.landed(spark, root))


def landed_archive_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keys not landed, landed keys gone upstream, and size mismatches."""
    return ops.landed_archive_reconciliation(tables.archive(spark, root), tables.landed(spark, root))


def bronze_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows, unparsable times and the span of reading times."""
    prepare_session(spark)
    return ops.bronze_file_profile(tables.landed(spark, root), tables.readings(spark, root))


def verify_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Ordered Bronze checks up to the first failure."""
    return ops.verify_bronze(tables.registry(spark, root), tables.snapshot(spark, root), tables.landed(spark, root))


def trimmed_registry(registry: DataFrame) -> DataFrame:
    """The registry as the ingest saves it: fields trimmed, blank ids dropped, case kept."""
    return registry.select(
        strip_ws("location_id").alias("location_id"),
        strip_ws("city").alias("city"),
        strip_ws("country").alias("country"),
    ).where(~is_blank("location_id"))


def land_files(spark: SparkSession, selected: DataFrame, log_dir: str, overwrite: bool = False) -> DataFrame:
    """Record selected files in the landed-files log, skipping keys already recorded.

    With `overwrite`, recorded keys are landed again and get another record.

    The log is appended through Spark's commit protocol, so a rerun after a
    stop records exactly the keys still missing.
    """
    already = sinks.read_if_present(spark, log_dir)
    todo = selected if already is None or overwrite else selected.join(already.select("object_key"), "object_key", "left_anti")
    record = todo.select(
        "object_key", F.col("size_bytes").cast("bigint"), F.current_timestamp().alias("landed_at")
    ).dropDuplicates(["object_key"])
    record.write.mode("append").parquet(log_dir)
    return spark.read.parquet(log_dir)


def ingest_backfill(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    overwrite: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill ingest: select every look-back file of each registered station.

    Writes the trimmed registry as the new snapshot, lands the files that
    need it, and returns one row per selected key with whether it was
    already landed before this run. Two reports stand next to the log: files
    scanned and to download (`file_counts`) and `stations_without_files`.
    """
    prepare_session(spark)
    out_dir = out_dir or new_output_dir(spark, "ingest-backfill")
    registry = tables.registry(spark, root)
    landed = tables.landed(spark, root)
    sinks.write_csv_snapshot(trimmed_registry(registry), f"{out_dir}/location_metadata")
    candidates = ops.select_backfill_files(registry, tables.archive(spark, root), as_of)
    to_land = ops.select_new_files(candidates, landed, overwrite)
    land_files(spark, to_land.select("object_key", "size_bytes"), f"{out_dir}/landed_log", overwrite)
    sinks.write_table(ops.ingest_counts(registry, tables.archive(spark, root), landed, as_of), f"{out_dir}/file_counts")
    sinks.write_table(ops.missing_locations(registry, candidates), f"{out_dir}/stations_without_files")
    return ops.mark_landed(candidates, landed).select(
        "object_key", "location_id", "year", "month", "already_landed"
    )


def ingest_daily(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    overwrite: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Daily ingest: per station the newest file of this or last year, and whether it needs landing.

    Next to the log stand `stations_without_files` and `file_counts`, the files scanned
    and downloaded per station and in total.
    """
    prepare_session(spark)
    out_dir = out_dir or new_output_dir(spark, "ingest-daily")
    registry = tables.registry(spark, root)
    archive = tables.archive(spark, root)
    landed = tables.landed(spark, root)
    sinks.write_csv_snapshot(trimmed_registry(registry), f"{out_dir}/location_metadata")
    sinks.write_table(ops.daily_ingest_report(registry, archive, landed, as_of, overwrite), f"{out_dir}/file_counts")
    latest = ops.latest_file_per_location(registry, archive, as_of)
    flagged = ops.mark_landed(latest, landed, "_landed").select(
        "location_id", "object_key", (F.lit(overwrite) | ~F.col("_landed")).alias("needs_landing")
    )
    sizes = archive.select("object_key", "size_bytes")
    land_files(
        spark,
        flagged.where("needs_landing").join(sizes, "object_key", "left").select("object_key", "size_bytes"),
        f"{out_dir}/landed_log",
        overwrite,
    )
    sinks.write_table(ops.missing_locations(registry, latest), f"{out_dir}/stations_without_files")
    return flagged


def daily_ingest_report(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, overwrite: bool = False
) -> DataFrame:
    """Files that a daily ingest scans and downloads, per station and in total; warns of stations without files."""
    report = materialize(
        ops.daily_ingest_report(tables.registry(spark, root), tables.archive(spark, root), tables.landed(spark, root), as_of, overwrite),
        "daily-ingest-report",
    )
    for row in report.where("level = 'station' and stations_without_files = 1").select("location_id").toLocalIterator():
        log.warning("station %s has no archive file of this or last year", row.location_id)
    return report
