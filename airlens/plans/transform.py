"""Jobs of the transform step: registry scope, Silver build, raw-data checks.

Each job takes a session and the folder holding the input tables, reads
what it needs and returns a DataFrame. Jobs that store data write below the
session's shared checkpoint folder (or a folder the caller names) and
return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import SILVER_COLUMNS, new_output_dir, prepare_session
from airlens.operators import cleanse, quality, scope as scope_ops
from airlens.sources import bronze, sinks, tables


class NoSilverRowsError(RuntimeError):
    """Every raw row was filtered out; nothing was written."""


def load_scope(spark: SparkSession, root: str) -> DataFrame:
    """The registry as the transform's scope (trimmed, country upper-cased, complete rows)."""
    prepare_session(spark)
    return scope_ops.load_scope(tables.registry(spark, root))


def silver(
    spark: SparkSession,
    root: str,
    batch_date: dt.date | str | None = None,
    keep: tuple[str, ...] = (),
    columns: tuple[str, ...] = SILVER_COLUMNS,
) -> DataFrame:
    """Silver rows computed from the raw readings, not stored."""
    prepare_session(spark)
    return cleanse.silver_rows(
        tables.readings(spark, root),
        scope_ops.load_scope(tables.registry(spark, root)),
        batch_date=batch_date,
        keep=keep,
        columns=columns,
    )


def build_and_store_silver(
    spark: SparkSession,
    raw: DataFrame,
    scope: DataFrame,
    silver_dir: str,
    batch_date: dt.date | str | None = None,
    mode: str = "overwrite",
    summary_dir: str | None = None,
) -> DataFrame:
    """Build Silver from raw rows, store it, write the run summary, return it read back.

    Stops before writing anything when no raw row survives the filters.
    Filtering never removes all rows by itself through deduplication, so
    emptiness is tested before the shuffle, on the narrow scan only.
    """
    usable = cleanse.keep_usable(cleanse.enrich_with_scope(cleanse.conform_readings(raw), scope))
    if usable.isEmpty():
        raise NoSilverRowsError("no raw reading survives the transform; Silver is left untouched")
    rows = cleanse.silver_rows(raw, scope, batch_date=batch_date)
    sinks.write_silver(rows, silver_dir, mode=mode)
    stored = sinks.read_silver(spark, silver_dir).select(*SILVER_COLUMNS)
    if summary_dir is not None:
        sinks.write_json_document(quality.run_summary(stored, silver_dir), summary_dir)
    return stored


def bronze_to_silver(
    spark: SparkSession,
    root: str,
    batch_date: dt.date | str | None = None,
    silver_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Transform all raw readings into Silver, replacing the whole stored dataset.

    Raw readings come from the readings table, or from the gzip CSV files
    below `raw_dir` when given.
    Writes Silver partitioned by batch_date and a run summary document next
    to it, and returns the stored Silver. Deterministic deduplication makes
    a rerun after a failure store the same rows.
    """
    prepare_session(spark)
    silver_dir = silver_dir or new_output_dir(spark, "silver")
    scope = scope_ops.load_scope(tables.registry(spark, root))
    raw = tables.readings(spark, root) if raw_dir is None else bronze.read_archive_tree(spark, raw_dir)
    return build_and_store_silver(
        spark, raw, scope, silver_dir,
        batch_date=batch_date, mode="overwrite", summary_dir=silver_dir + "_summary",
    )


def csv_archive_to_silver(
    spark: SparkSession, root: str, batch_date: dt.date | str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Build Silver from archive files as they come: gzip CSV files at their keys.

    The fetched files are stored below `archive` in `out_dir`, then that folder is
    transformed. Silver and its run summary are replaced as in `bronze_to_silver`.
    """
    out_dir = out_dir or new_output_dir(spark, "csv-archive")
    archive_dir = f"{out_dir}/archive"
    bronze.store_files(tables.incoming(spark, root), archive_dir)
    return bronze_to_silver(spark, root, batch_date=batch_date, silver_dir=f"{out_dir}/silver", raw_dir=archive_dir)


def new_file_keys(landed: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Distinct keys with some landing after `since`."""
    return (
        landed.where(F.col("landed_at") > F.lit(str(since)).cast("timestamp"))
        .select(F.col("object_key").alias("source_file"))
        .distinct()
    )


def bronze_to_silver_append(
    spark: SparkSession,
    root: str,
    batch_date: dt.date | str = "2026-03-11",
    since: dt.datetime | str = "2026-03-01 00:00:00",
    silver_dir: str | None = None,
) -> DataFrame:
    """Silver rows of files landed after `since`, stored as a batch partition of their own.

    A rerun replaces its own partition.

    Deduplication runs within the new rows only, so readings already
    stored may repeat; earlier partitions are not touched. Returns the
    appended batch as stored.
    """
    prepare_session(spark)
    silver_dir = silver_dir or new_output_dir(spark, "silver-append")
    raw = tables.readings(spark, root)
    fresh = raw.join(new_file_keys(tables.landed(spark, root), since), "source_file", "left_semi")
    scope = scope_ops.load_scope(tables.registry(spark, root))
    stored = build_and_store_silver(spark, fresh, scope, silver_dir, batch_date=batch_date, mode="dynamic")
    return stored.where(F.col("batch_date") == F.lit(str(batch_date)).cast("date"))


def silver_merge_new_files(
    spark: SparkSession,
    root: str,
    since: dt.datetime | str = "2026-03-01 00:00:00",
    old_batch: dt.date | str = "2026-03-01",
    new_batch: dt.date | str = "2026-03-11",
    silver_dir: str | None = None,
) -> DataFrame:
    """Build stored Silver from files landed by `since`, then merge the later files into it.

    Only the new batch partition is written in the merge (dynamic partition
    overwrite), so a rerun after a stop rewrites that partition alone and
    gives the same dataset.
    """
    from airlens.config import READING_KEY

    prepare_session(spark)
    silver_dir = silver_dir or new_output_dir(spark, "silver-merge")
    raw = tables.readings(spark, root)
    landed = tables.landed(spark, root)
    scope = scope_ops.load_scope(tables.registry(spark, root))
    first_landing = landed.groupBy(F.col("object_key").alias("source_file")).agg(
        F.min("landed_at").alias("_first")
    )
    cutoff = F.lit(str(since)).cast("timestamp")
    early = first_landing.where(F.col("_first") <= cutoff).select("source_file")
    old_raw = raw.join(early, "source_file", "left_semi")
    new_raw = raw.join(early, "source_file", "left_anti")

    stored = build_and_store_silver(spark, old_raw, scope, silver_dir, batch_date=old_batch, mode="overwrite")
    incoming = cleanse.silver_rows(new_raw, scope, batch_date=new_batch)
    del stored
    # Keys stored by earlier batches; the new batch's own partition is left
    # out so that a rerun rewrites it identically.
    kept = sinks.read_silver(spark, silver_dir).where(
        F.col("batch_date") != F.lit(str(new_batch)).cast("date")
    )
    fresh = incoming.join(kept.select(*READING_KEY), list(READING_KEY), "left_anti")
    sinks.write_silver(fresh.select(*SILVER_COLUMNS), silver_dir, mode="dynamic")
    return sinks.read_silver(spark, silver_dir).select(*SILVER_COLUMNS)


def run_summary(
    spark: SparkSession, root: str, silver_dataset: str = "silver", out_dir: str | None = None
) -> DataFrame:
    """Summary of a Silver build (rows, rows per city, pollutants, time range), stored as one JSON document."""
    summary = quality.run_summary(silver(spark, root), silver_dataset)
    out_dir = out_dir or new_output_dir(spark, "run-summary")
    sinks.write_json_document(summary, out_dir)
    return spark.read.schema(summary.schema).json(out_dir)


def city_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver readings per city."""
    return quality.city_counts(silver(spark, root))


def silver_quality_report(spark: SparkSession, root: str, silver_dir: str | None = None) -> DataFrame:
    """Quality gate on stored Silver, written as one JSON document and returned.

    With `silver_dir` the Silver stored there is checked as it is; otherwise
    Silver is built first.
    """
    prepare_session(spark)
    if silver_dir is None:
        silver_dir = new_output_dir(spark, "silver")
        bronze_to_silver(spark, root, silver_dir=silver_dir)
    scope = scope_ops.load_scope(tables.registry(spark, root))
    report = quality.silver_quality_report(sinks.read_silver(spark, silver_dir), scope)
    sinks.write_json_document(report, silver_dir + "_quality_report")
    return spark.read.schema(report.schema).json(silver_dir + "_quality_report")


def dq_city_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Cities missing from Silver or not expected by the scope."""
    prepare_session(spark)
    scope = scope_ops.load_scope(tables.registry(spark, root))
    return quality.dq_city_coverage(silver(spark, root), scope)


def dq_unexpected_pollutants(spark: SparkSession, root: str) -> DataFrame:
    """Raw quantities outside the supported pollutants, with row counts."""
    return cleanse.unexpected_pollutants(tables.readings(spark, root))


def parameter_name_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw parameter spellings, their normalized names and row counts."""
    return cleanse.parameter_name_profile(tables.readings(spark, root))


def bronze_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Surplus raw readings repeating a reading key, before any filter."""
    prepare_session(spark)
    scope = scope_ops.load_scope(tables.registry(spark, root))
    return cleanse.bronze_duplicate_count(tables.readings(spark, root), scope)


def bronze_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per reading-key column of the conformed raw readings."""
    prepare_session(spark)
    scope = scope_ops.load_scope(tables.registry(spark, root))
    return cleanse.bronze_null_counts(tables.readings(spark, root), scope)


def bronze_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows the transform drops, each with its first failing reason."""
    prepare_session(spark)
    scope = scope_ops.load_scope(tables.registry(spark, root))
    return cleanse.bronze_rejects(tables.readings(spark, root), scope)


def bronze_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per transform outcome."""
    prepare_session(spark)
    scope = scope_ops.load_scope(tables.registry(spark, root))
    return cleanse.bronze_reject_counts(tables.readings(spark, root), scope)
