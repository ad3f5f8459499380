"""Streaming jobs over a folder of input tables.

Each job streams the raw readings (or the archive listing) as files,
processes everything available, keeps its checkpoint next to its output
and returns the stored result. Run again with the same folders, a job
picks up only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import SILVER_COLUMNS, new_output_dir, prepare_session
from airlens.functions.columns import is_station_file, key_location_text
from airlens.operators import scope as scope_ops
from airlens.sources import sinks, tables
from airlens.streaming import readings as rs


def table_files(root: str, name: str) -> str:
    """Glob matching the files of one input table (a single file or a folder of parts)."""
    return tables.table_path(root, name).removesuffix(".parquet") + "*.parquet"


def _await(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def stream_bronze_to_silver(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw reading files into Silver, each file once, deduplicated across batches."""
    prepare_session(spark)
    out_dir = out_dir or new_output_dir(spark, "stream-silver")
    scope = scope_ops.load_scope(tables.registry(spark, root))
    raw = rs.read_raw_stream(spark, table_files(root, tables.READINGS), max_files_per_trigger=max_files_per_trigger)
    _await(rs.start_silver_stream(raw, scope, f"{out_dir}/silver", f"{out_dir}/_checkpoint"))
    return spark.read.parquet(f"{out_dir}/silver").select(*SILVER_COLUMNS)


def _upsert_job(spark, root, label, out_dir, build, finish, keys, partition_col, max_files_per_trigger):
    prepare_session(spark)
    out_dir = out_dir or new_output_dir(spark, label)
    scope = scope_ops.load_scope(tables.registry(spark, root))
    raw = rs.read_raw_stream(spark, table_files(root, tables.READINGS), max_files_per_trigger=max_files_per_trigger)
    updates = build(raw, scope)
    _await(rs.start_upsert_stream(updates, finish, f"{out_dir}/table", f"{out_dir}/_checkpoint", keys, partition_col))
    return spark.read.parquet(f"{out_dir}/table")


def stream_pm25_city_daily(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the daily PM2.5 mart current as files arrive, rewriting only affected days."""
    stored = _upsert_job(
        spark, root, "stream-pm25-daily", out_dir,
        lambda raw, scope: rs.pm25_city_daily_updates(rs.streaming_silver_rows(raw, scope)),
        rs.finish_pm25_city_daily, ["measurement_date", "city", "country"], "measurement_date",
        max_files_per_trigger,
    )
    return stored.select("measurement_date", "city", "country", "avg_pm25", "max_pm25", "measurement_count")


def stream_hourly_city_means(
    spark: SparkSession,
    root: str,
    allowed_lateness_hours: int = 48,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly means per city and pollutant over arriving readings, too-late readings left out."""
    stored = _upsert_job(
        spark, root, "stream-hourly", out_dir,
        lambda raw, scope: rs.hourly_city_updates(
            rs.streaming_silver_rows(raw, scope, allowed_lateness_hours=allowed_lateness_hours)
        ),
        rs.finish_hourly, ["city", "country", "pollutant", "window_start"], "window_day",
        max_files_per_trigger,
    )
    return stored.select("city", "country", "pollutant", "window_start", "avg_value", "readings")


def stream_station_latest(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running latest reading, reading count and pollutants per station."""
    stored = _upsert_job(
        spark, root, "stream-station-latest", out_dir,
        lambda raw, scope: rs.station_latest_updates(rs.streaming_silver_rows(raw, scope)),
        rs.finish_station_latest, ["city", "location_id"], "station_bucket",
        max_files_per_trigger,
    )
    return stored.select("city", "location_id", "latest_reading", "readings", "pollutants")


def stream_reject_monitor(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts of raw rows per file day and transform outcome."""
    stored = _upsert_job(
        spark, root, "stream-rejects", out_dir,
        rs.reject_monitor_updates, rs.finish_reject_monitor, ["file_day", "outcome"], "file_day",
        max_files_per_trigger,
    )
    return stored.select("file_day", "outcome", "rows")


def stream_new_file_ingest(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Watch the archive listing and land each new station-day file of a registered station once.

    Qualifying keys pass a static semi-join with the registry ids and an
    anti-join with the landed listing; streaming deduplication drops keys
    seen before, and each batch appends to the landed log only keys it
    does not hold yet, so a replayed batch lands nothing twice.
    """
    prepare_session(spark)
    out_dir = out_dir or new_output_dir(spark, "stream-ingest")
    log_dir = f"{out_dir}/landed_log"
    ids = scope_ops.registry_ids(tables.registry(spark, root)).select(F.col("location_id").alias("_loc"))
    landed = tables.landed(spark, root).select("object_key").distinct()
    reader = spark.readStream.schema("object_key string, size_bytes bigint, last_modified timestamp")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    listing = reader.parquet(table_files(root, tables.ARCHIVE))
    qualifying = (
        listing.where(is_station_file("object_key"))
        .withColumn("_loc", key_location_text("object_key"))
        .join(ids, "_loc", "left_semi")
        .join(landed, "object_key", "left_anti")
        .dropDuplicates(["object_key"])
        .select("object_key", "size_bytes", "last_modified")
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        done = sinks.read_if_present(spark, log_dir)
        if done is not None:
            batch = batch.join(done.select("object_key"), "object_key", "left_anti")
        batch.write.mode("append").parquet(log_dir)

    query = (
        qualifying.writeStream.outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(land)
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    landed_log = sinks.read_if_present(spark, log_dir)
    if landed_log is None:
        return spark.createDataFrame([], "object_key string, size_bytes bigint, last_modified timestamp")
    return landed_log.select("object_key", "size_bytes", "last_modified")
