"""Structured Streaming versions of the transform and its running aggregates.

Raw readings arrive as files. Every query keeps its progress and state in a
checkpoint folder, so a stopped query resumes where it left off: each file
is read once, and a replayed micro-batch writes the same rows again.

Deduplication across batches uses Spark's streaming deduplication state,
keyed by the reading key (the value is canonicalized so that NaN equals
NaN). Running aggregates are kept as Spark aggregation state and emitted in
update mode; each micro-batch upserts the changed groups into a stored
table, rewriting only the partitions those groups live in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlens.config import SILVER_COLUMNS
from airlens.functions.aggregates import NAN, NEG_INF, POS_INF, exact_sum
from airlens.functions.columns import file_day, is_nan, utc_hour_start, utc_midnight
from airlens.operators import cleanse
from airlens.schemas import BRONZE_WITH_SOURCE_SCHEMA
from airlens.sources.sinks import read_if_present

# Key used for cross-batch deduplication: the reading key with a canonical value.
_DEDUP_KEY = ("city", "location_id", "measurement_datetime", "pollutant", "_value_key")


def read_raw_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw readings (nine fields and source_file) arriving as files under `source` (a folder or glob)."""
    reader = spark.readStream.schema(BRONZE_WITH_SOURCE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def canonical_value(c: str = "measurement_value"):
    """The value with every NaN the same NaN and -0.0 as 0.0, for use in keys."""
    return F.when(is_nan(c), F.lit(NAN)).otherwise(F.col(c) + F.lit(0.0))


def too_late(allowed_lateness_hours: int):
    """Whether a reading's time lies more than the allowed lateness before its file's day (00:00 UTC).

    This depends only on the row, so arrival order and batching do not matter.
    """
    day = file_day("source_file")
    limit = utc_midnight(day) - F.expr(f"INTERVAL {int(allowed_lateness_hours)} HOURS")
    return F.coalesce(F.col("measurement_datetime") < limit, F.lit(False))


def streaming_silver_rows(
    raw: DataFrame, scope: DataFrame, keep: Sequence[str] = (), allowed_lateness_hours: int | None = None
) -> DataFrame:
    """Silver rows of a raw stream, deduplicated across all batches seen so far.

    The scope is a static table joined to each micro-batch. The first copy
    of a reading key to arrive is kept; later copies add nothing. The batch
    date is the processing date. With `allowed_lateness_hours`, copies that
    came too late are dropped first, so a timely copy counts whenever it arrives.
    """
    rows = cleanse.keep_usable(cleanse.enrich_with_scope(cleanse.conform_readings(raw, keep=keep), scope))
    if allowed_lateness_hours is not None:
        rows = rows.where(~too_late(allowed_lateness_hours))
    rows = rows.withColumn("batch_date", F.current_date()).withColumn("_value_key", canonical_value())
    extra = [f"raw_{c}" for c in keep]
    return rows.dropDuplicates(list(_DEDUP_KEY)).select(*SILVER_COLUMNS, *extra)


def start_silver_stream(
    raw: DataFrame,
    scope: DataFrame,
    silver_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append Silver rows of a raw stream to Silver partitioned by batch_date.

    The file sink commits each micro-batch through its own log, so readers
    only see whole batches and a replayed batch is not written twice.
    """
    writer = (
        streaming_silver_rows(raw, scope)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("batch_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(silver_dir)


def _exact_state(v: str = "measurement_value") -> list:
    """Aggregation state from which an exact, rounded mean is finished later."""
    c = F.col(v)
    return [
        exact_sum(v).alias("_sum"),
        F.avg(c).alias("_double_mean"),
        F.count_if(F.abs(c) >= F.lit(1e20)).alias("_huge"),
        F.count(c).alias("_count"),
        F.count_if(is_nan(v)).alias("_nan"),
        F.count_if(c == F.lit(POS_INF)).alias("_pos"),
        F.count_if(c == F.lit(NEG_INF)).alias("_neg"),
    ]


def finish_mean(scale: int | None = None):
    """Mean from the exact state columns; NaN, infinities and huge values as in the batch marts."""
    q = F.col("_sum") / F.col("_count").cast("decimal(20,0)")
    exact = (F.round(q, scale) if scale is not None else q).cast("double")
    finite = F.coalesce(F.when(F.col("_huge") == 0, exact), F.col("_double_mean"))
    return (
        F.when(F.col("_nan") > 0, F.lit(NAN))
        .when((F.col("_pos") > 0) & (F.col("_neg") > 0), F.lit(NAN))
        .when(F.col("_pos") > 0, F.lit(POS_INF))
        .when(F.col("_neg") > 0, F.lit(NEG_INF))
        .when(F.col("_count") > 0, finite)
    )


def upsert_partitions(
    batch: DataFrame, path: str, keys: Sequence[str], partition_col: str, token: str | None = None
) -> None:
    """Replace the stored rows of the batch's keys, rewriting only the touched partitions.

    Stored rows of touched partitions whose key is not in the batch are
    kept; partitions the batch does not touch are never read or written.
    Replaying the same batch gives the same table.

    The merged partitions are stored next to the table first, followed by a note
    with the batch's `token`. Replacing partitions deletes before it renames; if a
    run stops in between, the replayed batch finds its token and publishes the
    stored merge instead of reading the damaged table.
    """
    spark = batch.sparkSession
    staged, note = f"{path}_staged/rows", f"{path}_staged/note"
    noted = read_if_present(spark, note) if token else None
    if noted is not None and noted.where(F.col("token") == token).count():
        publish_partitions(spark.read.parquet(staged), path, partition_col)
        return
    batch = batch.persist()
    try:
        stored = read_if_present(spark, path)
        merged = batch
        if stored is not None:
            touched = batch.select(partition_col).distinct()
            kept = (
                stored.join(touched, stored[partition_col].eqNullSafe(touched[partition_col]), "left_semi")
                .join(batch.select(*keys), [stored[k].eqNullSafe(batch[k]) for k in keys], "left_anti")
            )
            merged = kept.unionByName(batch, allowMissingColumns=True)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(staged)
    finally:
        batch.unpersist()
    spark.createDataFrame([(token,)], "token string").coalesce(1).write.mode("overwrite").parquet(note)
    publish_partitions(spark.read.parquet(staged), path, partition_col)


def publish_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions that `rows` belong to, one file each, and leave the others."""
    writer = rows.repartition(partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)


def start_upsert_stream(
    updates: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    table_dir: str,
    checkpoint_dir: str,
    keys: Sequence[str],
    partition_col: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run an update-mode aggregation and upsert each batch's changed groups into a table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(finish(batch), table_dir, keys, partition_col, token=f"{checkpoint_dir}#{batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def pm25_city_daily_updates(silver_stream: DataFrame) -> DataFrame:
    """Running daily PM2.5 state per city over a deduplicated Silver stream."""
    return (
        silver_stream.where(F.col("pollutant") == "pm25")
        .groupBy("measurement_date", "city", "country")
        .agg(*_exact_state(), F.max("measurement_value").alias("max_pm25"), F.count(F.lit(1)).alias("measurement_count"))
    )


def finish_pm25_city_daily(batch: DataFrame) -> DataFrame:
    return batch.select(
        "measurement_date", "city", "country",
        finish_mean(3).alias("avg_pm25"), "max_pm25", "measurement_count",
    )


def hourly_city_updates(silver_stream: DataFrame) -> DataFrame:
    """Running hourly means per city and pollutant over a deduplicated Silver stream."""
    return (
        silver_stream
        .groupBy("city", "country", "pollutant", utc_hour_start("measurement_datetime").alias("window_start"))
        .agg(*_exact_state(), F.count(F.lit(1)).alias("readings"))
    )


def finish_hourly(batch: DataFrame) -> DataFrame:
    return batch.select(
        "city", "country", "pollutant", "window_start",
        finish_mean().alias("avg_value"), "readings",
        F.to_date("window_start").alias("window_day"),
    )


def station_latest_updates(silver_stream: DataFrame) -> DataFrame:
    """Running latest reading time, reading count and pollutants per station."""
    return silver_stream.groupBy("city", "location_id").agg(
        F.max("measurement_datetime").alias("latest_reading"),
        F.count(F.lit(1)).alias("readings"),
        F.collect_set("pollutant").alias("_pollutants"),
    )


def finish_station_latest(batch: DataFrame) -> DataFrame:
    return batch.select(
        "city", "location_id", "latest_reading", "readings",
        F.sort_array("_pollutants").alias("pollutants"),
        F.pmod(F.xxhash64("location_id"), F.lit(64)).cast("int").alias("station_bucket"),
    )


def reject_monitor_updates(raw: DataFrame, scope: DataFrame) -> DataFrame:
    """Running counts of raw rows per file day and transform outcome."""
    classified = cleanse.classify_readings(raw, scope)
    return classified.groupBy(file_day("source_file").alias("file_day"), "outcome").agg(
        F.count(F.lit(1)).alias("rows")
    )


def finish_reject_monitor(batch: DataFrame) -> DataFrame:
    return batch.select("file_day", "outcome", "rows")



def start_final_hourly_stream(
    raw: DataFrame,
    scope: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    allowed_lateness_hours: int = 48,
    clock_slack_hours: int = 48,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each hourly window once, when it can no longer change (append mode).

    For a stream that runs indefinitely. A reading may arrive up to the
    allowed lateness before its file's day, and a file's readings run up
    to a day and a half past midnight of that day, so with files arriving
    in day order a window is final once the newest reading time has moved
    `allowed_lateness_hours + clock_slack_hours` past it. The watermark
    says exactly that, and Spark then drops the window's state. Windows
    younger than that wait for later files; use the upsert job for a view
    that is complete at every batch.
    """
    silver = streaming_silver_rows(raw, scope, allowed_lateness_hours=allowed_lateness_hours)
    delay = f"{int(allowed_lateness_hours) + int(clock_slack_hours)} hours"
    windows = (
        silver.withWatermark("measurement_datetime", delay)
        .groupBy("city", "country", "pollutant", F.window("measurement_datetime", "1 hour").alias("w"))
        .agg(*_exact_state(), F.count(F.lit(1)).alias("readings"))
        .select(
            "city", "country", "pollutant", F.col("w.start").alias("window_start"),
            finish_mean().alias("avg_value"), "readings",
        )
    )
    writer = windows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_dir)
