"""Streaming jobs equal their batch counterparts, across restarts and any batching."""

from __future__ import annotations

import shutil
import tempfile

from pyspark.sql import functions as F

from airlens.operators import cleanse
from airlens.operators.scope import load_scope
from airlens.sources import tables
from airlens.streaming import jobs


def _split_tables(spark, src: str, parts: int, by_day: bool = False) -> tuple[str, list[str]]:
    """Copy the small tables and cut the readings into several files, by source file.

    With `by_day`, earlier file days go to earlier parts, as files arrive in a live archive.
    """
    from airlens.functions.columns import file_day

    root = tempfile.mkdtemp(prefix="stream-tables-", dir="/tmp")
    for name in (tables.REGISTRY, tables.SNAPSHOT, tables.ARCHIVE, tables.LANDED):
        shutil.copy(tables.table_path(src, name), tables.table_path(root, name))
    raw = tables.readings(spark, src)
    if by_day:
        days = F.unix_date(file_day("source_file"))
        lo, hi = raw.select(F.min(days), F.max(days)).first()
        part = F.least(F.floor((days - lo) * parts / (hi - lo + 1)), F.lit(parts - 1))
        raw = raw.withColumn("_part", F.coalesce(part, F.lit(0)).cast("int"))
    else:
        raw = raw.withColumn("_part", F.abs(F.hash("source_file")) % parts)
    staged = tempfile.mkdtemp(prefix="stream-parts-", dir="/tmp") + "/by_part"
    raw.write.partitionBy("_part").parquet(staged)
    files = []
    for p in range(parts):
        path = f"{staged}/part-{p}.parquet"
        spark.read.parquet(f"{staged}/_part={p}").coalesce(1).write.parquet(path)
        files.append(path)
    return root, files


def _land(spark, root: str, files: list[str], index: int) -> None:
    spark.read.parquet(files[index]).coalesce(1).write.parquet(f"{root}/{tables.READINGS}-{index:03d}.parquet")


def _rows(df, cols):
    return sorted(str(tuple(r)) for r in df.select(*cols).collect())


def test_silver_stream_resumes_and_equals_batch(spark, sf0001):
    root, files = _split_tables(spark, sf0001, 4)
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    _land(spark, root, files, 0)
    _land(spark, root, files, 1)
    first = jobs.stream_bronze_to_silver(spark, root, out_dir=out, max_files_per_trigger=1).count()
    _land(spark, root, files, 2)
    _land(spark, root, files, 3)
    streamed = jobs.stream_bronze_to_silver(spark, root, out_dir=out, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{root}/{tables.READINGS}-*.parquet")
    batch = cleanse.silver_rows(raw, load_scope(tables.registry(spark, root)))
    key = ["city", "location_id", "measurement_datetime", "pollutant", "measurement_value"]
    assert 0 < first < streamed.count()
    assert _rows(streamed, key) == _rows(batch, key)
    assert streamed.groupBy(*key).count().where("count > 1").count() == 0


def test_hourly_means_leave_out_late_readings(spark, sf0001):
    root, files = _split_tables(spark, sf0001, 2)
    for i in range(2):
        _land(spark, root, files, i)
    hourly = jobs.stream_hourly_city_means(spark, root, allowed_lateness_hours=48, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{root}/{tables.READINGS}-*.parquet")
    silver = cleanse.silver_rows(raw, load_scope(tables.registry(spark, root)))
    from airlens.functions.columns import file_day, utc_hour_start, utc_midnight

    day = file_day("source_file")
    kept = silver.where(~(day.isNotNull() & (F.col("measurement_datetime") < utc_midnight(day) - F.expr("INTERVAL 48 HOURS"))))
    expected = kept.groupBy("city", "country", "pollutant", utc_hour_start("measurement_datetime").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"))
    assert _rows(hourly, ["city", "country", "pollutant", "window_start", "readings"]) == _rows(
        expected, ["city", "country", "pollutant", "window_start", "readings"])


def test_new_file_ingest_lands_each_key_once(spark, sf0001):
    out = tempfile.mkdtemp(prefix="stream-ingest-", dir="/tmp")
    first = jobs.stream_new_file_ingest(spark, sf0001, out_dir=out).count()
    again = jobs.stream_new_file_ingest(spark, sf0001, out_dir=out)
    assert again.count() == first
    assert again.groupBy("object_key").count().where("count > 1").count() == 0


def test_final_hourly_windows_are_written_once_and_match(spark, sf0001):
    from airlens.streaming import readings as rs

    root, files = _split_tables(spark, sf0001, 3, by_day=True)
    out = tempfile.mkdtemp(prefix="stream-final-", dir="/tmp")
    scope = load_scope(tables.registry(spark, root))
    for i in range(3):
        _land(spark, root, files, i)
        raw = rs.read_raw_stream(spark, f"{root}/{tables.READINGS}*.parquet")
        query = rs.start_final_hourly_stream(raw, scope, f"{out}/windows", f"{out}/_checkpoint")
        query.awaitTermination()
    final = spark.read.parquet(f"{out}/windows")
    assert final.groupBy("city", "country", "pollutant", "window_start").count().where("count > 1").count() == 0
    complete = jobs.stream_hourly_city_means(spark, root)
    cols = ["city", "country", "pollutant", "window_start", "readings"]
    assert final.count() > 0
    assert set(_rows(final, cols)) <= set(_rows(complete, cols))
