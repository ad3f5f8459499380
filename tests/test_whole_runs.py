"""Whole runs on a clean five-city archive, and results that once came out wrong."""

from __future__ import annotations

import datetime as dt
import gzip
import sys

import pytest

from pyspark.sql import functions as F

from airlens.functions.aggregates import exact_mean
from airlens.functions.columns import casefold
from airlens.operators.iterative import sigma_clipped_baseline
from airlens.plans import ingest, refresh, reporting, transform
from airlens.schemas import BRONZE_COLUMNS
from airlens.streaming import jobs, readings
from airlens.streaming.readings import upsert_partitions
from samples import STATIONS, file_key, raw_frame, registry_frame


def archive(spark, root, stations):
    """Write the tables of an archive with one file for each given station."""
    keys = {s: file_key(s, "20260101") for s in stations}
    rows = [
        {"location_id": s, "source_file": k, "parameter": p, "value": float(v), "datetime": f"2026-01-01T{h:02}:00:00Z"}
        for s, k in keys.items()
        for p in ("pm25", "pm10", "no2", "co", "o3")
        for h, v in enumerate((4, 8, 12))
    ]
    now = dt.datetime(2026, 1, 2)
    raw_frame(spark, rows).write.parquet(f"{root}/aq_readings.parquet")
    registry_frame(spark).write.parquet(f"{root}/station_registry.parquet")
    registry_frame(spark, STATIONS[:2]).write.parquet(f"{root}/registry_snapshot.parquet")
    listed = [(k, 10, now) for k in keys.values()]
    spark.createDataFrame(listed, "object_key string, size_bytes long, last_modified timestamp").write.parquet(f"{root}/archive_objects.parquet")
    spark.createDataFrame(listed[:1], "object_key string, size_bytes long, landed_at timestamp").write.parquet(f"{root}/landed_files.parquet")
    return str(root)


def test_daily_refresh_goes_through_all_steps(spark, tmp_path):
    root = archive(spark, tmp_path, [r[0] for r in STATIONS])
    log = refresh.daily_refresh(spark, root, out_dir=f"{root}/run").orderBy("step_order").collect()
    assert [(r.step, r.status) for r in log] == [(s, "ok") for s in refresh.STEPS], log


def test_refresh_stops_when_a_station_has_no_file(spark, tmp_path):
    root = archive(spark, tmp_path, [r[0] for r in STATIONS[:4]])
    log = refresh.daily_refresh(spark, root, out_dir=f"{root}/run").orderBy("step_order").collect()
    assert [r.status for r in log] == ["ok", "ok", "failed", *["skipped"] * 4]
    assert log[2].detail == "locations_covered"


def test_append_twice_stores_the_batch_once(spark, tmp_path):
    root = archive(spark, tmp_path, ["12"])
    once, twice = (transform.bronze_to_silver_append(spark, root, since="2020-01-01 00:00:00", silver_dir=f"{root}/silver").count() for _ in range(2))
    assert once == twice


def test_means_of_huge_values(spark):
    for values, mean in (([1e25], 1e25), ([9e19] * 3, 9e19), ([0.1, 0.2], 0.15)):
        got = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_mean("v").alias("m")).first().m
        assert abs(got - mean) <= 1e-12 * mean


def test_equal_values_are_never_clipped(spark):
    rows = [("1", "pm25", 0.1)] * 3
    staging = spark.createDataFrame(rows, "location_id string, pollutant string, measurement_value double")
    assert sigma_clipped_baseline(staging).count() == 1


def test_folding_is_that_of_unicode(spark):
    letters = [chr(i) for i in range(1, sys.maxunicode + 1) if not 0xD800 <= i < 0xE000 and chr(i).casefold() != chr(i)] + ["ı", "Iğdır", "ΑΣ"]
    got = spark.createDataFrame([(x,) for x in letters], "x string").select("x", casefold(F.col("x")).alias("y")).collect()
    assert all(r.y == r.x.casefold() for r in got)


def test_a_new_column_keeps_stored_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert_partitions(spark.createDataFrame([("d", 1, 10)], "day string, id int, n int"), path, ["id"], "day")
    upsert_partitions(spark.createDataFrame([("d", 2, 20, "x")], "day string, id int, n int, more string"), path, ["id"], "day")
    assert {r.id for r in spark.read.parquet(path).collect()} == {1, 2}


def test_a_replay_repairs_a_table_left_half_replaced(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    schema = "day string, id int, n int"
    upsert_partitions(spark.createDataFrame([("d", 1, 10), ("e", 1, 1)], schema), path, ["id", "day"], "day", "run#0")
    second = spark.createDataFrame([("d", 2, 20)], schema)

    def stop_half_way(rows, path, partition_col):
        spark.createDataFrame([("d", 9, 9)], schema).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(readings, "publish_partitions", stop_half_way)
        with pytest.raises(KeyboardInterrupt):
            upsert_partitions(second, path, ["id", "day"], "day", "run#1")
    upsert_partitions(second, path, ["id", "day"], "day", "run#1")
    assert {(r.day, r.id, r.n) for r in spark.read.parquet(path).collect()} == {("d", 1, 10), ("d", 2, 20), ("e", 1, 1)}


@pytest.mark.parametrize("late_first", [True, False])
def test_a_timely_copy_counts_whenever_it_arrives(spark, tmp_path, late_first):
    root = archive(spark, tmp_path, ["12"])
    reading = {"datetime": "2024-01-01T05:00:00Z", "value": 7.0}
    late = {**reading, "source_file": file_key(12, "20240109")}
    for i, row in enumerate([late, reading] if late_first else [reading, late]):
        raw_frame(spark, [row]).write.parquet(f"{root}/aq_readings-{i}.parquet")
        jobs.stream_hourly_city_means(spark, root, out_dir=f"{root}/hourly")
    got = spark.read.parquet(f"{root}/hourly/table").where("window_start = '2024-01-01 05:00:00'").collect()
    assert [(r.avg_value, r.readings) for r in got] == [(7.0, 1)]


def test_running_means_of_huge_values(spark):
    for values, mean in (([1e25], 1e25), ([9e19] * 3, 9e19), ([0.1, 0.2], 0.15)):
        state = spark.createDataFrame([(v,) for v in values], "measurement_value double").agg(*readings._exact_state())
        assert abs(state.select(readings.finish_mean().alias("m")).first().m - mean) <= 1e-12 * mean


def test_csv_files_give_the_same_silver_as_the_table(spark, tmp_path):
    root = archive(spark, tmp_path, ["12", "640"])
    for key, rows in spark.read.parquet(f"{root}/aq_readings.parquet").toPandas().groupby("source_file"):
        file = tmp_path / "tree" / key
        file.parent.mkdir(parents=True)
        with gzip.open(file, "wt") as out:
            rows[[c for c in BRONZE_COLUMNS if c != "source_file"]].to_csv(out, index=False)
    table = transform.bronze_to_silver(spark, root, batch_date="2026-01-02")
    files = transform.bronze_to_silver(spark, root, batch_date="2026-01-02", raw_dir=f"{root}/tree")
    assert table.count() == 30
    assert sorted(map(str, files.collect())) == sorted(map(str, table.collect()))


def test_marts_replace_their_stored_table(spark, tmp_path):
    root = archive(spark, tmp_path, ["12"])
    for _ in range(2):
        reporting.mart_pm25_city_daily(spark, root, out_dir=f"{root}/marts")
        reporting.dim_city(spark, root, out_dir=f"{root}/marts")
    daily = spark.read.parquet(f"{root}/marts/mart_pm25_city_daily").collect()
    assert [(str(r.measurement_date), r.city, r.avg_pm25, r.max_pm25, r.measurement_count) for r in daily] == [("2026-01-01", "Porto", 8.0, 12.0, 3)]
    assert spark.read.parquet(f"{root}/marts/dim_city").count() == 1


def test_ingest_lands_again_only_when_told_and_reports_gaps(spark, tmp_path):
    root = archive(spark, tmp_path, ["12", "640"])
    out = f"{root}/ingest"
    landed = []
    for overwrite in (False, False, True):
        ingest.ingest_backfill(spark, root, overwrite=overwrite, out_dir=out)
        landed.append(spark.read.parquet(f"{out}/landed_log").count())
    assert landed == [1, 1, 3]
    gaps = spark.read.parquet(f"{out}/stations_without_files").collect()
    assert {str(r.location_id) for r in gaps} == {"77", "5008", "31"}
    assert spark.read.parquet(f"{out}/file_counts").count() > 0


def test_only_an_enforced_gate_stops_the_load(spark, tmp_path):
    root = archive(spark, tmp_path, ["12"])  # four registered cities have no readings
    assert reporting.load_fact_table(spark, root, f"{root}/silver", f"{root}/fact", enforce_gate=True).count() == 0
    assert reporting.silver_to_marts(spark, root, enforce_gate=True, out_dir=f"{root}/gated").count() == 0
    assert not (tmp_path / "fact").exists() and not (tmp_path / "gated" / "fact_air_quality").exists()
    assert spark.read.json(f"{root}/gated/quality_report").first().status == "fail"
    assert reporting.load_fact_table(spark, root, f"{root}/silver", f"{root}/fact").count() == 15
    assert spark.read.json(f"{root}/fact_row_count").first().row_count == 15
    tests = reporting.silver_to_marts(spark, root, out_dir=f"{root}/free").collect()
    assert len(tests) == 25 and all(t.passed for t in tests)
