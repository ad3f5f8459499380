"""Bronze to Silver on small hand-built inputs, and the Silver quality report."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from airlens.config import SILVER_COLUMNS
from airlens.operators import cleanse, quality
from airlens.operators.scope import EmptyScopeError, load_scope
from airlens.plans.transform import NoSilverRowsError, build_and_store_silver
from airlens.sources import sinks
from samples import STATIONS, raw_frame, registry_frame


def _silver(spark, rows, registry=None):
    scope = load_scope(registry_frame(spark, registry) if registry else registry_frame(spark))
    return cleanse.silver_rows(raw_frame(spark, rows), scope, batch_date="2024-02-01")


def test_silver_schema_and_column_order(spark):
    df = _silver(spark, [{}])
    assert tuple(df.columns) == SILVER_COLUMNS
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types["location_id"] == "bigint" and types["measurement_datetime"] == "timestamp"
    assert types["measurement_date"] == "date" and types["batch_date"] == "date"
    row = df.first()
    assert row["location_name"] == "Rua Nova" and row["measurement_unit"] == "ug/m3"
    assert row["city"] == "Porto" and row["country"] == "PT"


def test_pollutants_are_normalized_and_filtered(spark):
    rows = [{"parameter": " PM2.5 ", "value": 1.0}, {"parameter": "so2", "value": 2.0},
            {"parameter": None, "value": 3.0}, {"parameter": "NO2", "value": 4.0}]
    out = {(r["pollutant"], r["measurement_value"]) for r in _silver(spark, rows).collect()}
    assert out == {("pm25", 1.0), ("no2", 4.0)}


def test_times_are_utc_and_bad_times_drop(spark):
    rows = [{"datetime": "2024-01-01T02:00:00+05:30", "value": 1.0},
            {"datetime": "2024-01-01T02:00:00", "value": 2.0},
            {"datetime": "2024-01-01T02:00:00+0530", "value": 3.0},
            {"datetime": "2024-01-01T02:00:00.000Z", "value": 4.0},
            {"datetime": "2024-02-30T02:00:00Z", "value": 5.0}]
    out = _silver(spark, rows).collect()
    assert len(out) == 1
    assert out[0]["measurement_datetime"] == dt.datetime(2023, 12, 31, 20, 30)
    assert out[0]["measurement_date"] == dt.date(2023, 12, 31)


def test_ids_join_the_scope(spark):
    rows = [{"location_id": "0012", "value": 1.0}, {"location_id": "x", "value": 2.0},
            {"location_id": "777", "value": 3.0}, {"location_id": " 12.0 ", "value": 4.0}]
    out = _silver(spark, rows).collect()
    assert sorted(r["measurement_value"] for r in out) == [1.0, 4.0]
    assert {r["city"] for r in out} == {"Porto"}


def test_values_keep_sentinels_and_nan(spark):
    rows = [{"value": None}, {"value": -999.0, "datetime": "2024-01-01T01:00:00Z"},
            {"value": float("nan"), "datetime": "2024-01-01T02:00:00Z"}]
    out = _silver(spark, rows).collect()
    values = [r["measurement_value"] for r in out]
    assert len(values) == 2 and -999.0 in values and any(math.isnan(v) for v in values)


def test_dedup_keeps_value_in_key_and_drops_sensor(spark):
    rows = [{"sensors_id": "1", "value": 5.0}, {"sensors_id": "2", "value": 5.0},
            {"sensors_id": "1", "value": 1.0, "datetime": "2024-01-01T05:00:00Z"},
            {"sensors_id": "1", "value": 2.0, "datetime": "2024-01-01T05:00:00Z"}]
    out = _silver(spark, rows).collect()
    assert len(out) == 3
    five = [r for r in out if r["measurement_value"] == 5.0]
    assert len(five) == 1 and five[0]["sensor_id"] == 1


def test_nan_values_deduplicate_as_equal(spark):
    rows = [{"value": float("nan"), "sensors_id": "1"}, {"value": float("nan"), "sensors_id": "2"}]
    assert _silver(spark, rows).count() == 1


def test_repeated_scope_id_fans_out(spark):
    registry = [("12", "Porto", "PT"), ("12", "Oporto", "PT")]
    assert {r["city"] for r in _silver(spark, [{}], registry).collect()} == {"Porto", "Oporto"}


def test_load_scope_trims_and_requires_rows(spark):
    registry = [(" 12 ", "\tPorto ", " pt"), ("640", " ", "JP"), (None, "Paris", "FR")]
    rows = load_scope(registry_frame(spark, registry)).collect()
    assert [tuple(r) for r in rows] == [("12", "Porto", "PT")]
    with pytest.raises(EmptyScopeError):
        load_scope(registry_frame(spark, [("1", "", "XX")]))


def test_five_city_registry_loads_five_rows(spark):
    rows = load_scope(registry_frame(spark)).collect()
    assert len(rows) == 5 and rows[0]["location_id"] == "12" and rows[-1]["city"] == "Tromsø"


def test_rejects_and_outcome_counts(spark):
    rows = [{"location_id": "n/a"}, {"location_id": "777"}, {"datetime": "bad"},
            {"value": None}, {"parameter": "so2"}, {}, {}]
    raw = raw_frame(spark, rows)
    scope = load_scope(registry_frame(spark))
    reasons = sorted(r["reason"] for r in cleanse.bronze_rejects(raw, scope).collect())
    assert reasons == sorted(cleanse.REJECT_REASONS)
    counts = {r["outcome"]: r["rows"] for r in cleanse.bronze_reject_counts(raw, scope).collect()}
    assert counts["passed"] == 2 and sum(counts.values()) == len(rows)


def test_duplicate_count_treats_null_as_equal(spark):
    raw = raw_frame(spark, [{"value": None}] * 3)
    out = cleanse.bronze_duplicate_count(raw, load_scope(registry_frame(spark))).first()
    assert (out["total_rows"], out["distinct_keys"], out["duplicate_count"]) == (3, 1, 2)


def test_store_refuses_empty_result_and_keeps_old_silver(spark):
    target = tempfile.mkdtemp(prefix="silver-", dir="/tmp")
    scope = load_scope(registry_frame(spark))
    build_and_store_silver(spark, raw_frame(spark, [{}]), scope, target, batch_date="2024-02-01")
    with pytest.raises(NoSilverRowsError):
        build_and_store_silver(spark, raw_frame(spark, [{"value": None}]), scope, target, batch_date="2024-02-02")
    assert sinks.read_silver(spark, target).count() == 1


def test_overwrite_replaces_and_append_adds_partitions(spark):
    scope = load_scope(registry_frame(spark))
    over = tempfile.mkdtemp(prefix="silver-", dir="/tmp")
    build_and_store_silver(spark, raw_frame(spark, [{}]), scope, over, batch_date="2024-02-01")
    build_and_store_silver(spark, raw_frame(spark, [{}]), scope, over, batch_date="2024-02-02")
    assert [d for d in os.listdir(over) if d.startswith("batch_date=")] == ["batch_date=2024-02-02"]
    app = tempfile.mkdtemp(prefix="silver-", dir="/tmp")
    build_and_store_silver(spark, raw_frame(spark, [{}]), scope, app, batch_date="2024-02-01", mode="append")
    build_and_store_silver(spark, raw_frame(spark, [{}]), scope, app, batch_date="2024-02-02", mode="append")
    assert sorted(d for d in os.listdir(app) if d.startswith("batch_date=")) == [
        "batch_date=2024-02-01", "batch_date=2024-02-02"]


def _clean_silver_fixture(spark, folder):
    """One flawless reading of each sample station, stored with text time columns and no sensor_id."""
    stations = registry_frame(spark)
    stations.select(
        "city", "country", F.col("location_id").cast("long"), F.concat(F.lit("Site "), "location_id").alias("location_name"),
        F.when(F.col("city") == "Lyon", "no2").otherwise("pm10").alias("pollutant"),
        (F.length("city") * 1.5).alias("measurement_value"), F.lit("µg/m³").alias("measurement_unit"),
        F.lit("2025-06-30T12:00:00+00:00").alias("measurement_datetime"), F.lit("2025-06-30").alias("measurement_date"),
        F.lit(1.25).alias("latitude"), F.lit(-3.5).alias("longitude"), F.lit("day.csv.gz").alias("source_file"),
    ).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch_date=2025-07-01")


def test_quality_report_passes_clean_silver_with_loose_schema(spark):
    folder = tempfile.mkdtemp(prefix="silver-", dir="/tmp")
    _clean_silver_fixture(spark, folder)
    stored = sinks.read_silver(spark, folder)
    report = quality.silver_quality_report(stored, load_scope(registry_frame(spark))).first()
    assert report["status"] == "pass" and report["row_count"] == 5
    assert report["cities"] == sorted(city for _, city, _ in STATIONS)
    out = tempfile.mkdtemp(prefix="report-", dir="/tmp")
    sinks.write_json_document(quality.silver_quality_report(stored, load_scope(registry_frame(spark))), out + "/r")
    assert spark.read.json(out + "/r").first()["status"] == "pass"


def test_quality_report_fails_on_missing_city_nan_and_duplicates(spark):
    folder = tempfile.mkdtemp(prefix="silver-", dir="/tmp")
    _clean_silver_fixture(spark, folder)
    stored = sinks.read_silver(spark, folder)
    broken = stored.where(F.col("city") != "Tromsø").unionByName(stored.where(F.col("city") == "Porto")).withColumn(
        "measurement_value", F.when(F.col("city") == "Quito", F.lit(float("nan"))).otherwise(F.col("measurement_value"))
    )
    report = quality.silver_quality_report(broken, load_scope(registry_frame(spark))).first()
    assert report["status"] == "fail"
    assert report["error_codes"] == ["city_mismatch", "duplicates", "nulls"]
    assert report["duplicate_count"] == 1 and report["null_checks"]["measurement_value"] == 1


def test_quality_report_flags_missing_columns_and_empty(spark):
    empty = spark.createDataFrame([], "city string, pollutant string")
    report = quality.silver_quality_report(empty, load_scope(registry_frame(spark))).first()
    assert report["error_codes"][:3] == ["missing_columns", "empty", "city_mismatch"]


def test_missing_silver_folder_is_an_error(spark):
    with pytest.raises(sinks.MissingSilverError):
        sinks.read_silver(spark, tempfile.mkdtemp(prefix="silver-empty-", dir="/tmp"))


def test_run_summary_formats_utc_and_keeps_configured_pollutants(spark):
    silver = _silver(spark, [{"datetime": "2024-01-01T02:00:00+05:30"}, {"datetime": "2024-01-02T00:00:00Z"}])
    out = quality.run_summary(silver, "somewhere").first()
    assert out["row_count"] == 2 and out["city_counts"] == {"Porto": 2}
    assert out["pollutants"] == ["pm25", "pm10", "no2", "co", "o3"]
    assert out["date_range"]["min"] == "2023-12-31T20:30:00+00:00"
    assert out["date_range"]["max"] == "2024-01-02T00:00:00+00:00"


def test_raw_csv_archive_is_read_with_lineage(spark):
    from airlens.sources.bronze import scan_bronze_csv

    root = tempfile.mkdtemp(prefix="bronze-", dir="/tmp")
    day = os.path.join(root, "records/csv.gz/locationid=12/year=2024/month=01")
    os.makedirs(day)
    import gzip

    header = "location_id,sensors_id,location,datetime,lat,lon,parameter,units,value\n"
    with gzip.open(os.path.join(day, "location-12-20240101.csv.gz"), "wt") as fh:
        fh.write(header + "12,1,Here,2024-01-01T00:00:00Z,bad,1.0,pm25,ug/m3,3.5\n12,1,Short\n")
    with open(os.path.join(day, "notes.csv"), "w") as fh:
        fh.write(header + "1,1,x,x,1,1,x,x,1\n")
    rows = scan_bronze_csv(spark, root).orderBy("location").collect()
    assert len(rows) == 2
    assert rows[0]["lat"] is None and rows[0]["value"] == 3.5
    assert rows[1]["datetime"] is None and rows[1]["value"] is None
    assert rows[0]["source_file"].endswith("location-12-20240101.csv.gz")
    assert "locationid" not in rows[0].asDict()


def test_listing_files_gives_keys_relative_to_the_root(spark):
    from airlens.operators.ingest import file_manifest
    from airlens.sources.bronze import list_files

    root = tempfile.mkdtemp(prefix="bronze-list-", dir="/tmp")
    day = os.path.join(root, "records/csv.gz/locationid=12/year=2024/month=01")
    os.makedirs(day)
    for name, body in (("location-12-20240101.csv.gz", b"abc"), ("notes.json", b"{}")):
        with open(os.path.join(day, name), "wb") as fh:
            fh.write(body)
    listing = list_files(spark, root)
    keys = sorted(r["object_key"] for r in listing.collect())
    assert keys == ["records/csv.gz/locationid=12/year=2024/month=01/location-12-20240101.csv.gz",
                    "records/csv.gz/locationid=12/year=2024/month=01/notes.json"]
    landed = listing.withColumnRenamed("last_modified", "landed_at")
    manifest = file_manifest(listing, landed).collect()
    assert {(r["side"], r["location_id"], r["year"], r["month"]) for r in manifest} == {
        ("archive", 12, 2024, 1), ("landed", 12, 2024, 1)}


def test_merge_of_new_files_keeps_stored_rows_and_is_repeatable(spark, sf0001):
    from airlens.config import READING_KEY
    from airlens.plans import transform

    out = tempfile.mkdtemp(prefix="silver-merge-", dir="/tmp") + "/silver"
    merged = transform.silver_merge_new_files(
        spark, sf0001, since="2025-06-01 00:00:00", old_batch="2025-06-01", new_batch="2025-07-01", silver_dir=out)
    keys = sorted(str(tuple(r)) for r in merged.select(*READING_KEY).collect())
    full = transform.silver(spark, sf0001)
    assert keys == sorted(str(tuple(r)) for r in full.select(*READING_KEY).collect())
    batches = {r[0] for r in merged.select("batch_date").distinct().collect()}
    assert batches == {dt.date(2025, 6, 1), dt.date(2025, 7, 1)}
    first = sorted(map(str, merged.collect()))
    again = transform.silver_merge_new_files(
        spark, sf0001, since="2025-06-01 00:00:00", old_batch="2025-06-01", new_batch="2025-07-01", silver_dir=out)
    assert sorted(map(str, again.collect())) == first


def test_append_adds_only_the_new_files_as_one_batch(spark, sf0001):
    from airlens.plans import transform

    out = tempfile.mkdtemp(prefix="silver-append-", dir="/tmp") + "/silver"
    appended = transform.bronze_to_silver_append(
        spark, sf0001, batch_date="2026-03-11", since="2025-12-01 00:00:00", silver_dir=out)
    rows = appended.collect()
    assert rows and {r["batch_date"] for r in rows} == {dt.date(2026, 3, 11)}
    landed = spark.read.parquet(f"{sf0001}/landed_files.parquet").where("landed_at > timestamp'2025-12-01 00:00:00'")
    new_keys = {r[0] for r in landed.select("object_key").collect()}
    assert {r["source_file"] for r in rows} <= new_keys
