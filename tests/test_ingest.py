"""Ingest selection and Bronze checks on small listings."""

from __future__ import annotations

import datetime as dt

from airlens.operators import ingest
from airlens.operators.scope import reconcile_scope, validate_scope
from airlens.sources.sinks import write_csv_snapshot
from airlens.sources.tables import read_registry_csv
from samples import STATIONS, file_key as key, registry_frame


def _listing(spark, keys, size=10):
    ts = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(k, size, ts) for k in keys], "object_key string, size_bytes bigint, last_modified timestamp")


def _landed(spark, keys, size=10):
    ts = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(k, size, ts) for k in keys], "object_key string, size_bytes bigint, landed_at timestamp")


def test_backfill_window_spans_january_two_years_back(spark):
    parts = ingest.backfill_partitions(registry_frame(spark, [("12", "Porto", "PT")]), "2026-03-10").collect()
    months = [(r["year"], r["month"]) for r in parts]
    assert len(months) == 27 and months[0] == (2024, 1) and months[-1] == (2026, 3)
    jan = ingest.backfill_partitions(registry_frame(spark, [("12", "Porto", "PT")]), "2026-01-15").count()
    dec = ingest.backfill_partitions(registry_frame(spark, [("12", "Porto", "PT")]), "2026-12-15").count()
    assert (jan, dec) == (25, 36)


def test_backfill_selection_is_by_month_and_exact_prefix(spark):
    reg = registry_frame(spark, [("12", "Porto", "PT"), (" 640 ", "Osaka", "JP")])
    keys = [key(12, "20260301"), key(12, "20260331"), key(12, "20230105"), key(640, "20240101"),
            key(12, "20260301", ".csv"), key(12, "20260302", ".CSV.GZ"), key(999, "20260301"),
            key("0012", "20260301"), "records/csv.gz/locationid=12/year=2026/month=03/"]
    got = {r["object_key"] for r in ingest.select_backfill_files(reg, _listing(spark, keys), "2026-03-10").collect()}
    assert got == {key(12, "20260301"), key(12, "20260331"), key(640, "20240101")}


def test_new_files_are_those_not_landed_and_second_run_selects_nothing(spark):
    reg = registry_frame(spark, [("12", "Porto", "PT")])
    keys = [key(12, "20260301"), key(12, "20260302")]
    cands = ingest.select_backfill_files(reg, _listing(spark, keys), "2026-03-10")
    landed = _landed(spark, [key(12, "20260301")])
    first = ingest.select_new_files(cands, landed)
    assert [r["object_key"] for r in first.collect()] == [key(12, "20260302")]
    again = ingest.select_new_files(cands, landed.unionByName(_landed(spark, [key(12, "20260302")])))
    assert again.count() == 0
    assert ingest.select_new_files(cands, landed, overwrite=True).count() == 2


def test_latest_file_looks_at_this_and_last_year(spark):
    reg = registry_frame(spark, [("12", "Porto", "PT"), ("31", "Tromsø", "NO")])
    keys = [key(12, "20251230"), key(12, "20251231"), key(12, "20230101"), key(31, "20230101")]
    got = {r["location_id"]: r["object_key"] for r in
           ingest.latest_file_per_location(reg, _listing(spark, keys), "2026-01-01").collect()}
    assert got == {"12": key(12, "20251231")}


def test_coverage_check_fails_with_one_station_of_five(spark):
    reg = registry_frame(spark)
    landed = _landed(spark, ["location_metadata.csv", key(12, "20260301")])
    missing = {r["location_id"] for r in ingest.missing_locations(reg, landed).collect()}
    assert missing == {"640", "77", "5008", "31"}
    checks = ingest.verify_bronze(reg, reg, landed).orderBy("check_order").collect()
    assert [c["check_name"] for c in checks] == [
        "files_exist", "snapshot_valid", "snapshot_matches_registry", "locations_covered"]
    assert [c["passed"] for c in checks] == [True, True, True, False]
    assert checks[-1]["detail_count"] == 4


def test_verify_stops_at_first_failure(spark):
    reg = registry_frame(spark)
    stale = registry_frame(spark, [(f"{i}0", city, country) if city == "Quito" else (i, city, country) for i, city, country in STATIONS])
    checks = ingest.verify_bronze(reg, stale, _landed(spark, [key(12, "20260301")])).collect()
    assert [c["check_name"] for c in checks][-1] == "snapshot_matches_registry"
    assert not checks[-1]["passed"] and checks[-1]["detail_count"] == 2


def test_reconcile_ignores_case_and_reports_changed_ids(spark):
    reg = registry_frame(spark, [("12", "Porto", "PT"), ("31", "Tromsø", "NO")])
    snap = registry_frame(spark, [("12", "PORTO", "pt"), ("32", "Tromsø", "NO")])
    rows = {tuple(r) for r in reconcile_scope(reg, snap).collect()}
    assert rows == {("registry_only", "31", "tromsø", "NO"), ("snapshot_only", "32", "tromsø", "NO")}


def test_validate_scope(spark):
    ok = validate_scope(registry_frame(spark)).first()
    assert ok["valid"] and ok["row_count"] == 5 and ok["distinct_city_country"] == 5
    one = validate_scope(registry_frame(spark, [("12", "Porto", "PT")])).first()
    assert not one["valid"]
    dirty = registry_frame(spark, [("1", "Köln", "de"), ("1", "KÖLN", "DE"), (" ", "x", "y"), ("3", "\t", "z")])
    out = validate_scope(dirty, None).first()
    assert (out["blank_id_rows"], out["blank_city_or_country_rows"], out["repeated_id_rows"]) == (1, 1, 1)
    assert out["distinct_city_country"] == 2 and not out["valid"]


def test_ingest_counts_have_three_levels(spark):
    reg = registry_frame(spark, [("12", "Porto", "PT")])
    keys = [key(12, "20260301"), key(12, "20260302"), key(12, "20250101")]
    out = ingest.ingest_counts(reg, _listing(spark, keys), _landed(spark, [key(12, "20260301")]), "2026-03-10")
    rows = out.collect()
    months = [r for r in rows if r["level"] == "month"]
    assert len(months) == 27
    march = [r for r in months if (r["year"], r["month"]) == (2026, 3)][0]
    assert (march["files_scanned"], march["files_downloaded"]) == (2, 1)
    total = [r for r in rows if r["level"] == "total"][0]
    assert (total["files_scanned"], total["files_downloaded"]) == (3, 2)
    assert len([r for r in rows if r["level"] == "station"]) == 1


def test_reconciliation_statuses(spark):
    archive = _listing(spark, ["a.csv.gz", "b.csv.gz", "c.csv.gz"])
    landed = spark.createDataFrame(
        [("b.csv.gz", 10, dt.datetime(2026, 1, 1)), ("c.csv.gz", 5, dt.datetime(2026, 1, 1)),
         ("c.csv.gz", 10, dt.datetime(2025, 1, 1)), ("d.csv.gz", 1, dt.datetime(2026, 1, 1))],
        "object_key string, size_bytes bigint, landed_at timestamp")
    got = {r["object_key"]: (r["status"], r["landings"]) for r in
           ingest.landed_archive_reconciliation(archive, landed).collect()}
    assert got == {"a.csv.gz": ("not_landed", 0), "b.csv.gz": ("match", 1),
                   "c.csv.gz": ("size_mismatch", 2), "d.csv.gz": ("gone_upstream", 1)}


def test_registry_csv_needs_its_three_columns(spark):
    import os
    import tempfile

    import pytest

    from airlens.operators.scope import load_scope
    from airlens.sources.tables import RegistryHeaderError, read_registry_csv

    folder = tempfile.mkdtemp(prefix="registry-", dir="/tmp")
    good = os.path.join(folder, "good.csv")
    with open(good, "w") as fh:
        fh.write("location_id,city,country,note\n12,Porto,pt,x\n 0007 ,\tParis ,fr,\n")
    rows = [tuple(r) for r in load_scope(read_registry_csv(spark, good)).collect()]
    assert rows == [("12", "Porto", "PT"), ("0007", "Paris", "FR")]
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("id,city,country\n1,a,b\n")
    with pytest.raises(RegistryHeaderError):
        read_registry_csv(spark, bad)


def test_registry_snapshot_is_written_by_all_tasks(spark, tmp_path):
    rows = spark.range(0, 30, 1, 3).selectExpr("string(id) AS location_id", "concat(' City ', id) AS city", "'GB' AS country")
    write_csv_snapshot(rows, str(tmp_path / "registry"))
    assert len(list((tmp_path / "registry").glob("part-*.csv"))) == 3
    stored = read_registry_csv(spark, str(tmp_path / "registry")).select("location_id", "city", "country")
    assert sorted(stored.collect()) == sorted(rows.collect())
