"""Whole runs: the scheduled daily refresh and the on-demand backfill refresh.

A run chains the steps in the order the data needs them: validate the
registry, land files, verify Bronze, rebuild Silver, gate on its quality
report, load the warehouse, build and test the marts. It stops at the
first failing step. The result is a run log with one row per step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import DEFAULT_AS_OF, new_output_dir, prepare_session
from airlens.operators import ingest as ingest_ops
from airlens.operators import quality
from airlens.operators import scope as scope_ops
from airlens.plans import ingest as ingest_plan
from airlens.plans import reporting, transform
from airlens.sources import sinks, tables

STEPS: tuple[str, ...] = (
    "validate_scope",
    "land_files",
    "verify_bronze",
    "bronze_to_silver",
    "quality_gate",
    "load_warehouse_and_marts",
    "test_marts",
)
RUN_LOG_SCHEMA = "step_order int, step string, status string, detail string, row_count bigint"


def _refresh(
    spark: SparkSession,
    root: str,
    mode: str,
    as_of: dt.date | str,
    expected_scope_rows: int | None,
    out_dir: str | None,
) -> DataFrame:
    prepare_session(spark)
    out_dir = out_dir or new_output_dir(spark, f"refresh-{mode}")
    registry = tables.registry(spark, root)
    log: list[tuple[int, str, str, str, int | None]] = []

    def record(step: str, ok: bool, detail: str, rows: int | None) -> bool:
        log.append((len(log) + 1, step, "ok" if ok else "failed", detail, rows))
        return ok

    def finish() -> DataFrame:
        for i in range(len(log), len(STEPS)):
            log.append((i + 1, STEPS[i], "skipped", "an earlier step failed", None))
        return spark.createDataFrame(log, RUN_LOG_SCHEMA)

    checks = scope_ops.validate_scope(registry, expected_scope_rows).first()
    if not record("validate_scope", bool(checks["valid"]), f"{checks['row_count']} registry rows", checks["row_count"]):
        return finish()

    if mode == "daily":
        chosen = ingest_plan.ingest_daily(spark, root, as_of, out_dir=f"{out_dir}/ingest")
        to_land = chosen.where("needs_landing").count()
    else:
        chosen = ingest_plan.ingest_backfill(spark, root, as_of, out_dir=f"{out_dir}/ingest")
        to_land = chosen.where(~F.col("already_landed")).count()
    record("land_files", True, f"{to_land} files landed", to_land)

    # What this run has just saved and landed is what the next steps will read.
    saved = tables.read_registry_csv(spark, f"{out_dir}/ingest/location_metadata")
    landed = tables.landed(spark, root).select("object_key")
    landed = landed.unionByName(spark.read.parquet(f"{out_dir}/ingest/landed_log").select("object_key"))
    verified = ingest_ops.verify_bronze(registry, saved, landed)
    failed = verified.where(~F.col("passed")).select("check_name").collect()
    if not record("verify_bronze", not failed, failed[0]["check_name"] if failed else "all checks passed", verified.count()):
        return finish()

    silver_dir = f"{out_dir}/silver"
    try:
        stored = transform.bronze_to_silver(spark, root, silver_dir=silver_dir)
    except transform.NoSilverRowsError as err:
        record("bronze_to_silver", False, str(err), 0)
        return finish()
    stored = sinks.read_silver(spark, silver_dir)
    record("bronze_to_silver", True, silver_dir, stored.count())

    scope = scope_ops.load_scope(registry)
    sinks.write_json_document(quality.silver_quality_report(stored, scope), f"{out_dir}/quality_report")
    report = spark.read.json(f"{out_dir}/quality_report").first()
    if not record("quality_gate", report["status"] == "pass", ",".join(report["error_codes"]) or "pass", report["row_count"]):
        return finish()

    tests = reporting.build_warehouse(spark, stored, f"{out_dir}/warehouse")
    record("load_warehouse_and_marts", True, f"{out_dir}/warehouse", None)
    failing = tests.where(~F.col("passed")).count()
    record("test_marts", failing == 0, f"{failing} of {tests.count()} table tests failed", failing)
    return finish()


def daily_refresh(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    expected_scope_rows: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Scheduled daily run: newest file per station, then verify, rebuild, gate, load, mart, test."""
    return _refresh(spark, root, "daily", as_of, expected_scope_rows, out_dir)


def manual_backfill_refresh(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    expected_scope_rows: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """On-demand run: land every look-back file, then the same steps as the daily run."""
    return _refresh(spark, root, "backfill", as_of, expected_scope_rows, out_dir)
