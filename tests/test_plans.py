"""Physical plans: what Spark must do, and what it must not, for the core jobs."""

from __future__ import annotations

import pytest
from airlens.plans import analysis, transform


def _plan(df) -> str:
    df.count()  # run once, so the adaptive plan shows its final form
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    from airlens.sources import tables

    df = tables.read_table(spark, sf001, tables.READINGS).where("value IS NOT NULL").select("value")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(value)]" in text
    assert "ReadSchema: struct<value:double>" in text


def test_value_conflicts_count_only_where_values_differ(spark, sf001):
    text = _plan(analysis.sensor_value_conflicts(spark, sf001))
    assert "Window [min(measurement_value" in text[text.index("Expand") :]
    assert not any(f"{column}:" in text for column in ("source_file", "lat", "lon", "units"))


def test_anomaly_scores_build_silver_once(spark, sf0001):
    files = analysis.reading_anomaly_scores(spark, sf0001).inputFiles()
    assert files and not [f for f in files if "aq_readings" in f]
