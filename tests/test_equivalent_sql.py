"""Each job equals its equivalent SQL, run in DuckDB over the same tables.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from airlens.plans import analysis, ingest, equivalent_sql as ref, reporting, transform
from samples import assert_same_rows, run_duckdb

CASES = {
    "load_scope": (transform.load_scope, ref.LOAD_SCOPE_SQL),
    "silver": (transform.silver, ref.SILVER_READINGS_SQL),
    "city_counts": (transform.city_counts, ref.SILVER_ROWS_PER_CITY_SQL),
    "fact_row_count": (reporting.fact_row_count, ref.FACT_ROW_COUNT_SQL),
    "mart_city_pollution_trends": (reporting.mart_city_pollution_trends, ref.DAILY_POLLUTANT_TRENDS_SQL),
    "mart_pm25_city_daily": (reporting.mart_pm25_city_daily, ref.DAILY_PM25_BY_CITY_SQL),
    "mart_city_comparison_summary": (reporting.mart_city_comparison_summary, ref.CITY_COMPARISON_SQL),
    "assert_supported_metric": (reporting.assert_supported_metric, ref.UNMEASURED_COMPARISON_CITIES_SQL),
    "mart_city_pollutant_distribution_exact": (
        reporting.mart_city_pollutant_distribution_exact, ref.EXACT_POLLUTANT_DISTRIBUTION_SQL),
    "mart_city_extreme_events": (reporting.mart_city_extreme_events, ref.TOP_READINGS_PER_CITY_POLLUTANT_SQL),
    "dim_city": (reporting.dim_city, ref.CITY_DIMENSION_SQL),
    "dim_pollutant": (reporting.dim_pollutant, ref.POLLUTANT_DIMENSION_SQL),
    "bronze_rejects": (transform.bronze_rejects, ref.REJECTED_READINGS_SQL),
    "bronze_reject_counts": (transform.bronze_reject_counts, ref.READINGS_PER_OUTCOME_SQL),
    "bronze_duplicate_count": (transform.bronze_duplicate_count, ref.RAW_DUPLICATE_READINGS_SQL),
    "bronze_null_counts": (transform.bronze_null_counts, ref.RAW_MISSING_KEY_VALUES_SQL),
    "parameter_name_profile": (transform.parameter_name_profile, ref.PARAMETER_SPELLINGS_SQL),
    "dq_unexpected_pollutants": (transform.dq_unexpected_pollutants, ref.UNSUPPORTED_QUANTITIES_SQL),
    "dq_city_coverage": (transform.dq_city_coverage, ref.CITY_COVERAGE_GAPS_SQL),
    "backfill_partitions": (ingest.backfill_partitions, ref.BACKFILL_MONTHS_SQL),
    "select_backfill_files": (ingest.select_backfill_files, ref.BACKFILL_FILES_SQL),
    "select_new_files": (ingest.select_new_files, ref.FILES_TO_LAND_SQL),
    "latest_file_per_location": (ingest.latest_file_per_location, ref.NEWEST_FILE_PER_STATION_SQL),
    "missing_locations": (ingest.missing_locations, ref.STATIONS_WITHOUT_FILES_SQL),
    "ingest_counts": (ingest.ingest_counts, ref.FILE_COUNTS_PER_MONTH_SQL),
    "file_manifest": (ingest.file_manifest, ref.STATION_FILE_LISTING_SQL),
    "landed_archive_reconciliation": (ingest.landed_archive_reconciliation, ref.LANDED_VERSUS_ARCHIVE_SQL),
    "bronze_file_profile": (ingest.bronze_file_profile, ref.LANDED_FILE_PROFILE_SQL),
    "validate_scope": (lambda s, r: ingest.validate_scope(s, r, None), None),
    "reconcile_scope": (ingest.reconcile_scope, ref.SNAPSHOT_DIFFERENCES_SQL),
    "verify_bronze": (ingest.verify_bronze, ref.BRONZE_CHECKS_SQL),
    "station_daily_means": (analysis.station_daily_means, ref.STATION_DAY_STATS_SQL),
    "city_monthly_trends": (analysis.city_monthly_trends, ref.MONTHLY_CITY_TRENDS_SQL),
    "rolling_7day_city_pm25": (analysis.rolling_7day_city_pm25, ref.SEVEN_DAY_PM25_SQL),
    "city_daily_change": (analysis.city_daily_change, ref.DAY_OVER_DAY_CHANGE_SQL),
    "city_daily_pm25_rank": (analysis.city_daily_pm25_rank, ref.DAILY_PM25_CITY_RANK_SQL),
    "station_completeness": (analysis.station_completeness, ref.HOURS_REPORTED_SQL),
    "late_arrivals": (analysis.late_arrivals, ref.LATENESS_DAYS_SQL),
    "sensor_value_conflicts": (analysis.sensor_value_conflicts, ref.CONFLICTING_VALUES_SQL),
    "unit_consistency": (analysis.unit_consistency, ref.UNITS_PER_POLLUTANT_SQL),
    "suspect_values": (analysis.suspect_values, ref.SUSPECT_VALUE_COUNTS_SQL),
    "diurnal_profile": (analysis.diurnal_profile, ref.LOCAL_HOUR_PROFILE_SQL),
    "exceedance_days": (analysis.exceedance_days, ref.PM25_EXCEEDANCE_SQL),
    "year_over_year_city_means": (analysis.year_over_year_city_means, ref.YEAR_OVER_YEAR_SQL),
    "station_coordinate_drift": (analysis.station_coordinate_drift, ref.COORDINATE_DRIFT_SQL),
    "station_freshness": (analysis.station_freshness, ref.STATION_FRESHNESS_SQL),
    "gap_filled_hourly_series": (analysis.gap_filled_hourly_series, ref.GAP_FILLED_SERIES_SQL),
    "station_inventory": (analysis.station_inventory, ref.STATION_INVENTORY_SQL),
    "weekday_profile": (analysis.weekday_profile, ref.WEEKDAY_PROFILE_SQL),
}
CASES["validate_scope"] = (lambda s, r: ingest.validate_scope(s, r, None), None)


@pytest.mark.parametrize("name", [n for n, (_, sql) in CASES.items() if sql is not None])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_equivalent_sql(spark, name, folder, request):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, root)
    cols, expected = run_duckdb(sql, root)
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, cols)
