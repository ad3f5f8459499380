"""Jobs of the modelling step: fact table, dimensions, staging, marts and table tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.config import ALLOWED_POLLUTANTS, new_output_dir, prepare_session
from airlens.operators import marts, quality, warehouse
from airlens.operators import scope as scope_ops
from airlens.plans import transform
from airlens.sources import sinks, tables


# What most marts and city analyses need of a reading: its key, country and day.
CITY_COLUMNS = ("city", "country", "location_id", "measurement_datetime", "measurement_date", "pollutant", "measurement_value")


def staging(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows over the fact rows derived from the raw readings (not stored)."""
    return warehouse.staging_readings(fact_rows(spark, root))


def city_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows with CITY_COLUMNS only, so the raw scan and the shuffle carry nothing else."""
    return transform.silver(spark, root, columns=CITY_COLUMNS)


def replace_table(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Replace the stored table `name` below `out_dir` (a new folder if not given) and read it back."""
    return sinks.publish_table(spark, df, name, f"{out_dir or new_output_dir(spark, 'warehouse')}/{name}")


def fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows derived from Silver built from the raw readings (not stored)."""
    return warehouse.fact_projection(transform.silver(spark, root), drop_incomplete=False)


def staging_readings(spark: SparkSession, root: str) -> DataFrame:
    """The staging view: published under the name 'staging_readings' and returned."""
    return sinks.publish_view(staging(spark, root), "staging_readings")


def passes_gate(spark: SparkSession, stored_silver: DataFrame, scope: DataFrame, report_dir: str) -> bool:
    """Run the quality report on stored Silver, store it as one document, and tell whether it passed."""
    sinks.write_json_document(quality.silver_quality_report(stored_silver, scope), report_dir)
    return spark.read.json(report_dir).first()["status"] == "pass"


def load_fact_table(
    spark: SparkSession,
    root: str,
    silver_dir: str | None = None,
    fact_dir: str | None = None,
    enforce_gate: bool = False,
) -> DataFrame:
    """Build Silver, run its quality report, then replace the day-partitioned fact table.

    The report always runs first and is stored next to the fact table.
    With `enforce_gate` a failing report stops the load: nothing is replaced
    and no row returned. Without it the load reports and proceeds, so the fact
    table can be inspected on data known to hold NaN readings or unreported
    cities. The number of rows is stored next to the table after the load.
    Returns the stored fact rows.
    """
    prepare_session(spark)
    silver_dir = silver_dir or new_output_dir(spark, "silver")
    fact_dir = fact_dir or silver_dir + "_fact"
    transform.bronze_to_silver(spark, root, silver_dir=silver_dir)
    stored = sinks.read_silver(spark, silver_dir)
    scope = scope_ops.load_scope(tables.registry(spark, root))
    if not passes_gate(spark, stored, scope, fact_dir + "_quality_report") and enforce_gate:
        return warehouse.fact_projection(stored).limit(0)
    sinks.write_fact(warehouse.fact_projection(stored), fact_dir)
    fact = spark.read.parquet(fact_dir)
    sinks.write_json_document(warehouse.fact_row_count(fact), fact_dir + "_row_count")
    return fact.select(*warehouse.SILVER_COLUMNS)


def fact_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the fact table after a load."""
    return warehouse.fact_row_count(fact_rows(spark, root))


def dim_city(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """City dimension: stations and reading-weighted mean coordinates."""
    return replace_table(spark, warehouse.dim_city(fact_rows(spark, root)), "dim_city", out_dir)


def dim_pollutant(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pollutant dimension: one reported unit per pollutant."""
    return replace_table(spark, warehouse.dim_pollutant(fact_rows(spark, root)), "dim_pollutant", out_dir)


def mart_city_pollution_trends(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily mean, maximum and count per city, country and pollutant."""
    return replace_table(spark, marts.mart_city_pollution_trends(city_staging(spark, root)), "mart_city_pollution_trends", out_dir)


def mart_pm25_city_daily(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily PM2.5 mean, maximum and count per city."""
    return replace_table(spark, marts.mart_pm25_city_daily(city_staging(spark, root)), "mart_pm25_city_daily", out_dir)


def mart_city_pollutant_distribution(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mean, approximate median and 95th percentile per city and pollutant."""
    return replace_table(spark, marts.mart_city_pollutant_distribution(city_staging(spark, root)), "mart_city_pollutant_distribution", out_dir)


def mart_city_pollutant_distribution_exact(spark: SparkSession, root: str) -> DataFrame:
    """Mean, exact median and 95th percentile per city and pollutant."""
    return marts.mart_city_pollutant_distribution_exact(city_staging(spark, root))


def mart_city_comparison_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One comparison row per city."""
    return replace_table(spark, marts.mart_city_comparison_summary(city_staging(spark, root)), "mart_city_comparison_summary", out_dir)


def mart_city_extreme_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ten highest readings per city and pollutant."""
    return replace_table(spark, marts.mart_city_extreme_events(staging(spark, root)), "mart_city_extreme_events", out_dir)


def assert_supported_metric(spark: SparkSession, root: str) -> DataFrame:
    """Comparison-mart cities with no PM2.5, PM10 or NO2 mean."""
    return marts.assert_supported_metric(marts.mart_city_comparison_summary(city_staging(spark, root)))


# The table tests run after the marts are published: (table, not-null columns).
NOT_NULL_TESTS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("staging_readings", ("city", "country", "measurement_datetime", "measurement_date",
                         "location_id", "location_name", "pollutant", "measurement_value")),
    ("mart_city_pollution_trends", ("measurement_date", "city", "pollutant")),
    ("mart_city_pollutant_distribution", ("city", "pollutant")),
    ("mart_city_extreme_events", ("measurement_datetime", "city", "pollutant")),
    ("mart_city_comparison_summary", ("city", "country", "latest_measurement_date", "measurement_count")),
    ("mart_pm25_city_daily", ("measurement_date", "city", "avg_pm25")),
)


def build_warehouse(spark: SparkSession, stored_silver: DataFrame, out_dir: str) -> DataFrame:
    """Replace fact, dimensions and marts from stored Silver, test them and return the 25 table-test rows.

    The fact is written once and every later table reads the stored fact, so
    Silver is not recomputed.
    """
    fact_dir = f"{out_dir}/fact_air_quality"
    sinks.write_fact(warehouse.fact_projection(stored_silver), fact_dir)
    fact = spark.read.parquet(fact_dir)
    sinks.publish_table(spark, warehouse.dim_city(fact), "dim_city", f"{out_dir}/dim_city")
    sinks.publish_table(spark, warehouse.dim_pollutant(fact), "dim_pollutant", f"{out_dir}/dim_pollutant")
    stg = sinks.publish_view(warehouse.staging_readings(fact), "staging_readings")
    built = {
        "mart_city_pollution_trends": marts.mart_city_pollution_trends(stg),
        "mart_pm25_city_daily": marts.mart_pm25_city_daily(stg),
        "mart_city_pollutant_distribution": marts.mart_city_pollutant_distribution(stg),
        "mart_city_comparison_summary": marts.mart_city_comparison_summary(stg),
        "mart_city_extreme_events": marts.mart_city_extreme_events(stg),
    }
    stored = {name: sinks.publish_table(spark, df, name, f"{out_dir}/{name}") for name, df in built.items()}
    tables_by_name = {"staging_readings": stg, **stored}
    tests = [quality.not_null_failures(tables_by_name["staging_readings"], "staging_readings", NOT_NULL_TESTS[0][1])]
    tests.append(quality.accepted_values_failures(stg, "staging_readings", "pollutant", ALLOWED_POLLUTANTS))
    for name, cols in NOT_NULL_TESTS[1:]:
        tests.append(quality.not_null_failures(tables_by_name[name], name, cols))
    tests.append(quality.supported_metric_failures(stored["mart_city_comparison_summary"], "mart_city_comparison_summary"))
    result = tests[0]
    for t in tests[1:]:
        result = result.unionByName(t)
    return result.select("test_name", "failures", (F.col("failures") == 0).alias("passed"))


def silver_to_marts(
    spark: SparkSession, root: str, enforce_gate: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Store the quality report, build fact, dimensions, staging and marts, and return the 25 table tests.

    When the gate is enforced and fails, nothing else is written and no row is
    returned.
    """
    prepare_session(spark)
    out_dir = out_dir or new_output_dir(spark, "warehouse")
    silver_dir = f"{out_dir}/silver"
    transform.bronze_to_silver(spark, root, silver_dir=silver_dir)
    stored = sinks.read_silver(spark, silver_dir)
    scope = scope_ops.load_scope(tables.registry(spark, root))
    if not passes_gate(spark, stored, scope, f"{out_dir}/quality_report") and enforce_gate:
        return spark.createDataFrame([], "test_name string, failures bigint, passed boolean")
    return build_warehouse(spark, stored, out_dir)
