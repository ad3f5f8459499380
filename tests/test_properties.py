"""Properties that must hold on the real tables, whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from airlens.config import READING_KEY
from airlens.operators import cleanse, warehouse
from airlens.operators.scope import load_scope
from airlens.plans import transform
from airlens.sources import tables


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_dedup_is_idempotent_and_key_is_unique(spark, sf0001):
    silver = transform.silver(spark, sf0001, batch_date="2024-02-01")
    again = cleanse.dedup_readings(silver)
    assert _rows(silver) == _rows(again)
    assert silver.groupBy(*READING_KEY).count().where("count > 1").count() == 0


def test_silver_does_not_depend_on_partitioning(spark, sf0001):
    raw = tables.readings(spark, sf0001)
    scope = load_scope(tables.registry(spark, sf0001))
    one = cleanse.silver_rows(raw.coalesce(1), scope, batch_date="2024-02-01")
    many = cleanse.silver_rows(raw.repartition(7), scope, batch_date="2024-02-01")
    assert _rows(one) == _rows(many)


def test_staging_keeps_every_fact_row(spark, sf0001):
    fact = warehouse.fact_projection(transform.silver(spark, sf0001))
    assert warehouse.staging_readings(fact).count() == fact.count()


def test_reject_counts_sum_to_raw_rows(spark, sf001):
    counts = transform.bronze_reject_counts(spark, sf001).agg(F.sum("rows")).first()[0]
    assert counts == tables.readings(spark, sf001).count()
