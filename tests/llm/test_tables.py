"""A sample holds the first rows of each class by the hash of their key, and no task ranks a whole class."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from airlens.llm.tables import labelled_sample, sample_per_class


def test_sample_per_class(spark):
    df = spark.range(3_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, F.col("id") % 10 > 8).alias("kind"))
    sample = sample_per_class(df, "kind", 40)
    want = []
    for kind in (True, False):
        want += [r.doc_id for r in df.where(F.col("kind") == kind).orderBy(F.xxhash64("doc_id")).limit(40).collect()]
    assert sorted(r.doc_id for r in sample.collect()) == sorted(want)
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "+- Window [" in line]
    assert len(windows) == 2 and "_salt" in windows[1], plan


def test_long_texts_are_chosen_only_where_others_do_not_suffice(spark):
    df = spark.range(60).selectExpr("id as doc_id", "if(id < 20, repeat('x', 20001), 'y') as text", "id % 2 as kind")
    assert {r.doc_id >= 20 for r in sample_per_class(df, "kind", 15).collect()} == {True}
    few = sample_per_class(df.where("doc_id < 21"), "kind", 5).groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in few} == {0: 5, 1: 4}
    assert sample_per_class(df.where("doc_id = 3").withColumn("text", F.repeat(F.lit("x"), F.lit(300_000))), "kind", 5).count() == 1


def test_labelled_sample_moves_no_other_text(spark):
    docs = spark.range(1_000).selectExpr("id as doc_id", "concat('text ', id) as text", "'mine' as quality")
    labels = spark.range(0, 1_000, 2).selectExpr("id as doc_id", "if(id % 10 = 0, 1, 0) as quality")
    found = labelled_sample(docs, labels, "quality", 30, "left")
    assert sorted((r.quality, r["count"]) for r in found.where("quality is not null").groupBy("quality").count().collect()) == [(0, 30), (1, 30)]
    assert found.where("quality is null").count() == 30
    assert all((r.quality is None) == (r.doc_id % 2 == 1) and r.text == f"text {r.doc_id}" for r in found.collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
