from __future__ import annotations

import pytest

from millrace.plans import purchases, ratings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(purchases.purchase_summary(spark, sf001))
    assert "ReadSchema: struct<purchase_id:bigint,buyer:string,price:double>" in plan
    plan = _plan(ratings.rating_value_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1), LessThanOrEqual(rating,5)]" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = sorted(ratings.ratings_per_member(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(ratings.ratings_per_member(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
