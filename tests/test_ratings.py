from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.plans import ratings as R
from tests.conftest import assert_matches_sql

CASES = [
    (R.load_film_ratings, R.LOAD_FILM_RATINGS_SQL),
    (R.rating_value_counts, R.RATING_VALUE_COUNTS_SQL),
    (R.rating_stats, R.RATING_STATS_SQL),
    (R.ratings_per_member, R.RATINGS_PER_MEMBER_SQL),
    (R.films_per_member, R.FILMS_PER_MEMBER_SQL),
    (R.member_history, R.MEMBER_HISTORY_SQL),
    (R.rating_hour_buckets, R.RATING_HOUR_BUCKETS_SQL),
    (R.random_split_assign, R.RANDOM_SPLIT_ASSIGN_SQL),
    (R.kfold_assign, R.KFOLD_ASSIGN_SQL),
    (R.per_member_holdout, R.PER_MEMBER_HOLDOUT_SQL),
    (R.top_rated_baskets, R.TOP_RATED_BASKETS_SQL),
    (R.popularity_average_precision, R.POPULARITY_AVERAGE_PRECISION_SQL),
    (R.popularity_ranking_metrics, R.POPULARITY_RANKING_METRICS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_split_shares_and_repeatability(spark, sf001):
    a = R.random_split_assign(spark, sf001)
    b = R.random_split_assign(spark, sf001).repartition(3)
    assert a.exceptAll(b).count() == 0
    shares = {r.split: r.n for r in a.groupBy("split").agg(F.count("*").alias("n")).collect()}
    total = sum(shares.values())
    if total >= 10000:
        assert abs(shares[0] / total - 0.8) <= 0.01


def test_holdout_cap(spark, sf001):
    capped = R.per_member_holdout(spark, sf001, start=1, stop=10, max_test=25)
    tests = capped.where("part = 'test'").orderBy("member_id", "position").collect()
    assert len(tests) == 25
    full = R.per_member_holdout(spark, sf001).where("part = 'test'").orderBy("member_id", "position").limit(25)
    assert [(r.member_id, r.film_id) for r in tests] == [(r.member_id, r.film_id) for r in full.collect()]


def test_folds_are_contiguous_and_balanced(spark, sf001):
    folds = R.kfold_assign(spark, sf001, k=7).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert sizes[-1] - sizes[0] <= 1 and len(sizes) == 7
