from __future__ import annotations

import os

import pytest

from millrace.plans import pages as W
from tests.conftest import assert_matches_sql, data_root

CASES = [(W.load_web_pages, W.LOAD_WEB_PAGES_SQL), (W.page_feature_auc, W.PAGE_FEATURE_AUC_SQL)]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_tree_and_forest_beat_chance(spark):
    # the AUC law needs more held-out pages than the smallest tables hold
    sf = os.path.join(data_root(), "sf0.1")
    tree = W.page_tree_classifier(spark, sf)
    forest = W.page_forest_classifier(spark, sf)
    _, test = W.split_pages(W._labelled_pages(spark, sf))
    assert tree.count() == test.count() == forest.count()
    assert W.auc_of(tree) > 0.5
    assert W.auc_of(forest) > 0.5
    assert set(r.prediction for r in tree.collect()) <= {0.0, 1.0}


def test_feature_vector_has_35_slots(spark, sf001):
    train, _ = W.split_pages(W._labelled_pages(spark, sf001))
    stages = W.feature_stages(W._categories(train))
    from pyspark.ml import Pipeline

    model = Pipeline(stages=stages).fit(train)
    size = model.transform(train).select("features").first()[0].size
    assert size == W._categories(train) - 1 + 22


def test_tuning_marks_one_best(spark, sf001):
    hold = W.page_tree_holdout_tuning(spark, sf001).collect()
    assert len(hold) == 18 and sum(r.best for r in hold) == 1
    best = [r for r in hold if r.best][0]
    assert best.auc == max(r.auc for r in hold)
    cv = W.page_tree_cv_tuning(spark, sf001).collect()
    assert len(cv) == 18 and sum(r.best for r in cv) == 1
