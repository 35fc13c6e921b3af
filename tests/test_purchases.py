from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.plans import purchases as P
from tests.conftest import assert_matches_sql

CASES = [
    (P.purchase_summary, P.PURCHASE_SUMMARY_SQL),
    (P.product_popularity, P.PRODUCT_POPULARITY_SQL),
    (P.top_products, P.TOP_PRODUCTS_SQL),
    (P.purchase_report, P.PURCHASE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_small_purchase_file(spark):
    rows = [
        (1, "John", "iPhone Cover", 9.99), (2, "John", "Headphones", 5.49),
        (3, "Jack", "iPhone Cover", 9.99), (4, "Jill", "Samsung Galaxy Cover", 8.95),
        (5, "Bob", "iPad Cover", 5.49), (6, " john", "iphone cover", 9.99),
        (6, " john", "iphone cover", 9.99),
    ]
    raw = spark.createDataFrame(rows, "purchase_id long, buyer string, product string, price double").withColumn(
        "bought_at", F.current_timestamp()
    )
    clean = P.clean_purchases(raw)
    s = P.summarize_purchases(clean).collect()[0]
    assert (s.purchases, s.buyers) == (6, 4)
    assert s.revenue == pytest.approx(49.90)
    top = P.best_sellers(clean, 2).collect()
    assert [(r.rank, r.product, r.purchases) for r in top] == [(1, "iphone cover", 3), (2, "headphones", 1)]


def test_frequent_product_sets_brute_force(spark):
    from itertools import combinations
    from math import ceil

    baskets = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b"], ["a", "b", "c", "d"], ["d", "d"]]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "buyer int, items array<string>")
    from millrace.models.patterns import frequent_itemsets

    got = {tuple(r.items): r.freq for r in frequent_itemsets(df, "items", 0.3).collect()}
    need = ceil(0.3 * len(baskets))
    sets = [set(b) for b in baskets]
    universe = sorted(set().union(*sets))
    want = {}
    for size in range(1, len(universe) + 1):
        for combo in combinations(universe, size):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= need:
                want[combo] = n
    assert got == want


def brute_force_offers(baskets, min_support, min_confidence):
    """``{(buyer, product): (confidence, rules, rank)}`` by trying every set of products."""
    from itertools import combinations
    from math import ceil

    universe = sorted(set().union(*baskets.values()))
    holders = lambda items: sum(items <= b for b in baskets.values())
    found = {}
    for size in range(1, len(universe)):
        for antecedent in map(set, combinations(universe, size)):
            for product in set(universe) - antecedent:
                both = holders(antecedent | {product})
                if both >= max(1, ceil(min_support * len(baskets))) and both / holders(antecedent) >= min_confidence:
                    for buyer, basket in baskets.items():
                        if antecedent <= basket and product not in basket:
                            found.setdefault(buyer, {}).setdefault(product, []).append(both / holders(antecedent))
    return {
        (buyer, product): (max(c), len(c), rank)
        for buyer, offers in found.items()
        for rank, (product, c) in enumerate(sorted(offers.items(), key=lambda x: (-max(x[1]), x[0])), 1)
    }


def test_product_offers_match_brute_force(spark):
    from millrace.models.patterns import association_rules

    baskets = {"ann": {"a", "b", "c"}, "bob": {"a", "b"}, "cy": {"a", "c"}, "di": {"b"}, "ed": {"a", "b", "c", "d"}, "flo": {"d"}, "gus": {"b", "c"}}
    table = spark.createDataFrame([(k, sorted(v)) for k, v in baskets.items()], "buyer string, items array<string>")
    got = P.offers_by_rules(table, association_rules(table, "items", 0.25, 0.5)).collect()
    want = brute_force_offers(baskets, 0.25, 0.5)
    assert want and {(r.buyer, r["product"]): (pytest.approx(r.confidence), r.rules, r["rank"]) for r in got} == want


def test_nobody_is_offered_a_product_they_have(spark, sf001, tmp_path):
    offers = P.product_offers(spark, sf001, min_support=0.05, min_confidence=0.1, out_dir=str(tmp_path))
    bought = P.clean_purchases(spark.read.parquet(f"{sf001}/purchase_log.parquet")).select("buyer", "product")
    assert offers.count() > 0
    assert offers.join(bought, ["buyer", "product"]).count() == 0
    assert spark.read.parquet(f"{tmp_path}/rules").columns == ["antecedent", "consequent", "support", "confidence", "lift"]
