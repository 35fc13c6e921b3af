"""Frequent itemsets and association rules with Spark's parallel FP-growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, items: str = "items", min_support: float = 0.3) -> DataFrame:
    """Every non-empty itemset found in at least ceil(min_support * baskets) baskets.

    FP-growth rejects baskets with repeated items, so each basket is made
    distinct first.  Items come back as a sorted array with the basket count.
    """
    prepared = baskets.select(F.array_distinct(F.col(items)).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(prepared)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))


def association_rules(baskets: DataFrame, items: str = "items", min_support: float = 0.3, min_confidence: float = 0.5) -> DataFrame:
    """``antecedent, consequent, support, confidence, lift`` of every rule from a set of items to one more item."""
    prepared = baskets.select(F.array_distinct(F.col(items)).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(prepared)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.element_at("consequent", 1).alias("consequent"), "support", "confidence", "lift"
    )
