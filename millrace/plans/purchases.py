"""Purchase-log jobs: cleaning, totals, product popularity, best sellers, product sets.

A purchase is one distinct ``purchase_id`` (rows equal in it are redelivered
copies).  Buyer and product names compare trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.scalar import normalized_text
from millrace.operators.clean import dedupe_on
from millrace.operators.ranking import ordered_row_number, small_rank
from millrace.session import run_dir
from millrace.sources.tables import read_table


def clean_purchases(raw: DataFrame) -> DataFrame:
    """One row per purchase with normalised buyer and product; prices untouched."""
    return dedupe_on(
        raw.select(
            "purchase_id",
            normalized_text("buyer").alias("buyer"),
            normalized_text("product").alias("product"),
            "price",
            "bought_at",
        ),
        ["purchase_id"],
    )


def load_purchase_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean purchase table and return it as read back from storage."""
    out = out_dir or run_dir(spark, "purchase_log")
    clean_purchases(read_table(spark, data_dir, "purchase_log")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def summarize_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and revenue (summed exactly as cents) in one row.

    Grouping by buyer first gives the distinct-buyer count as a plain row
    count of the second step, with map-side partial sums in both steps.
    """
    per_buyer = purchases.groupBy("buyer").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(18,2)")).alias("cents")
    )
    return per_buyer.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("purchases"),
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.sum("cents").cast("double").alias("revenue"),
    )


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of purchases, distinct buyers and total revenue of the purchase log."""
    return summarize_purchases(clean_purchases(read_table(spark, data_dir, "purchase_log")))


def product_counts(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("product").agg(F.count(F.lit(1)).cast("bigint").alias("purchases"))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per product, ranked most purchased first (ties by product)."""
    counts = product_counts(clean_purchases(read_table(spark, data_dir, "purchase_log")))
    ranked = ordered_row_number(counts, [F.col("purchases").desc(), F.col("product").asc()], name="rank")
    return ranked.select("product", "purchases", "rank")


def best_sellers(purchases: DataFrame, k: int) -> DataFrame:
    """The k best-selling products; ``orderBy().limit()`` plans a distributed top-k."""
    order = [F.col("purchases").desc(), F.col("product").asc()]
    top = product_counts(purchases).orderBy(*order).limit(k)
    return small_rank(top, order).select("rank", "product", "purchases")


def top_products(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k best-selling products with their purchase counts, ranked 1..k."""
    return best_sellers(clean_purchases(read_table(spark, data_dir, "purchase_log")), k)


def purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase report: totals and the best seller, in one row."""
    purchases = clean_purchases(read_table(spark, data_dir, "purchase_log"))
    summary = summarize_purchases(purchases).withColumn("_one", F.lit(1))
    best = best_sellers(purchases, 1).select(
        F.lit(1).alias("_one"), F.col("product").alias("best_product"), F.col("purchases").alias("best_purchases")
    )
    return summary.join(best, "_one", "left").select(
        "purchases", "buyers", "revenue", "best_product", "best_purchases"
    )


def buyer_baskets(purchases: DataFrame) -> DataFrame:
    """One basket per buyer: the set of distinct products bought."""
    pairs = purchases.select("buyer", "product").distinct()
    return pairs.groupBy("buyer").agg(F.collect_list("product").alias("items"))


def frequent_product_sets(spark: SparkSession, data_dir: str, min_support: float = 0.3) -> DataFrame:
    """Sets of products bought by at least ceil(min_support * buyers) buyers."""
    from millrace.models.patterns import frequent_itemsets

    baskets = buyer_baskets(clean_purchases(read_table(spark, data_dir, "purchase_log")))
    return frequent_itemsets(baskets, "items", min_support)


def offers_by_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """``buyer, product, confidence, rules, rank``: what the rules suggest to each buyer who lacks it.

    A rule meets only baskets that hold the first item of its antecedent.
    """
    keyed = rules.select(F.element_at("antecedent", 1).alias("item"), "antecedent", F.col("consequent").alias("product"), "confidence")
    held = baskets.select("buyer", "items", F.explode("items").alias("item"))
    offered = held.join(keyed, "item").where(
        (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("product"))
    )
    best = offered.groupBy("buyer", "product").agg(F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("rules"))
    order = Window.partitionBy("buyer").orderBy(F.desc("confidence"), "product")
    return best.withColumn("rank", F.row_number().over(order))


def product_offers(
    spark: SparkSession, data_dir: str, min_support: float = 0.3, min_confidence: float = 0.5, out_dir: str | None = None
) -> DataFrame:
    """Products to offer each buyer, because buyers of the same things usually buy them too.

    The rules are written to ``out_dir/rules`` with their support, confidence and lift.
    """
    from millrace.models.patterns import association_rules

    path = f"{out_dir or run_dir(spark, 'product_offers')}/rules"
    baskets = buyer_baskets(clean_purchases(read_table(spark, data_dir, "purchase_log")))
    association_rules(baskets, "items", min_support, min_confidence).write.parquet(path)
    # read back, so that the planner knows how large the rule table is
    return offers_by_rules(baskets, spark.read.parquet(path))


PURCHASE_SUMMARY_SQL = """
WITH p AS (
  SELECT purchase_id, any_value(lower(trim(buyer))) AS buyer, any_value(price) AS price
  FROM purchase_log GROUP BY purchase_id)
SELECT count(*)::BIGINT AS purchases,
       count(DISTINCT buyer)::BIGINT AS buyers,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM p
"""

PRODUCT_POPULARITY_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, lower(trim(product)) AS product FROM purchase_log),
c AS (SELECT product, count(*)::BIGINT AS purchases FROM p GROUP BY product)
SELECT product, purchases,
       (row_number() OVER (ORDER BY purchases DESC, product ASC))::INTEGER AS rank
FROM c
"""

TOP_PRODUCTS_SQL = f"""
SELECT rank, product, purchases FROM ({PRODUCT_POPULARITY_SQL}) WHERE rank <= 1
"""

PURCHASE_REPORT_SQL = f"""
SELECT s.purchases, s.buyers, s.revenue, t.product AS best_product, t.purchases AS best_purchases
FROM ({PURCHASE_SUMMARY_SQL}) s LEFT JOIN ({TOP_PRODUCTS_SQL}) t ON TRUE
"""
