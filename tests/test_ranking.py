from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators.ranking import ordered_row_number, ordered_running_sum, top_n_per_group


def _skewed(spark):
    # made-up rows: group 0 holds a third of all rows, values repeat, ids are unique
    n = 3000
    return spark.range(0, n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 97).alias("g"),
        (F.col("id") * 7 % 11).alias("v"),
    )


def test_numbering_matches_window_with_a_hot_group(spark):
    df = _skewed(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = ordered_row_number(df, order, partition_by=["g"], name="rn", num_partitions=16)
    plain = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    joined = ours.join(plain, ["id", "g", "v"])
    assert joined.count() == df.count()
    assert joined.where(F.col("rn") != F.col("want")).count() == 0


def test_global_numbering_and_running_sum(spark):
    df = _skewed(spark)
    order = [F.col("g").asc(), F.col("id").asc()]
    numbered = ordered_row_number(df, order, name="rn", num_partitions=7)
    want = df.withColumn("want", F.row_number().over(Window.orderBy(*order)))
    assert numbered.join(want, ["id"]).where(F.col("rn") != F.col("want")).count() == 0
    summed = ordered_running_sum(df, order, "v", "cum", partition_by=["g"], num_partitions=5)
    plain = df.withColumn(
        "want", F.sum("v").over(Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    )
    assert summed.join(plain, ["id"]).where(F.col("cum") != F.col("want")).count() == 0


def test_top_n_keeps_n_per_group(spark):
    df = _skewed(spark)
    top = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3)
    sizes = {r.g: r["count"] for r in top.groupBy("g").count().collect()}
    assert set(sizes.values()) == {3} and len(sizes) == df.select("g").distinct().count()
