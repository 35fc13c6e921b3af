"""Connected components of a link table, by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import written


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest neighbour."""
    if larger:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = links.groupBy("high").agg(F.min("low").alias("_least")).select("high", F.least("high", "_least").alias("_least"))
    tied = links.join(smallest, "high")
    if larger:
        out = tied.where("low > high").select(F.col("low").alias("high"), F.col("_least").alias("low"))
    else:
        own = smallest.select("high", F.col("_least").alias("low"))
        out = tied.select(F.col("low").alias("high"), F.col("_least").alias("low")).unionByName(own)
    return out.where("high > low").distinct()


def smallest_members(links: DataFrame) -> DataFrame:
    """``id, component_id`` of every linked node that isn't its component's smallest.

    ``links(a, b)`` are pairs of long ids in any order; loops, repeats and
    nulls do no harm.  Each round ties nodes to ever smaller neighbours until
    every component is a star around its smallest id; the number of rounds
    grows with the logarithm of the table.  A round's links are written to
    the shared folder, which keeps plans short and survives lost executors.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    pairs = written(pairs, "components")
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            return pairs.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
        state = now
        pairs = written(_towards_smallest(_towards_smallest(pairs, larger=True), larger=False), "components")
