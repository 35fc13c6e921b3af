"""Table profiles: distinct counts, histograms, frequencies and exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cardinality_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count and number of distinct values per column, null counting as one value.

    All columns are profiled in one pass: each row becomes (column, value)
    pairs, grouped twice.  The first grouping folds repeats on the map side,
    so no exact-distinct state per column is held in one place.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])
        ).alias("p")
    ).select("p.column_name", "p.v")
    per_value = pairs.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("groups")
    )


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Number of rows per value of ``col``; null is its own value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of a numeric column over [min, max].

    A value equal to max falls in the last bin.  Returns every bin, empty ones
    included, with edges, count and density = count / (N * width).  When min
    equals max there is one bin with all values and a null density; no rows
    when there are no values.  Bounds are a one-row aggregate broadcast to
    the scan, so binning is a map-side expression followed by a small group.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")).where(
        F.col("n") > 0
    )
    bounds = bounds.withColumn("nbins", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.lit(bins)))
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / F.col("nbins"))
    binned = values.join(F.broadcast(bounds), how="inner").select(
        F.when(F.col("width") == 0, F.lit(1))
        .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")) + 1, F.col("nbins")))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.select("*", F.explode(F.sequence(F.lit(1), F.col("nbins"))).alias("bin"))
    out = all_bins.join(counts, "bin", "left").select(
        F.col("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.when(F.col("width") == 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * F.col("width")))
        .alias("density"),
    )
    return out


def median_expression(value: str, count: str, cum: str, total: str):
    """Aggregate expression for the exact median, given per-value counts with cumulative counts."""
    lo_pos = F.floor((F.col(total) + 1) / 2)
    hi_pos = F.ceil((F.col(total) + 1) / 2)
    start = F.col(cum) - F.col(count) + 1
    return (
        F.min(F.when((start <= lo_pos) & (lo_pos <= F.col(cum)), F.col(value)))
        + F.min(F.when((start <= hi_pos) & (hi_pos <= F.col(cum)), F.col(value)))
    ) / 2.0


def with_cumulative_counts(counts: DataFrame, value: str, count: str, cum: str = "_cum", total: str = "_total") -> DataFrame:
    """Add running and total counts over the distinct values (a table of distinct values, one task)."""
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn(cum, F.sum(count).over(w)).withColumn(total, F.sum(count).over(Window.partitionBy()))


def median_from_counts(counts: DataFrame, value: str, count: str) -> DataFrame:
    """Exact median of a column given its value counts, as a one-row table.

    The middle one or two values are found from cumulative counts over the
    distinct values, so memory grows with the number of distinct values, not
    rows.  An even count gives the mean of the two middle values.
    """
    cum = with_cumulative_counts(counts, value, count)
    return cum.agg(median_expression(value, count, "_cum", "_total").alias("median"))
