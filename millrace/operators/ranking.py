"""Ordered numbering without funnelling rows through one task.

An unpartitioned window (``row_number() OVER (ORDER BY ...)``) moves every row
to a single task, and a window partitioned by a hot key moves that key's rows
to a single task.  ``ordered_row_number`` instead range-partitions on the full
sort key, so a large group is spread over many partitions, numbers rows
inside each partition, and adds the counts of earlier partitions.  The only
tables that meet in one place are per-partition counts, whose size is bounded
by the number of partitions (times the number of groups a partition holds).

The numbered, range-partitioned rows are checkpointed to the shared folder
before the two branches (counts and rows) read them: each branch would
otherwise plan its own range exchange, whose sampled bounds can differ when
the input arrives in a different order, and a retried task could number its
rows differently.  The order must be total (end it with a unique key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import shared_dir, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _numbered_ranges(df: DataFrame, keys: list[Column], n: int) -> DataFrame:
    """Range-partition and sort on ``keys``; add partition id and position, then checkpoint."""
    shared_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mrid", F.monotonically_increasing_id())
        .withColumn("_mpid", F.shiftright(F.col("_mrid"), _LOCAL_BITS))
        .withColumn("_midx", F.col("_mrid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mrid")
    )
    return ranged.checkpoint(eager=True)


def ordered_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
    num_partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` within its ``partition_by`` group.

    Positions are 64-bit inside; ``kind`` is the type of the added column.

    Equal to ``row_number()`` over the same window, computed with one range
    shuffle, a small aggregate of per-partition counts and a join back.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    keys = _cols(partition_by) + _cols(order)
    groups = list(partition_by)
    ranged = _numbered_ranges(df, keys, n)
    stats = ranged.groupBy("_mpid", *groups).agg(
        F.count(F.lit(1)).alias("_mcnt"), F.min("_midx").alias("_mfirst")
    )
    earlier = Window.partitionBy(*groups).orderBy("_mpid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_moff", F.coalesce(F.sum("_mcnt").over(earlier), F.lit(0)))
    stats = stats.drop("_mcnt")
    if not groups:
        # at most one row per partition: a bounded table, safe to broadcast
        stats = F.broadcast(stats)
    out = ranged.join(stats, on=["_mpid", *groups], how="inner")
    out = out.withColumn(name, (F.col("_moff") + F.col("_midx") - F.col("_mfirst") + 1).cast(kind))
    return out.drop("_mpid", "_midx", "_mfirst", "_moff")


def ordered_running_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    value: str,
    name: str,
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: running sum of ``value`` along a total ``order`` within each
    ``partition_by`` group, current row included.

    Inside each range partition a window over (partition id, group) gives the
    local running sum; per-partition group totals give the offsets.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    groups = list(partition_by)
    keys = _cols(groups) + _cols(order)
    ranged = _numbered_ranges(df, keys, n)
    totals = ranged.groupBy("_mpid", *groups).agg(F.sum(value).alias("_mtot"))
    earlier = Window.partitionBy(*groups).orderBy("_mpid").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_moff", F.coalesce(F.sum("_mtot").over(earlier), F.lit(0))).drop("_mtot")
    if not groups:
        totals = F.broadcast(totals)
    local = (
        Window.partitionBy("_mpid", *groups)
        .orderBy("_midx")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = ranged.withColumn("_mloc", F.sum(value).over(local)).join(totals, ["_mpid", *groups])
    out = out.withColumn(name, F.col("_moff") + F.col("_mloc"))
    return out.drop("_mpid", "_midx", "_moff", "_mloc")


def ordered_running_max_before(
    df: DataFrame,
    order: Sequence[Column | str],
    value: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows strictly earlier in ``order`` (null for the first)."""
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    keys = _cols(order)
    ranged = _numbered_ranges(df, keys, n)
    tops = ranged.groupBy("_mpid").agg(F.max(value).alias("_mtop"))
    earlier = Window.orderBy("_mpid").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("_mprev", F.max("_mtop").over(earlier)).drop("_mtop")
    local = Window.partitionBy("_mpid").orderBy("_midx").rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.withColumn("_mloc", F.max(value).over(local)).join(F.broadcast(tops), "_mpid")
    out = out.withColumn(name, F.greatest(F.col("_mprev"), F.col("_mloc")))
    return out.drop("_mpid", "_midx", "_mprev", "_mloc")


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n.

    Written as ``row_number() <= n`` so Spark plans a ``WindowGroupLimit``
    that keeps only n rows per group on the map side, before the shuffle; a
    hot group therefore ships at most n rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def small_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Number the rows of a table already bounded to a handful of rows (a top-k result)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))))
