"""Projection, casting, missing-value handling and de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_cast(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Iterable[str] = (),
    casts: dict[str, str] | None = None,
) -> DataFrame:
    """Keep or drop columns and cast many at once, keeping names, in one ``select``.

    A value that does not cast becomes null (``try_cast``) instead of failing.
    """
    casts = casts or {}
    dropped = set(drop)
    names = [c for c in (keep if keep is not None else df.columns) if c not in dropped]
    return df.select(*[F.col(c).try_cast(casts[c]).alias(c) if c in casts else F.col(c) for c in names])


def replace_marker(df: DataFrame, cols: Iterable[str], marker: str = "?", value: str = "0") -> DataFrame:
    """Swap a missing-value marker for a constant in ``cols``; nulls stay null."""
    targets = set(cols)
    return df.select(
        *[
            F.when(F.col(c) == marker, F.lit(value)).otherwise(F.col(c)).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def filter_valid(df: DataFrame, col: str, sentinel) -> DataFrame:
    """Drop rows whose ``col`` equals the sentinel; as with SQL ``!=``, nulls go too."""
    return df.where(F.col(col) != F.lit(sentinel))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(subset=list(cols))


def impute_mean(df: DataFrame, col: str, out: str | None = None, flag: str | None = None) -> DataFrame:
    """Fill nulls in ``col`` with the mean of its non-null values, as double.

    The mean is a one-row aggregate joined back (broadcast: it is one row); if
    no value is known the column stays null.
    """
    out = out or col
    mean = df.agg(F.avg(F.col(col).cast("double")).alias("_mean"))
    filled = df.join(F.broadcast(mean), how="left")
    cols = [c for c in df.columns if c not in (out, flag)]
    extra = [F.coalesce(F.col(col).cast("double"), F.col("_mean")).alias(out)]
    if flag:
        extra.append(F.col(col).isNull().alias(flag))
    return filled.select(*[F.col(c) for c in cols], *extra)


def dedupe_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies.

    Planned as a partial then final aggregate, so repeats are folded on the
    map side before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row that is largest in ``order`` (lexicographic).

    ``max(struct(order..., values...))`` is an ordinary aggregate with a
    map-side partial step, so a hot key never gathers its rows in one task.
    """
    packed = F.max(F.struct(*[F.col(c) for c in [*order, *values]])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *values]]
    )


def first_failing(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition fails, or null when all hold.

    ``rules`` holds ``(name, condition that must be true)``; a null condition
    counts as failing.
    """
    expr = F.lit(None).cast("string")
    for name, ok in reversed(list(rules)):
        expr = F.when(F.coalesce(ok, F.lit(False)), expr).otherwise(F.lit(name))
    return expr
