"""Clustering estimators Spark lacks, written as rounds of DataFrame aggregates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.scalar import squared_distance
from millrace.session import run_dir


def _literal_centres(centres: np.ndarray) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in row]) for row in centres])


def fuzzy_memberships(vec: str, centres: np.ndarray, m: float) -> Column:
    """Fuzzy c-means memberships u_c = 1 / sum_j (d_c / d_j)^(2/(m-1)) as an array column.

    A point on a centre belongs fully to the first such centre.
    """
    lit = _literal_centres(centres)
    dist = F.transform(lit, lambda c: F.sqrt(squared_distance(vec, c)))
    power = 2.0 / (m - 1.0)
    on_centre = F.array_position(dist, F.lit(0.0))
    soft = F.transform(
        dist,
        lambda dc: F.lit(1.0) / F.aggregate(dist, F.lit(0.0), lambda acc, dj: acc + F.pow(dc / dj, F.lit(power))),
    )
    hard = F.transform(dist, lambda _, i: F.when(i + 1 == on_centre, 1.0).otherwise(0.0))
    return F.when(on_centre > 0, hard).otherwise(soft)


def _weighted_sums(centres: np.ndarray, m: float):
    """A task that sums u^m, and u^m times the vectors, for each centre over its partition."""

    def run(batches):
        total = np.zeros((len(centres), centres.shape[1] + 1))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            square = ((x[:, None, :] - centres[None]) ** 2).sum(2)
            on_centre = square == 0
            with np.errstate(divide="ignore", invalid="ignore"):
                near = square ** (-1.0 / (m - 1.0))
                u = near / near.sum(1, keepdims=True)
            first = on_centre & (np.cumsum(on_centre, 1) == 1)
            w = np.where(on_centre.any(1, keepdims=True), first, u) ** m
            total[:, 0] += w.sum(0)
            total[:, 1:] += w.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.reshape(-1).tolist()])], ["sums"])

    return run


def fuzzy_c_means(
    df: DataFrame,
    id_col: str,
    vec: str,
    k: int,
    m: float = 2.0,
    tol: float = 1e-6,
    seed: int = 7,
    max_iter: int = 10_000,
) -> DataFrame:
    """(id, cluster, membership) rows of a fuzzy c-means fit.

    Starts from k points picked by a seeded hash of their id; each round is
    one pass that sums u^m-weighted vectors per cluster inside each partition.  Stops when no centre
    coordinate moves by ``tol`` or more, and fails if that takes over
    ``max_iter`` rounds.
    """
    data = df.select(id_col, F.col(vec).cast("array<double>").alias(vec)).persist()
    try:
        if data.isEmpty():
            return data.select(id_col, F.lit(0).alias("cluster"), F.lit(0.0).alias("membership"))
        dim = len(data.select(vec).first()[vec])
        start = (
            data.orderBy(F.xxhash64(F.lit(seed), F.col(id_col).cast("string")), id_col)
            .limit(k)
            .select(vec)
            .collect()
        )
        centres = np.array([r[vec] for r in start], dtype=np.float64)
        for _ in range(max_iter):
            # one row of k * (dim + 1) numbers for each partition
            parts = data.select(vec).mapInArrow(_weighted_sums(centres, m), "sums array<double>").collect()
            sums = np.sum([np.array(r.sums) for r in parts] or [np.zeros(len(centres) * (dim + 1))], axis=0).reshape(len(centres), dim + 1)
            den, num = sums[:, :1], sums[:, 1:]
            updated = np.where(den > 0, num / np.where(den > 0, den, 1.0), centres)
            moved = float(np.max(np.abs(updated - centres))) if len(centres) else 0.0
            centres = updated
            if moved < tol:
                break
        else:
            raise RuntimeError(f"fuzzy c-means still moves by {moved} after {max_iter} rounds")
        final = data.select(id_col, F.posexplode(fuzzy_memberships(vec, centres, m)).alias("cluster", "membership"))
        out = run_dir(df.sparkSession, "fuzzy_c_means")
        final.select(id_col, F.col("cluster").cast("int"), "membership").write.mode("overwrite").parquet(out)
    finally:
        data.unpersist()
    return df.sparkSession.read.parquet(out)
