"""Exact top-k inner products of integer vectors, without random access.

Every dimension is a list of candidates sorted by that component, read from
the top where the query's component is positive and from the bottom where it
is negative.  After each stretch, a candidate's score lies between a lower
bound (what has been read of it, and the worst value of every list where it
hasn't appeared) and an upper bound (the value last read there instead).  Once
few candidates can still reach the k-th best lower bound, reading stops and
their scores are resolved.

Both bounds of a block of candidates for a block of queries are matrix
products of clipped components, so a whole stretch is read at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.sources.tables import read_table

CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 4096
#: Shares of the lists read before bounds are compared; the last stretch reads them to the end.
STRETCHES = (0.25, 1.0)


def quantised(rows: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """``id, vector array<long>``: ``floor(scale * x)`` of each component.

    Null or empty vectors, those holding a null or a non-finite component, and
    rows without an id are left out.
    """
    x = F.col(vector_col).cast("array<double>")
    usable = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return rows.where(usable & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, and their vectors."""
    ids = table.column("id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    flat = (vectors if isinstance(vectors, pa.ListArray) else vectors.chunk(0)).flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order]


def search_block(query_ids, queries, ids, vectors, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(places, scores)`` of each query's k best rows of ``vectors``, ties to the earlier row; rows of its own id are left out."""
    # bounds and scores are whole numbers, exact in a float type as long as they stay below its mantissa
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else object
    x, lists = vectors.astype(kind), np.sort(vectors, axis=0).astype(kind)
    first, last = np.searchsorted(ids, query_ids, "left"), np.searchsorted(ids, query_ids, "right")
    found: list = [None] * len(queries)
    open_queries = np.arange(len(queries))
    for share in STRETCHES:
        depth = max(1, int(share * len(ids)))
        top, bottom = lists[-depth], lists[depth - 1]  # the values last read from either end
        upper_parts = np.maximum(x, top), np.minimum(x, bottom)
        lower_parts = np.where(x >= top, x, lists[0]), np.where(x <= bottom, x, lists[-1])
        still_open = []
        for start in range(0, len(open_queries), 256):
            mine = open_queries[start : start + 256]
            q = queries[mine].astype(kind)
            rise, fall = np.maximum(q, 0), np.minimum(q, 0)
            upper = rise @ upper_parts[0].T + fall @ upper_parts[1].T
            lower = upper.copy() if depth == len(ids) else rise @ lower_parts[0].T + fall @ lower_parts[1].T
            for row, n in enumerate(mine.tolist()):
                lower[row, first[n] : last[n]] = upper[row, first[n] : last[n]] = -most - 1
            kth = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(mine), -most)
            can_qualify = upper >= np.maximum(kth, -most)[:, None]
            for row, n in enumerate(mine.tolist()):
                if depth < len(ids) and np.count_nonzero(can_qualify[row]) > 8 * k:
                    still_open.append(n)
                    continue
                places = np.flatnonzero(can_qualify[row])
                scores = (x[places] @ q[row]).astype(np.int64)
                best = np.argsort(-scores, kind="stable")[:k]
                found[n] = places[best], scores[best]
        open_queries = np.array(still_open, np.int64)
        if not still_open:
            break
    return found


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k highest inner products.

    Both tables hold ``id, vector`` with vectors of one length.  Ties go to the
    smaller ``vec_id``.  A query never meets rows of its own id.  An id that is
    asked twice is answered once, for the smaller of its vectors; repeated
    candidates are candidates each.
    """
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    n_queries, n_candidates = queries.count(), candidates.count()
    query_blocks, candidate_blocks = n_queries // QUERY_BLOCK + 1, n_candidates // CANDIDATE_BLOCK + 1

    def deal(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        number = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")
        return rows.withColumn(own, number).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def run(asked: pa.Table, block: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not (asked.num_rows and block.num_rows):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        (query_ids, q), (ids, x) = _matrix(asked), _matrix(block)
        found = search_block(query_ids, q, ids, x, k)
        repeats = [len(places) for places, _ in found]
        return pa.table([np.repeat(query_ids, repeats), ids[np.concatenate([p for p, _ in found])], np.concatenate([s for _, s in found])], names)

    left = deal(queries, "q", query_blocks, "c", candidate_blocks).groupBy("q", "c")
    right = deal(candidates, "c", candidate_blocks, "q", query_blocks).groupBy("q", "c")
    best = left.cogroup(right).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = quantised(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors.where("id % 20 = 0"), vectors)


#: The same result from all products.
NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), s AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM v q JOIN v c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
), r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM s)
SELECT query_id, rank::INT AS rank, vec_id, score FROM r WHERE rank <= 20
"""
