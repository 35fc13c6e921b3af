"""Groups of near-duplicate documents.

Documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``percent`` per cent.  The steps:

1. Documents with one set are collapsed into one, so that copies cost nothing.
2. Each set gets a MinHash signature of ``chunks * width`` symbols of 16 bits.
3. The signature is split into chunks.  Two signatures that differ in fewer
   than ``2 * chunks`` symbols have, by the pigeonhole principle, a chunk with
   at most one different symbol.  Each chunk yields one key for every symbol
   left out, so that all such pairs share a key.
4. The smallest id of a key is its hub.  All sets of a hub are compared on
   their full shingles: first with the hub, then those unlike the hub with the
   rest.  Large groups are dealt into blocks, each compared in a task of its
   own with the hub beside it.  Only links that join groups leave a task.
5. Sets that are not joined to the hub inside their block meet the other
   blocks.  A large group of near copies has few of them, so its texts are
   moved once or twice, however large it is.
6. Links are closed into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import slices, written
from millrace.llm.components import smallest_members
from millrace.llm.shingles import _mix, shingle_hashes
from millrace.sources.tables import read_table

CHUNKS, WIDTH = 10, 5
BLOCK_SETS, BLOCK_SHINGLES = 1000, 1_000_000
SALTS = 64


def _signature(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest of the shingles' hashes, for each seed."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(least, (seeds[:, None] * shingles[None, start : start + 2048]).min(1), out=least)
    return _mix(least).astype("<u2")


def _describe(docs: DataFrame, words: int, symbols: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, signature`` of each document."""
    seeds = _mix(np.arange(1, symbols + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 512):
            sizes, hashes, signatures = [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_hashes(text, words)
                sizes.append(len(shingles))
                hashes.append(np.array([shingles.sum(), _mix(shingles).sum()], "<u8").tobytes() if len(shingles) else None)
                signatures.append(_signature(shingles, seeds).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_hash binary, signature binary")


def _keys(sets: DataFrame, chunks: int, width: int) -> DataFrame:
    """``key, id``: for each chunk, a key for every symbol left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            ids = batch.column("id").to_numpy()
            symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(len(ids), chunks, width).astype(np.uint64)
            seats = _mix(np.arange(1, chunks * width + 1, dtype=np.uint64)).reshape(chunks, width)
            parts = _mix(symbols * np.uint64(0x9E3779B97F4A7C15) + seats)
            keys = _mix(parts.sum(2)[:, :, None] - parts + seats)
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(ids, chunks * width))], ["key", "id"])

    return sets.select("id", "signature").mapInArrow(run, "key long, id long")


def _joined(sets: list[np.ndarray], hub: int | None, asking: np.ndarray, percent: int) -> np.ndarray:
    """For each of ``sets``, a set that it is joined to by similar ones, the same for all that are joined.

    The sets unlike the ``hub`` are compared with all; without a hub, those ``asking`` are.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = shared[column] > 1
    owner, column = owner[common], column[common]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0) if len(column) else column

    def similar(rows: np.ndarray) -> np.ndarray:
        both = np.zeros((len(rows), len(sets)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            present = np.zeros((len(sets), 4096), np.float32)
            present[owner[a:b], column[a:b] - first] = 1
            both += present[rows] @ present.T
        mask = 100 * both.astype(np.int64) >= percent * (sizes[rows, None] + sizes[None, :] - both.astype(np.int64))
        mask[np.arange(len(rows)), rows] = True  # shingles that only one set has are not counted above
        return mask

    label = np.arange(len(sets))
    if hub is not None:
        near = similar(np.array([hub]))[0]
        label[near] = hub
        asking = np.flatnonzero(~near)
    if len(asking):
        for mask in similar(asking):  # one set joins all groups that it links to
            around = np.unique(label[mask])
            if len(around) > 1:
                label[np.isin(label, around)] = around[0]
    return label


def _compare(groups: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b`` links inside each (hub, part) of ``groups(hub, part, id, asks, text)``, which comes sorted by them.

    Where ``asks`` is null, a row ``a, hub`` without ``b`` follows for each set that isn't joined to the hub.
    """

    def links(at: list, ids: list[int], asks: list[bool | None], sets: list[np.ndarray]) -> Iterator[tuple]:
        if len(ids) < 2:
            return
        hub = ids.index(at[0]) if asks[0] is None else None
        label = _joined(sets, hub, np.flatnonzero([a is True for a in asks]), percent)
        yield from ((id, ids[other], None) for id, other in zip(ids, label) if id != ids[other])
        if hub is not None:
            yield from ((ids[i], None, at[0]) for i in np.flatnonzero(label != label[hub]))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["a", "b", "hub"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, asks, sets, found = None, [], [], [], []
        for batch in slices(batches, 256):
            for *group, id, asked, text in zip(*(batch.column(c).to_pylist() for c in ("hub", "part", "id", "asks", "text")), strict=True):
                if group != at:
                    found += links(at, ids, asks, sets)
                    at, ids, asks, sets = group, [], [], []
                ids.append(id)
                asks.append(asked)
                sets.append(shingle_hashes(text, words))
            yield batch_of(found)
            found = []
        yield batch_of(list(links(at, ids, asks, sets)))

    return groups.mapInArrow(run, "a long, b long, hub long")


def _blocks() -> Column:
    """How many blocks of bounded size a group needs."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _with_blocks(members: DataFrame, blocks: DataFrame, how: str) -> DataFrame:
    """``members`` with the columns of ``blocks(hub, ...)``; a large group meets its row in as many parts as there are salts."""
    salted = blocks.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return members.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).join(salted, ["hub", "_salt"], how).drop("_salt")


def _candidates(sets: DataFrame, chunks: int, width: int) -> DataFrame:
    """``hub, id, n_shingles, blocks``: the sets to compare with one another, and the blocks to deal them into."""
    keys = _keys(sets, chunks, width)
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("key", "hub")
    members = written(keys.join(hubs, "key").select("hub", "id").distinct().join(sets.select("id", "n_shingles"), "id"), "near_dedup")
    large = members.groupBy("hub").agg(_blocks().alias("blocks")).where("blocks > 1")
    return written(_with_blocks(members, large, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))), "near_dedup")


def _dealt(n: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")


def _up_to(n: str) -> Column:
    return F.sequence(F.lit(0), F.col(n) - 1)


def _links(candidates: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: links that join all similar sets of each hub."""

    def compared(groups: DataFrame) -> DataFrame:
        # merged at every size: the table of candidates grows with the corpus, and must not be broadcast
        texts = docs.select(F.col("doc_id").alias("id"), "text").hint("merge")
        rows = groups.join(texts, "id").repartition("hub", "part").sortWithinPartitions("hub", "part")
        return written(_compare(rows.select("hub", "part", "id", "asks", "text"), words, percent), "near_dedup")

    # the hub takes part in every block
    block = F.when(F.col("id") == F.col("hub"), _up_to("blocks")).otherwise(F.array(_dealt("blocks")))
    found = compared(candidates.select("hub", F.explode(block).alias("part"), "id", F.lit(None).cast("boolean").alias("asks")))
    links = found.where("b IS NOT NULL").select("a", "b")
    large = candidates.where("blocks > 1")
    apart = large.join(found.where("b IS NULL").select("hub", F.col("a").alias("id")), ["hub", "id"], "left_semi")
    apart = written(apart, "near_dedup")
    if apart.isEmpty():
        return links
    # every block of them meets every block of the whole group
    rounds = apart.groupBy("hub").agg(_blocks().alias("rounds"))
    asking = _with_blocks(apart, rounds, "inner").select("hub", "id", F.explode(F.transform(_up_to("blocks"), lambda x: _dealt("rounds") * F.col("blocks") + x)).alias("part"), F.lit(True).alias("asks"))
    asked = _with_blocks(large, rounds, "inner").select("hub", "id", F.explode(F.transform(_up_to("rounds"), lambda x: x * F.col("blocks") + _dealt("blocks"))).alias("part"), F.lit(False).alias("asks"))
    both = asking.unionByName(asked).groupBy("hub", "part", "id").agg(F.max("asks").alias("asks"))
    return links.unionByName(compared(both).select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, chunks: int = CHUNKS, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included; only that document is kept.  A text of fewer than ``words``
    words is one shingle.  A null text, or one without words, has none and is
    linked with nothing.  A row without an id follows the documents that have
    its shingles, if any.  Rows that repeat an id are all returned.
    """
    described = written(_describe(docs, words, chunks * width), "near_dedup")
    by_set = ["n_shingles", "set_hash"]
    distinct = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*by_set, "signature").agg(F.min("doc_id").alias("id"))
    distinct = written(distinct, "near_dedup")
    joined = smallest_members(_links(_candidates(distinct, chunks, width), docs, words, percent))
    roots = distinct.join(joined, "id", "left").select(*by_set, F.coalesce("component_id", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.join(roots, by_set, "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id").eqNullSafe(component)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay, one document for each group, with all their columns.

    Texts without an id come after all others, in an order of their own.  Rows
    that repeat an id, or a text without one, stay or go together.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    rows = docs.select(F.coalesce("doc_id", unnamed).alias("doc_id"), "text", F.struct(*docs.columns).alias("_row"))
    dropped = near_duplicates(rows, words, percent).where("NOT kept").select("doc_id").distinct()
    return rows.join(dropped, "doc_id", "left_anti").select("_row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)
