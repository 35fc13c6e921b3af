"""Token ids of a corpus in compressed files, in ascending document order.

A file is a run of frames.  A frame holds whole documents, about
``FRAME_IDS`` ids in all:

====================  =============================================
8 bytes               ``MRTOKEN1``
5 x uint64            documents, ids, blocks, words, escapes
int64 each            document ids
uint64 each           ids of each document
uint64, blocks + 1    first word of each block
uint64 each           words, then escapes (see :mod:`simple8b`)
====================  =============================================
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import simple8b
from millrace.llm.common import binary_column, default_partitions, slices, text_encoder, texts_of, tokenizer_path
from millrace.llm.files import new_file, open_input
from millrace.session import run_dir
from millrace.sources.tables import read_table

MAGIC = b"MRTOKEN1"
NO_ID = -(1 << 63)  # stands for a missing id
FRAME_IDS = 1_000_000


def frame(doc_ids: list[int], ids: list[bytes]) -> bytes:
    """One frame of documents with their little-endian 32-bit token ids."""
    values = np.frombuffer(b"".join(ids), "<u4")
    words, escapes, offsets = simple8b.encode(values)
    head = np.array([len(doc_ids), len(values), len(offsets) - 1, len(words), len(escapes)], "<u8")
    sizes = np.array([len(x) // 4 for x in ids], "<u8")
    return MAGIC + b"".join(x.tobytes() for x in (head, np.array(doc_ids, "<i8"), sizes, offsets.astype("<u8"), words.astype("<u8"), escapes.astype("<u8")))


def frames(stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``doc_ids, sizes, ids`` of each frame of an open file."""
    while magic := stream.read(8):
        if magic != MAGIC:
            raise ValueError("not a token file, or a damaged one")
        docs, n, blocks, words, escapes = np.frombuffer(stream.read(40), "<u8").astype(int).tolist()
        parts = np.frombuffer(stream.read(8 * (2 * docs + blocks + 1 + words + escapes)), "<u8")
        doc_ids, sizes, offsets, words, escapes = np.split(parts, np.cumsum([docs, docs, blocks + 1, words]))
        yield doc_ids.view("<i8"), sizes.astype(np.int64), simple8b.decode(words, escapes, offsets.astype(np.int64), n).astype("<u4")


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str) -> DataFrame:
    """Write ``docs(doc_id, text)`` and return ``path, first_id, n_docs, n_ids``, one row for each file.

    A null text counts as empty: its document holds only ``end_id``.  Rows
    without an id come first; rows that repeat one follow each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(vocabulary), end_id.to_bytes(4, "little")
        first, n_docs, n_ids = None, 0, 0
        with new_file(folder, ".tokens") as (uri, stream):
            doc_ids, ids, size = [], [], 0
            for batch in slices(batches):
                doc_ids += batch.column("doc_id").to_pylist()
                ids += (own := [x + end for x in encoder.encode(texts_of(batch))])
                first = doc_ids[0] if first is None else first
                n_docs, size = n_docs + len(own), size + sum(map(len, own)) // 4
                if size >= FRAME_IDS:
                    stream.write(frame(doc_ids, ids))
                    n_ids, doc_ids, ids, size = n_ids + size, [], [], 0
            if ids:
                stream.write(frame(doc_ids, ids))
                n_ids += size
        if n_docs:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (uri, first, n_docs, n_ids)], ["path", "first_id", "n_docs", "n_ids"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    ordered = rows.repartitionByRange(default_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, "path string, first_id long, n_docs long, n_ids long")


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """``doc_id, start, ids`` of every document in ``files(path, ids before it)``, one task for each file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with open_input(path) as stream:
                    for doc_ids, sizes, ids in frames(stream):
                        ends = np.cumsum(sizes)
                        raw = [x.tobytes() for x in np.split(ids, ends[:-1])]
                        yield pa.RecordBatch.from_arrays([pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(start + ends - sizes), binary_column(raw)], ["doc_id", "start", "ids"])
                        start += int(ends[-1])

    rows = spark.createDataFrame(files, "path string, start long").repartition(max(1, len(files)), "path")
    return rows.mapInArrow(run, "doc_id long, start long, ids binary")


def corpus_token_files(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Write the corpus to token files in the shared folder and read it back."""
    spark = docs.sparkSession
    # one row for each file: no more than there are partitions
    written = sorted(write_token_files(docs, vocabulary, end_id, run_dir(spark, "token_files")).collect(), key=lambda f: f.first_id)
    starts = np.cumsum([0, *(f.n_ids for f in written)]).tolist()
    return read_token_files(spark, [(f.path, start) for f, start in zip(written, starts)])


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and CRC-32 of every document's ids, as the token files hold them."""
    rows = corpus_token_files(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return rows.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
