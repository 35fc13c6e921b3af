"""Training sequences of a fixed length, packed from documents with little padding.

Each input partition keeps a fixed number of open windows.  A document is cut
into full windows and a rest; the rest goes into the open window where it fits
most tightly.  When none has room, the fullest window is closed and a new one
opened.  The windows still open at the end of a partition are merged across
partitions by their lengths alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import binary_column, slices, text_encoder, texts_of, tokenizer_path, written
from millrace.sources.tables import read_table

LENGTH = 2048
OPEN_WINDOWS = 64
MERGED_WINDOWS = 50_000

_PIECES = "window long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"


class OpenWindows:
    """At most ``most`` partly filled windows, found by the room they have left."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.free: list[tuple[int, int]] = []  # (room left, window), sorted

    def new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, length: int) -> tuple[int, int, int | None]:
        """``window, offset, closed``: where a piece goes, and the window closed to make room for it."""
        closed, i = None, bisect_left(self.free, (length, -1))
        if i == len(self.free):
            if len(self.free) >= self.most:
                closed = self.free.pop(0)[1]
            room, window = self.size, self.new_id()
        else:
            room, window = self.free.pop(i)
        if room > length:
            insort(self.free, (room - length, window))
        return window, self.size - room, closed


def _pack_partition(docs: DataFrame, vocabulary: str, end_id: int, length: int, windows: int) -> DataFrame:
    """Pieces of each document with their window; window ids are unique across partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(vocabulary), end_id.to_bytes(4, "little")
        packed = OpenWindows(length, windows, TaskContext.get().partitionId() << 32)
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts_of(batch)), strict=True):
                ids += end
                n = len(ids) // 4
                for start in range(0, n, length):
                    size = min(length, n - start)
                    window, offset = (packed.new_id(), 0) if size == length else packed.place(size)[:2]
                    rows.append((window, offset, doc, start, size, n, ids[4 * start : 4 * (start + size)]))
            *numbers, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in numbers), binary_column(ids)], _PIECES.replace(" long", "").replace(" binary", "").split(", "))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def _merge(open_windows: DataFrame, length: int) -> DataFrame:
    """``window, sequence_id, base``: windows placed behind one another, longest first, each where it fits most tightly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((n, w) for b in batches for w, n in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)), reverse=True)
        merged, first, out = OpenWindows(length, len(rows) + 1, 0), {}, []
        for n, window in rows:
            into, base, _ = merged.place(n)
            out.append((window, first.setdefault(into, window), base))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["window", "sequence_id", "base"])

    return open_windows.mapInArrow(run, "window long, sequence_id long, base long")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int = LENGTH, windows: int = OPEN_WINDOWS) -> DataFrame:
    """``sequence_id, offset, doc_id, start, length, doc_tokens, ids`` of every piece.

    ``ids`` holds little-endian unsigned 32-bit token ids.  Every document ends
    with ``end_id``, so a null or empty text is one piece of one token.
    Repeated rows are packed each.  Pieces of a sequence follow one another
    without gaps from offset 0.
    """
    pieces = written(_pack_partition(docs, vocabulary, end_id, length, windows), "packing")
    filled = pieces.groupBy("window").agg(F.sum("length").alias("n")).where(F.col("n") < length)
    filled = written(filled, "packing")
    # windows that are nearly full stay as they are: nothing but tiny pieces would fit behind them
    parts = filled.count() // MERGED_WINDOWS + 1
    moved = _merge(filled.repartition(parts, "window"), length)
    return pieces.join(moved, "window", "left").select(
        F.coalesce("sequence_id", "window").alias("sequence_id"), (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset"), "doc_id", "start", "length", "doc_tokens", "ids"
    )


def pack_corpus(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pieces of all documents with a CRC-32 of their ids."""
    pieces = pack_documents(docs, vocabulary, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_corpus(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
