"""Exact token counts of whole documents.

Texts up to ``chunk_chars`` are encoded in one piece.  A longer text is cut
into overlapping chunks that are encoded with offsets and spliced where both
encodings start a word at the same character.  Such a place is stable: the
vocabulary starts a word there whatever stands before it, so from there on both
encodings are those of the whole text.  If an overlap holds no such place, it
is doubled until one appears or it reaches back to the last such place; the
next chunk then starts there and is twice as long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import slices, text_encoder, texts_of, tokenizer_path
from millrace.sources.tables import read_table

CHUNK_CHARS = 8192
OVERLAP_CHARS = 256


class ChunkCounter:
    """Counts tokens with memory bounded by a chunk, not by the text."""

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.encoder = text_encoder(path)
        # a word is final once this many characters after it are known: a special string may start there
        self.margin = 1 + max(map(len, self.encoder.special), default=0)
        self.chunk, self.overlap = chunk_chars, max(overlap_chars, 2 * self.margin)

    def count(self, texts: list[str]) -> list[int]:
        short = iter(self.encoder.encode([t for t in texts if len(t) <= self.chunk]))
        return [len(next(short)) // 4 if len(t) <= self.chunk else self._count_long(t) for t in texts]

    def _encode(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        places, before, n = self.encoder.word_starts(text[start:end])
        return places + start, before, n

    def _count_long(self, text: str) -> int:
        """Encode chunk after chunk, each starting inside the last one, and splice them."""
        joint, total, skip = 0, 0, 0  # a stable place; the tokens before it in the text, and in the current chunk
        end, (places, before, n) = self.chunk, self._encode(text, 0, self.chunk)
        length = self.chunk
        while end < len(text):
            overlap = self.overlap
            while True:
                since = max(joint, end - overlap)
                until = min(len(text), max(since + length, end + self.overlap))
                following = self._encode(text, since, until)
                both = np.intersect1d(places[places <= end - self.margin], following[0])
                both = both[both > joint]
                if len(both) or since == joint:
                    break
                overlap *= 2
            if len(both):
                place = int(both[-1])
                total += int(before[np.searchsorted(places, place)]) - skip
                joint, skip, length = place, int(following[1][np.searchsorted(following[0], place)]), self.chunk
            else:  # one word fills the chunk: the next one starts at the same stable place and is longer
                skip, length = 0, 2 * length
            end, (places, before, n) = until, following
        return total + n - skip


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs(doc_id, text)``.

    A null text counts as empty: no bytes, no tokens.  Repeated rows are
    counted each; other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkCounter(vocabulary, chunk_chars)
        for batch in slices(batches):
            counts = pa.array(counter.count(texts_of(batch)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), "text", n_bytes.alias("n_bytes"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1,024-token window."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
