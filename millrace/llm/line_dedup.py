"""Lines that repeat across documents, each kept in one document only.

Three passes over the texts, and no shuffle of them but the last:

1. Every task notes the lines of its documents in two Bloom filters: seen
   once, and seen twice.  Filters of different tasks are merged piece by
   piece; what both saw once has been seen twice.
2. A line that the second filter doesn't know stands in one document and
   stays.  Only the others, suspected repeats, are shuffled by their full
   digest, which confirms them and finds the first document of each.
3. The texts lose the confirmed lines.

The filters have a fixed size.  With more distinct lines than bits they fill
up, and more lines are suspected and shuffled; the result stays exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import binary_column, default_partitions, slices, written
from millrace.llm.files import new_file, open_input
from millrace.session import run_dir
from millrace.sources.tables import read_table

LEAST_CHARS = 10
FILTER_BITS = 1 << 29
PIECE_BYTES = 1 << 20
SALTS = 64
_PROBES = 2


class BloomFilter:
    """A set of 64-bit hashes that may take strangers for members, but never misses one."""

    def __init__(self, bits: int):
        self.bits = bits  # a power of two
        self.data = np.zeros(bits // 8, np.uint8)

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for probe in range(_PROBES):
            place = (hashes >> np.uint64(32 * probe)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - self.bits.bit_length())
            yield (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(self.data, byte, bit)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for byte, bit in self._places(hashes):
            found &= self.data[byte] & bit != 0
        return found


def line_keys(text: bytes) -> list[bytes]:
    """What makes lines equal: white space around them and the case of A-Z don't count."""
    return [line.strip() for line in text.lower().split(b"\n")]


def _long_enough(key: bytes, chars: int) -> bool:
    return len(key) >= chars and (len(key) >= 4 * chars or len(key.decode("utf-8", "replace")) >= chars)


def _candidates(text: bytes, chars: int) -> dict[bytes, int]:
    """The distinct keys of a text that may repeat, with the number of a line that has each."""
    return {key: i for i, key in enumerate(line_keys(text)) if _long_enough(key, chars)}


def _hashes(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def _seen_twice(docs: DataFrame, chars: int, bits: int) -> dict[int, str]:
    """Files with the pieces of the filter of lines that two documents have, by place."""
    folder, piece_bytes = run_dir(docs.sparkSession, "line_dedup"), min(PIECE_BYTES, bits // 8)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = BloomFilter(bits), BloomFilter(bits)
        for batch in slices(batches):
            each = [_hashes(_candidates(t or b"", chars)) for t in batch.column("text").to_pylist()]
            hashes, counts = np.unique(np.concatenate(each), return_counts=True)
            twice.add(hashes[(counts > 1) | once.holds(hashes)])
            once.add(hashes)
        for i, start in enumerate(range(0, bits // 8, piece_bytes)):
            pieces = [f.data[start : start + piece_bytes] for f in (once, twice)]
            if pieces[0].any():
                packed = [pa.compress(p.tobytes(), "zstd", asbytes=True) for p in pieces]
                yield pa.RecordBatch.from_arrays([pa.array([i]), *(binary_column([p]) for p in packed)], ["piece", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in slices(batches, 1):
            piece = batch.column("piece")[0].as_py()
            once, twice = (np.frombuffer(pa.decompress(batch.column(c)[0].as_buffer(), piece_bytes, "zstd"), np.uint8) for c in ("once", "twice"))
            if piece in merged:
                before, both = merged[piece]
                once, twice = before | once, both | twice | before & once
            merged[piece] = once, twice
        for piece, (_, twice) in merged.items():
            if twice.any():
                with new_file(folder, ".bloom") as (uri, stream):
                    stream.write(pa.compress(twice.tobytes(), "zstd", asbytes=True))
                yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([uri])], ["piece", "uri"])

    pieces = docs.mapInArrow(note, "piece long, once binary, twice binary")
    parts = min(bits // 8 // piece_bytes, default_partitions(docs.sparkSession))
    # as many rows as the filter has pieces, whatever the number of documents
    return {r.piece: r.uri for r in pieces.repartition(parts, "piece").mapInArrow(merge, "piece long, uri string").collect()}


@lru_cache(maxsize=1)
def _read_filter(files: tuple[tuple[int, str], ...], bits: int) -> BloomFilter:
    """The filter in ``files``, read once for each worker process."""
    known, piece_bytes = BloomFilter(bits), min(PIECE_BYTES, bits // 8)
    for piece, uri in files:
        with open_input(uri) as stream:
            data = pa.decompress(stream.read(), piece_bytes, "zstd")
        known.data[piece * piece_bytes : (piece + 1) * piece_bytes] = np.frombuffer(data, np.uint8)
    return known


def _suspects(docs: DataFrame, files: dict[int, str], chars: int, bits: int) -> DataFrame:
    """``doc_id, mark, line, digest``: the lines that other documents seem to have too."""
    files = tuple(sorted(files.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _read_filter(files, bits)
        for batch in slices(batches):
            found = [_candidates(t or b"", chars) for t in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            keys, lines = [k for f in found for k in f], np.array([i for f in found for i in f.values()], np.int32)
            chosen = np.flatnonzero(known.holds(_hashes(keys)))
            digests = binary_column([hashlib.sha256(keys[i]).digest() for i in chosen])
            about = [batch.column(c).take(pa.array(rows[chosen])) for c in ("doc_id", "mark")]
            yield pa.RecordBatch.from_arrays([*about, pa.array(lines[chosen]), digests], ["doc_id", "mark", "line", "digest"])

    return docs.mapInArrow(run, "doc_id long, mark long, line int, digest binary")


def _repeats(suspects: DataFrame, salts: int) -> DataFrame:
    """``doc_id, mark, lines`` of the documents that must give lines up.

    A line's documents are counted by salt first, and meet the result by
    salt, so that a line of every document is spread over many tasks.
    """
    salted = suspects.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
    parts = salted.groupBy("digest", "salt").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count_if(F.col("doc_id").isNull()).alias("unnamed"))
    whole = parts.groupBy("digest").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("unnamed").alias("unnamed"))
    whole = whole.where("first < last OR unnamed > 0 AND first IS NOT NULL").select("digest", "first")
    owners = parts.select("digest", "salt").join(whole, "digest")
    others = salted.join(owners, ["digest", "salt"]).where("doc_id IS NULL OR doc_id > first")
    return others.groupBy("doc_id", "mark").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, chars: int = LEAST_CHARS, bits: int = FILTER_BITS, salts: int = SALTS) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` of every row of ``docs(doc_id, text)``.

    A line of at least ``chars`` characters stays only in the document with
    the smallest id that has it, there as often as it stands.  Rows that share
    an id count as one document.  Rows without an id come after all others:
    they keep a line only if no row with an id has it.  A null or empty text
    is one empty line.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    # the mark tells rows apart that share an id
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("mark"), text.alias("text"))
    suspects = written(_suspects(rows, _seen_twice(rows.select("text"), chars, bits), chars, bits), "line_dedup")
    repeats = _repeats(suspects, salts).withColumnsRenamed({"doc_id": "_doc", "mark": "_mark"})
    joined = rows.join(repeats, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("mark") == F.col("_mark")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, sizes, dropped = [], [], []
            for content, repeated in zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist(), strict=True):
                n = kept = content.count(b"\n") + 1
                if repeated:
                    keys = line_keys(content)
                    gone = {keys[i] for i in repeated}
                    lines = [line for line, key in zip(content.split(b"\n"), keys, strict=True) if key not in gone]
                    content, kept = b"\n".join(lines), len(lines)
                texts.append(content)
                sizes.append(n)
                dropped.append(n - kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), binary_column(texts).cast(pa.string(), safe=False), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    return joined.select("doc_id", "text", "lines").mapInArrow(run, "doc_id long, text string, n_lines long, n_dropped long")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of what it keeps."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same lines by grouping all of them.
REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), marked AS (
  SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
