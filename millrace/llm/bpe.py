"""Byte-pair encoding and decoding with a vocabulary of word-end symbols.

Each word is a doubly linked list of symbols.  A heap holds the rank and place
of every neighbouring pair that the vocabulary merges; the lowest rank is
merged first, and entries whose symbols have changed since are skipped, so a
word of n characters takes O(n log n) steps.  Decoding joins the vocabulary's
strings of the ids.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import slices, texts_of, tokenizer_path
from millrace.sources.tables import read_table

#: White space on which texts are cut.  Python's own list has four more control characters.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_CONTROL_SPACE = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes texts as the vocabulary file at ``path`` defines.

    At most ``cache_words`` words are remembered; when full, only those of the
    current text stay.
    """

    def __init__(self, path: str, cache_words: int = 250_000):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.strings = {i: s for s, i in self.ids.items()}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.strings |= {i: s for s, i in self.special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.symbols = byte_symbols()
        self.cache: dict[str, tuple[bytes, str]] = {}
        self.cache_words = cache_words

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece of text between the cuts of the split pattern."""
        symbols = [self.symbols[b] for b in piece.encode("utf-8", "replace")]
        symbols[-1] += self.suffix
        n, ranks = len(symbols), self.ranks
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = following[left]
            if right >= n or symbols[left] != pair[0] or symbols[right] != pair[1]:
                continue  # stale: one of the two has been merged since
            merged = symbols[left] = pair[0] + pair[1]
            symbols[right] = ""
            after, before = following[right], previous[left]
            following[left] = after
            if after < n:
                previous[after] = left
                if (rank := ranks.get(pair := (merged, symbols[after]))) is not None:
                    heapq.heappush(heap, (rank, left, pair))
            if before >= 0 and (rank := ranks.get(pair := (symbols[before], merged))) is not None:
                heapq.heappush(heap, (rank, before, pair))
        return [self.ids[s] for s in symbols if s in self.ids]

    def _learn(self, word: str) -> tuple[bytes, str]:
        ids = [i for piece in self.pieces(word) for i in self.merge(piece)]
        return np.array(ids, "<i4").tobytes(), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings of the ids; this vocabulary names no decoder, so a blank parts them."""
        return " ".join([self.strings[i] for i in ids])

    def encode(self, text: str) -> tuple[bytes, str]:
        """The text's ids as little-endian 32-bit integers, and their decoding."""
        parts = self.cut.split(text) if self.cut else [text]
        ids, strings = [], []
        for i, part in enumerate(parts):
            if i % 2:
                ids.append(np.array([self.special[part]], "<i4").tobytes())
                strings.append(part)
                continue
            words = self._words(part)
            try:
                found = [*map(self.cache.__getitem__, words)]
            except KeyError:
                found = self._found(words)
            ids += [x for x, _ in found]
            strings += [s for _, s in found if s]
        return b"".join(ids), " ".join(strings)

    def _words(self, text: str) -> list[str]:
        """Words between white space, composed and in lower case; no merge crosses white space."""
        text = unicodedata.normalize("NFC", text)
        text = text.replace("Σ", "σ").lower()  # case is folded letter by letter, without the word-final sigma
        return [w for w in _SPACE.split(text) if w] if _CONTROL_SPACE.search(text) else text.split()

    def _found(self, words: list[str]) -> list[tuple[bytes, str]]:
        own = {w: self.cache.get(w) or self._learn(w) for w in set(words)}
        if len(self.cache) + len(own) > self.cache_words:
            self.cache = {}
        self.cache |= own
        return [own[w] for w in words]


_CODECS: dict[str, BytePairCodec] = {}


def _codec(path: str) -> BytePairCodec:
    return _CODECS.get(path) or _CODECS.setdefault(path, BytePairCodec(path))


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids array<int>, decoded string`` of every row of ``docs(doc_id, text)``.

    A null or empty text has no ids and decodes to the empty text.  Special
    strings inside a text become their special ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in slices(batches):
            coded = [codec.encode(t) for t in texts_of(batch)]
            sizes = np.array([0, *(len(ids) // 4 for ids, _ in coded)])
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.frombuffer(b"".join([i for i, _ in coded]), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array([s for _, s in coded], pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def decode_ids(rows: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, text`` decoded from ``rows(doc_id, ids)``; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in slices(batches):
            texts = [None if ids is None else codec.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def document_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
