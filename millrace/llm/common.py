"""Helpers shared by the corpus operators."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later stages then read the same rows, also when an executor that computed
    some of them is lost.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 128) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of at most ``rows`` rows, to bound Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The texts of a batch; a null counts as the empty text."""
    return [t or "" for t in batch.column(name).to_pylist()]


def binary_column(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


class LibraryEncoder:
    """Token ids of whole texts by the ``tokenizers`` library, special strings inside texts included."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def word_starts(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Characters at which a word starts whatever stands before it, the number of tokens before each, and that of all."""
        encoding = self.library.encode(text, add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in encoding.word_ids], np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-2) != 0)
        return np.array(encoding.offsets, np.int64).reshape(-1, 2)[first, 0], first, len(encoding)


# How byte-level vocabularies split texts into words.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_INNER_BLANK = re.compile(r"\S(?= \S)")
_WORD_END, _NEXT_WORD = "\x00", "\x01"
_RARE_SIGNS = re.compile("[^\x00-\u0527]")
_ODD_SIGNS = re.compile("[\x00\x01\x1c-\x1f]")


def _merge_ranks(model: dict) -> tuple[dict[bytes, int], np.ndarray]:
    """What ``tiktoken`` needs to merge like a BPE ``model`` of the ``tokenizers`` library: the rank of each token's bytes, and the id of each rank.

    The end of a word, if the vocabulary marks it, becomes a zero byte.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # the other bytes are written as the signs from 256 on
    alphabet = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(shown)))}
    suffix, vocab = model.get("end_of_word_suffix") or "", model["vocab"]

    def content(token: str) -> bytes:
        ends = suffix and token.endswith(suffix)
        return bytes(alphabet[c] for c in (token[: -len(suffix)] if ends else token)) + (b"\x00" if ends else b"")

    merged = [left + right for left, right in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])]
    single = [*alphabet, *(c + suffix for c in alphabet if suffix)]
    return {content(t): i for i, t in enumerate([*single, *merged])}, np.array([vocab[t] for t in [*single, *merged]], "<u4")


class ByteEncoder(LibraryEncoder):
    """The ids of a byte-level vocabulary, merged by ``tiktoken``, which takes a fifth of the library's time."""

    def __init__(self, path: str, model: dict):
        import tiktoken

        super().__init__(path)
        ranks, self.ids = _merge_ranks(model)
        special = {text: len(self.ids) + i for i, text in enumerate(self.special)}
        self.ids = np.append(self.ids, np.array(list(self.special.values()), "<u4"))
        self.sizes = np.array([*map(len, ranks), *(len(t.encode()) for t in special)])
        self.merger = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def _ranks(self, text: str) -> np.ndarray | None:
        try:
            return self.merger.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # too much white space in a row for its splitter
            return None

    def encode(self, texts: list[str]) -> list[bytes]:
        ranks = map(self._ranks, texts)
        return [super(ByteEncoder, self).encode([t])[0] if r is None else self.ids[r].tobytes() for t, r in zip(texts, ranks, strict=True)]

    def word_starts(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        ranks = self._ranks(text)
        if ranks is None:
            return super().word_starts(text)
        # a blank between two other characters always starts a word
        places = np.array([m.end() for m in _INNER_BLANK.finditer(text)], np.int64)
        at = places if text.isascii() else np.flatnonzero(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)[places]
        ends = np.cumsum(self.sizes[ranks])
        before = np.searchsorted(ends, at, "right")
        token_ends = ends[before - 1] == at if len(at) else np.zeros(0, bool)  # not so inside a special string
        return places[token_ends], before[token_ends], len(ranks)


class WordEncoder(LibraryEncoder):
    """The ids of a vocabulary that drops white space and marks the ends of words, each distinct word encoded once.

    Texts holding a special string, or control characters on which Python and
    the library disagree about white space, go to the library whole.  At most
    ``cache_words`` words are kept; when full, only the words of the current
    texts stay.
    """

    def __init__(self, path: str, model: dict, pattern: str, cache_words: int = 1_000_000):
        import regex
        import tiktoken

        super().__init__(path)
        ranks, self.ids = _merge_ranks(model)
        self.next_word = ranks[_NEXT_WORD.encode()]
        self.merger = tiktoken.Encoding("words", pat_str=f"[^{_WORD_END}{_NEXT_WORD}]+{_WORD_END}|{_NEXT_WORD}", mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(pattern).findall
        self.holds_special = re.compile("|".join(map(re.escape, self.special)) or "(?!)").search
        self.cache: dict[str, bytes] = {}
        self.cache_words = cache_words

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [None if _ODD_SIGNS.search(t) or self.holds_special(t) else t.split() for t in texts]
        self._learn([w for w in words if w])
        ids = self.cache.__getitem__
        return [super(WordEncoder, self).encode([t])[0] if w is None else b"".join(map(ids, w)) for t, w in zip(texts, words, strict=True)]

    def _learn(self, texts: list[list[str]]) -> None:
        seen = set().union(*texts)
        new = list(seen.difference(self.cache))
        if len(self.cache) + len(new) > self.cache_words:
            self.cache = {w: self.cache[w] for w in seen if w in self.cache}
        # newer signs are letters to some Unicode tables only
        rare = [w for w in new if _RARE_SIGNS.search(w)]
        self.cache.update(zip(rare, super().encode(rare), strict=True))
        new = [w for w in new if w not in self.cache] if rare else new
        if not new:
            return
        joined = " ".join(new)
        usual = (self.library.normalizer.normalize_str(joined) if self.library.normalizer else joined).split(" ")
        end = _WORD_END + _NEXT_WORD
        marked = "".join([word + end if word.isalpha() else _WORD_END.join([*self.split(word), _NEXT_WORD]) for word in usual])
        ranks = self.merger.encode_to_numpy(marked)
        ends, raw, at = np.flatnonzero(ranks == self.next_word).tolist(), self.ids[ranks].tobytes(), 0
        for word, end in zip(new, ends, strict=True):
            self.cache[word] = raw[at * 4 : end * 4]
            at = end + 1


def open_vocabulary(path: str) -> LibraryEncoder:
    """The fastest encoder for the vocabulary at ``path``; all give the library's ids."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model, before = config["model"], config["pre_tokenizer"] or {}
    plain = model.get("type") == "BPE" and not any(model.get(x) for x in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges"))
    plain = plain and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in config["added_tokens"])
    if plain and before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not config["normalizer"]:
        return ByteEncoder(path, model)
    steps = before.get("pretokenizers") or [{}]
    if plain and model["end_of_word_suffix"] and steps[0].get("type") == "Split" and steps[0]["invert"] and steps[0]["behavior"] == "Removed":
        pattern = steps[0]["pattern"].get("Regex", "")
        # no word may hold white space, and none may reach past it
        if r"[^\s\p{L}\p{N}]" in pattern and [s["type"] for s in steps[1:]] == ["ByteLevel"] and not steps[1]["add_prefix_space"]:
            return WordEncoder(path, model, pattern)
    return LibraryEncoder(path)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> LibraryEncoder:
    """The encoder of this worker process for the vocabulary at ``path``."""
    return open_vocabulary(path)


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
