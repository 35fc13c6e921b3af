"""Hashes of word shingles, computed on whole UTF-8 buffers."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    """A 64-bit number for each byte; A-Z share those of a-z, and white space (9-13, 32) has none."""
    codes = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    codes[9:14] = codes[32] = 0
    return codes


_CODES = _byte_codes()
_SPACE = _CODES == 0
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    if len(_POWERS["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(data: bytes, window: int = 1 << 18) -> np.ndarray:
    """A hash of each word of UTF-8 ``data``, A-Z in lower case.

    Long texts are hashed a window at a time, cut at white space.
    """
    out, start = [], 0
    while start < len(data):
        end, size = start + window, window
        if end < len(data):
            while end < len(data) and (cut := _last_space(data, start, end)) < 0:
                size *= 2
                end = start + size
            end = cut + 1 if end < len(data) else len(data)
        out.append(_hash_window(np.frombuffer(data, np.uint8, min(end, len(data)) - start, start)))
        start = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _last_space(data: bytes, start: int, end: int) -> int:
    return max(data.rfind(bytes([c]), start, end) for c in (9, 10, 11, 12, 13, 32))


def _hash_window(b: np.ndarray) -> np.ndarray:
    gap = _SPACE[b]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(b))
    return _mix(np.add.reduceat(_CODES[b] * up[: len(b)], starts) * down[starts])


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run, one without words has none."""
    h = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(h):
        return h
    n = min(words, len(h))
    runs = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        runs = _mix(runs * np.uint64(_BASE) + h[i : len(h) - n + 1 + i])
    return np.unique(runs)
