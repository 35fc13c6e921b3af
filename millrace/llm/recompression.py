"""Longest common extensions in a sequence, answered by a run-length grammar.

The grammar is built by recompression.  Block steps replace each stretch of one
repeated symbol by a new symbol; pair steps part the alphabet into two halves
and replace every neighbouring pair that leads from the first half to the
second.  Both decide by the symbols alone, so equal stretches are compressed
alike except at their ends.  To compare the sequence from two places, a query
climbs while the symbols there agree, and comes down where they differ; each
level costs it one step.  All queries take their steps together in numpy.
"""

from __future__ import annotations

import numpy as np


def _named(keys: np.ndarray) -> np.ndarray:
    """Small numbers for the symbols of a level: equal for equal keys only."""
    return np.unique(keys, return_inverse=True)[1]


def _blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of one symbol starts, and the symbols of the stretches."""
    starts = np.flatnonzero(np.diff(symbols, prepend=-1))
    lengths = np.diff(starts, append=len(symbols))
    return starts, _named(symbols[starts] * (lengths.max() + 1) + lengths)


def _pairs(symbols: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each pair or lone symbol starts, and their symbols."""
    names = np.arange(symbols.max() + 1, dtype=np.uint64) + np.uint64(level << 32)
    half = (names * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40) & np.uint64(1)).astype(np.int8)[symbols]
    step = np.diff(half)
    led = step == (1 if (step == 1).sum() >= (step == -1).sum() else -1)
    starts = np.flatnonzero(~np.concatenate(([False], led)))
    second = np.where(np.append(led, False)[starts], symbols[np.minimum(starts + 1, len(symbols) - 1)] + 1, 0)
    return starts, _named(symbols[starts] * (len(names) + 1) + second)


class _Level:
    """One level of the grammar, read from left to right.

    For each symbol: the symbol it belongs to above (``up``), whether it is the
    ``head`` of that one, and how many equal symbols follow in it, itself
    included (``left``).  ``first`` holds the heads.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, block: bool):
        sizes = np.diff(starts, append=len(symbols))
        self.symbols, self.first = symbols, starts
        self.up = np.repeat(np.arange(len(starts)), sizes)
        self.head = np.zeros(len(symbols), bool)
        self.head[starts] = True
        self.left = (starts + sizes)[self.up] - np.arange(len(symbols)) if block else np.ones(len(symbols), np.int64)


class Extensions:
    """Common extensions of a sequence of numbers from 0 up.

    The first and the last number must occur nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        grammar, level = [], 0
        while symbols.max() + 1 < len(symbols):
            for block in (True, False):
                starts, above = _blocks(symbols) if block else _pairs(symbols, level)
                if len(above) < len(symbols):
                    grammar.append((symbols, starts, block))
                    symbols = above
            level += 1
        self.top = symbols
        self.levels = [_Level(*x) for x in grammar]
        self.mirrored = [_Level(s[::-1], len(s) - np.append(starts[1:], len(s))[::-1], block) for s, starts, block in grammar]

    def after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols from ``left`` on equal those from ``right`` on; no place may be compared with itself."""
        return self._extend(self.levels, self.top, left, right)

    def before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols before ``left`` equal those before ``right``."""
        return self._extend(self.mirrored, self.top[::-1], self.size - left, self.size - right)

    @staticmethod
    def _extend(levels: list[_Level], top: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b = left.astype(np.int64), right.astype(np.int64)  # where each query stands, at its present level
        live, differ = np.arange(len(a)), []
        for level in levels:
            x, y = a[live], b[live]
            same = level.symbols[x] == level.symbols[y]
            # inside a symbol of the level above: go past the rest that both share
            inside = same & ~(level.head[x] & level.head[y])
            step = np.where(inside, np.minimum(level.left[x], level.left[y]), 0)
            x, y = x + step, y + step
            rises = same & level.head[x] & level.head[y]
            a[live], b[live] = np.where(rises, level.up[x], x), np.where(rises, level.up[y], y)
            differ.append(live[~rises])
            live = live[rises]
            if not len(live):
                break
        for level, here in zip(levels[: len(differ)][::-1], differ[::-1], strict=True):
            x, y = level.first[a[live]], level.first[b[live]]
            step = np.where(level.symbols[x] == level.symbols[y], np.minimum(level.left[x], level.left[y]), 0)
            a[live], b[live] = x + step, y + step
            live = np.concatenate((live, here))
        return a - left
