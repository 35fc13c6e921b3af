"""Word-aligned coding of unsigned integers.

A 64-bit word holds a 4-bit selector and, in the other 60 bits, as many values
of one width as the selector says.  Values too wide for the widest slot are
escapes: their word is only a selector, and the value stands in a list of its
own.  Values are coded in blocks of ``BLOCK``; the words of each block start at
a known offset, so all blocks are coded and decoded side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
#: (values in a word, bits of each) by selector; the last selector is the escape.
SLOTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60), (1, 0)]
_COUNT = np.array([n for n, _ in SLOTS])
_ESCAPE = len(SLOTS) - 1
#: Blocks are laid out in rows with room for the empty slots of their last word.
_ROW = BLOCK + SLOTS[0][0]


def _rows(values: np.ndarray, dtype) -> np.ndarray:
    blocks = -(-len(values) // BLOCK)
    flat = np.zeros(blocks * BLOCK, dtype)
    flat[: len(values)] = values
    rows = np.zeros((blocks, _ROW), dtype)
    rows[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    return rows


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs; values past 2^53 may count one too many."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """For each place, the selector that packs the most values from there on."""
    widest = {1: _rows(_widths(values), np.uint8).reshape(-1)}

    def over(count: int) -> np.ndarray:
        """The largest width among ``count`` values from each place on, from two overlapping halves."""
        if count not in widest:
            half = over(-(-count // 2))
            joined = half.copy()
            shift = count // 2
            np.maximum(half[:-shift], half[shift:], out=joined[:-shift])
            widest[count] = joined
        return widest[count]

    choice = np.full(len(widest[1]), _ESCAPE, np.uint8)
    for selector in range(_ESCAPE - 1, -1, -1):
        count, bits = SLOTS[selector]
        choice[over(count) <= bits] = selector
    return choice


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words, escapes, offsets``: ``offsets[i]`` is the first word of block i, and one more closes the last."""
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(1, np.int64)
    values = values.astype(np.uint64)
    choice, flat = _best_selectors(values), _rows(values, np.uint64).reshape(-1)
    first = np.arange(len(flat) // _ROW) * _ROW
    ends = first + BLOCK
    ends[-1] = first[-1] + len(values) - BLOCK * (len(first) - 1)
    step, cursor, places = _COUNT[choice], first, []
    while len(cursor):  # one word of every block at a time
        places.append(cursor)
        cursor = cursor + step[cursor]
        inside = cursor < ends
        cursor, ends = cursor[inside], ends[inside]
    places = np.sort(np.concatenate(places))
    chosen = choice[places]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(SLOTS[:_ESCAPE]):
        mine = np.flatnonzero(chosen == selector)
        for slot in range(count if len(mine) else 0):
            words[mine] |= flat[places[mine] + slot] << np.uint64(slot * bits)
    return words, flat[places[chosen == _ESCAPE]], np.append(np.searchsorted(places, first), len(places))


def decode(words: np.ndarray, escapes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that :func:`encode` was given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(_COUNT[selector]) - _COUNT[selector]
    blocks = len(offsets) - 1
    row = np.repeat(np.arange(blocks), np.diff(offsets))
    place = before - before[offsets[:-1]][row] + row * _ROW if blocks else before
    flat = np.zeros(blocks * _ROW, np.uint64)
    for s, (count, bits) in enumerate(SLOTS[:_ESCAPE]):
        mine = np.flatnonzero(selector == s)
        for slot in range(count if len(mine) else 0):
            flat[place[mine] + slot] = (words[mine] >> np.uint64(slot * bits)) & np.uint64((1 << bits) - 1)
    flat[place[selector == _ESCAPE]] = escapes
    return flat.reshape(blocks, _ROW)[:, :BLOCK].reshape(-1)[:n]
