"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period, at least four periods and
six words long, that can't be made longer.  For each period p, every p-th word
is looked at (a harmonic grid, n log n places in all): a run of period p shows
as four equal words in a row there.  From such a place, the common extensions
of the text with itself, moved by p, tell exactly how far the run reaches.
They come from the grammar in :mod:`millrace.llm.recompression`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import binary_column, slices
from millrace.llm.recompression import Extensions

LEAST_WORDS = 6
LEAST_PERIODS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _grid_places(symbols: np.ndarray, periods: range, least_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a run of one of ``periods`` may be, with that period."""
    places = []
    for period in periods:
        grid = symbols[::period]
        same = grid[1:] == grid[:-1]
        steps = len(same) - least_periods + 2
        if steps > 0:
            row = same[:steps].copy()
            for i in range(1, least_periods - 1):
                row &= same[i : i + steps]
            places.append(np.flatnonzero(row) * period)
        else:
            places.append(np.empty(0, np.int64))
    return np.concatenate(places), np.repeat(np.array(periods), [len(p) for p in places])


def find_runs(symbols: np.ndarray, longest: int, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """``start, length, period`` of all runs, by start and period.

    ``symbols`` are texts in a row, with numbers that occur only once before,
    between and after them; ``longest`` is the length of the longest text.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods are not found")
    extensions, found = None, [np.empty((0, 3), np.int64)]
    reach = np.zeros(len(symbols), np.int64)  # how far the known runs that start up to each place reach
    period = 1
    while period * least_periods <= longest:
        # a multiple of a run's period is never in the same range as the period
        periods = range(period, min(2 * period, longest // least_periods + 1))
        at, p = _grid_places(symbols, periods, least_periods)
        new = reach[at] <= at + (least_periods - 1) * p  # else a multiple of a known run's period
        at, p = at[new], p[new]
        if len(at):
            extensions = extensions or Extensions(symbols)
            start = at - extensions.before(at, at + p)
            end = at + p + extensions.after(at, at + p)
            runs = np.unique(np.stack((start, end - start, p), 1)[end - start >= np.maximum(least_words, least_periods * p)], axis=0)
            np.maximum.at(reach, runs[:, 0], runs[:, 0] + runs[:, 1])
            reach = np.maximum.accumulate(reach)
            found.append(runs)
        period *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id, runs array<struct<start,length,period>>, text`` of every row of ``docs(doc_id, text)``.

    Words are what stands between white space; ``start`` counts them from 0,
    and runs are sorted by start, then period.  ``text`` has a single blank
    between words and keeps one period of each run.  A null, empty or blank
    text has no runs and becomes the empty text.  Repeated rows are treated each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            texts = [(t or b"").split() for t in batch.column("text").to_pylist()]
            sizes = np.array([len(t) for t in texts])
            first = np.cumsum(sizes + 1) - sizes  # the place of each text's first word, after its mark
            words = pa.chunked_array([binary_column(t) for t in texts], pa.binary()).combine_chunks().dictionary_encode()
            marks = len(words.dictionary) + np.arange(len(texts) + 1)
            symbols = np.append(np.insert(words.indices.to_numpy(), np.cumsum(sizes) - sizes, marks[:-1]), marks[-1]).astype(np.int64)
            runs = find_runs(symbols, int(sizes.max()), least_words, least_periods)
            owner = np.searchsorted(first, runs[:, 0], "right") - 1
            # words after a run's first period go
            change = np.zeros(len(symbols) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change) == 0
            for i in np.unique(owner):
                texts[i] = compress(texts[i], kept[first[i] : first[i] + sizes[i]])
            each = pa.StructArray.from_arrays([runs[:, 0] - first[owner], runs[:, 1], runs[:, 2]], fields=list(_RUN))
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            collapsed = binary_column([b" ".join(t) for t in texts]).cast(pa.string(), safe=False)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(bounds, each), collapsed], ["doc_id", "runs", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")
