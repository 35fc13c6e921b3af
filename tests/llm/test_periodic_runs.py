"""Periodic runs against a plain search of all stretches.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from millrace.llm.periodic_runs import collapse_runs
from millrace.llm.recompression import Extensions


def brute_runs(words, least_words=6, least_periods=4):
    found, n = {}, len(words)
    for p in range(1, n // least_periods + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least_words, least_periods * p):
                found.setdefault((i, j + p - i), p)
            i = max(i + 1, j)
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def brute_text(words, runs):
    gone = {i for s, length, p in runs for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_texts(rng, n):
    texts = []
    for _ in range(n):
        words = []
        while rng.random() < 0.8:
            unit = rng.choices(["a", "b", "B", "c", "é"][: rng.choice([1, 2, 3, 5])], k=rng.randrange(1, 12))
            words += (unit * rng.randrange(1, 12))[: rng.randrange(1, 90)]
        texts.append(" ".join(words))
    return texts


def test_extensions_equal_plain_comparison():
    rng = random.Random(2)
    for kinds in (1, 2, 3, 50):
        inner = [rng.randrange(kinds) for _ in range(150)] * 2
        symbols = np.array([kinds, *inner, kinds + 1])
        left = np.array([rng.randrange(1, 200) for _ in range(400)])
        right = left + np.array([rng.randrange(1, 100) for _ in range(400)])
        known = Extensions(symbols)
        for i, j, after, before in zip(left, right, known.after(left, right), known.before(left, right), strict=True):
            want = next(k for k in range(len(symbols)) if symbols[i + k] != symbols[j + k])
            assert after == want
            assert before == next(k for k in range(len(symbols)) if symbols[i - 1 - k] != symbols[j - 1 - k])


@pytest.mark.parametrize("least_periods", [3, 4])
def test_runs_equal_plain_search(spark, least_periods):
    texts = periodic_texts(random.Random(1), 400)
    texts += [None, "", " \t\n ", "x " * 6, "x " * 5, "\x1cx " * 9, " a\tb\x0b" * 4 + "a", "x " * 30_000, "long" * 100_000]
    docs = spark.createDataFrame([(None if i == 3 else i % 350, t, "r", "s") for i, t in enumerate(texts)], "doc_id long, text string, runs string, sizes string")
    docs = docs.repartition(3)
    want = []
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\x0b", " ").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = brute_runs(words, least_periods=least_periods) if len(set(words)) > 1 or len(words) < 99 else [(0, len(words), 1)]
        want.append((None if i == 3 else i % 350, runs, brute_text(words, runs)))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs, least_periods=least_periods).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
