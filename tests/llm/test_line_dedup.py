"""Repeated lines against a plain version and SQL.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from millrace.llm.line_dedup import REPEATED_LINES_SQL, BloomFilter, documents_without_repeated_lines, drop_repeated_lines
from tests.conftest import rows_of

DOCS = "doc_id long, text string, mark string, lines string"
BLANKS = " \t\n\x0b\x0c\r"


def brute(rows):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))

    order = {None: float("inf")}
    first = defaultdict(lambda: float("inf"))
    split = [(order.get(doc, doc), doc, (text or "").split("\n")) for doc, text, *_ in rows]
    for rank, _, lines in split:
        for line in lines:
            first[key(line)] = min(first[key(line)], rank)
    out = []
    for rank, doc, lines in split:
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == rank]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def made_up_rows(n=300):
    rng = random.Random(5)
    lines = ["", "short", "Ten letters", " ten LETTERS\t", "ÄÖÜ äöü 12", "äöü äöü 12", "éééééééééé", "\x1cten letters", "ten letters\r", "９chars…"]
    lines += [f"a line that {i} documents may share" for i in range(60)]
    rows = [(rng.choice([i, i, i, 7, None]), "\n".join(rng.choices(lines, k=rng.randrange(9))), "m", "l") for i in range(n)]
    return rows + [(n, None, None, None), (n + 1, "x" * 200_000, None, None), (n + 2, "X" * 200_000 + "\n" * 3, None, None), (n + 2, "", "m", "l")]


@pytest.mark.parametrize("bits", [1 << 10, 1 << 24])
def test_full_and_roomy_filters_give_the_plain_result(spark, bits):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    assert sorted(map(tuple, drop_repeated_lines(docs, bits=bits, salts=3).collect()), key=repr) == brute(rows)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], DOCS), bits=1 << 20).count() == 0


def test_filter_misses_nothing_and_takes_few_strangers():
    hashes = np.random.default_rng(1).integers(0, 2**63, 200_000).astype(np.uint64)
    known = BloomFilter(1 << 20)
    known.add(hashes[:50_000])
    assert known.holds(hashes[:50_000]).all() and known.holds(hashes[50_000:]).mean() < 0.02


def test_documents_match_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    assert rows_of(documents_without_repeated_lines(spark, sf001)) == sorted(con.execute(REPEATED_LINES_SQL).fetchall(), key=repr)
