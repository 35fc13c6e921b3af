from __future__ import annotations

import os
import tempfile

from millrace.functions.sql import register_sql_functions
from millrace.sources.text import read_delimited, read_inferred, read_labeled_corpus, read_lines


def _write(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_delimited_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="users-")
    # made-up member rows for the test, one with a bad age
    path = _write(folder, "u.user", b"1|24|M|technician|85711\n2|x|F|other|94043\n3|23|M|writer|3206-1\n")
    df = read_delimited(spark, path, "no string, age int, gender string, occupation string, zip string", "|")
    rows = [tuple(r) for r in df.orderBy("no").collect()]
    assert rows == [("1", 24, "M", "technician", "85711"), ("2", None, "F", "other", "94043"), ("3", 23, "M", "writer", "3206-1")]


def test_inferred_header_file(spark):
    folder = tempfile.mkdtemp(prefix="hours-")
    path = _write(folder, "hour.csv", b"instant,temp,cnt\n1,0.24,16\n2,0.22,40\n")
    df = read_inferred(spark, path, ",")
    assert dict(df.dtypes) == {"instant": "int", "temp": "double", "cnt": "int"}
    assert df.count() == 2


def test_lines_by_position_tolerate_bad_fields(spark):
    folder = tempfile.mkdtemp(prefix="purchases-")
    # made-up purchase lines: buyer, product, price; one short line, one bad price
    path = _write(folder, "p.csv", b"John,iPhone Cover,9.99\nJack,Headphones\nJill,Cover,abc\n")
    df = read_lines(spark, path, ",", [("user", 0, "string"), ("product", 1, "string"), ("price", 2, "double")])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("Jack", "Headphones", None), ("Jill", "Cover", None), ("John", "iPhone Cover", 9.99)]


def test_labelled_corpus_drops_bad_bytes_and_filters_folders(spark):
    root = tempfile.mkdtemp(prefix="corpus-")
    # made-up messages for the test; the second holds an invalid UTF-8 byte
    _write(root, "sci.space/1", b"Subject: orbit\n\nhello space")
    _write(root, "sci.space/2", b"bad \xff byte")
    _write(root, "rec.autos/3", b"cars")
    df = read_labeled_corpus(spark, root, ["sci.space"])
    rows = sorted((r.label, r.text) for r in df.collect())
    assert rows == [("sci.space", "Subject: orbit\n\nhello space"), ("sci.space", "bad  byte")]


def test_sql_functions_callable_from_sql(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT parse_year('01-Jan-1995') AS y, parse_year('unknown') AS n, hour_of_day(3600 * 25) AS h, "
        "time_of_day(12) AS t, time_of_day(24) AS e, strip_title('Name (a.k.a. x y) (Word) (1994)') AS s"
    ).collect()[0]
    assert (row.y, row.n, row.h, row.t, row.e, row.s) == (1995, None, 1, "lunch", "error", "Name (a.k.a. x y)")
