from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.functions import scalar as S


def test_time_of_day_boundaries(spark):
    hours = [6, 7, 11, 12, 13, 14, 17, 18, 22, 23, 24, 25, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r.t for r in df.select(S.time_of_day("h").alias("t")).collect()]
    assert got == [
        "night", "morning", "morning", "lunch", "lunch", "afternoon", "afternoon",
        "evening", "evening", "night", "error", "error", None,
    ]


def test_hour_ignores_session_zone(spark):
    df = spark.createDataFrame([(3600 * 5 + 59,)], "s long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(S.hour_of_day("s")).first()[0] == 5
        assert df.select(S.hour_of_day("s", "Asia/Tokyo")).first()[0] == 14
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "title,want",
    [
        ("Plain Title", "Plain Title"),
        ("Trailing ", "Trailing "),
        ("Name (1994)", "Name"),
        ("Name (a.k.a. two words) (1994)", "Name (a.k.a. two words)"),
        ("Name (Word) (1994)", "Name"),
        ("Zöku (Pöu) (1979)", "Zöku"),
        ("(1994)", ""),
    ],
)
def test_strip_title(spark, title, want):
    assert spark.createDataFrame([(title,)], "t string").select(S.strip_title("t")).first()[0] == want


def test_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("Ünïcode_1 x yz 42",)], "t string")
    assert [r[0] for r in df.select(S.split_tokens("t")).collect()] == [["a", "", "b", ""], [""], ["Ünïcode_1", "x", "yz", "42"]]
    words = [r[0] for r in df.select(S.word_tokens("t", ["yz"])).collect()]
    assert words == [[], [], ["ünïcode_1", "42"]]


def test_vector_helpers(spark):
    df = spark.createDataFrame([([3.0, 4.0], [0.0, 0.0])], "a array<double>, z array<double>")
    row = df.select(
        S.norm("a").alias("n"), S.l2_normalize("a").alias("u"), S.l2_normalize("z").alias("zu"),
        S.cosine("a", "a").alias("c"), S.cosine("a", "z").alias("cz"), S.squared_distance("a", "z").alias("d"),
    ).first()
    assert row.n == 5.0 and row.u == [0.6, 0.8] and row.zu == [0.0, 0.0]
    assert row.c == pytest.approx(1.0) and row.cz is None and row.d == 25.0
    assert df.select(F.size(S.l2_normalize("a"))).first()[0] == 2
