"""Documents and notice lines that are a known licence, whatever their typography.

A text is reduced to a canonical form: lower case, no punctuation, no
copyright lines, one spelling for equivalent words.  Its digest is then joined
with those of known licences.  Whole texts and whole lines match, and the
usual file headers wherever they stand, as their line breaks vary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.licence_texts import HEADERS, LICENCES, NOTICES, TITLES, licence_files
from millrace.sources.tables import read_table

#: Spellings that licence texts use for one another, after punctuation has become blanks.
EQUIVALENT = {
    "licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "per cent": "percent",
    "copyright holder": "copyright owner", "favour": "favor", "organisation": "organization", "https": "http",
}


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line of ``text`` that has one."""

    def canonical(line: Column) -> Column:
        line = F.lower(line)
        line = F.when(line.rlike(r"^\W*(copyright\W+(\(c\)|©|\d{4}|yyyy\b|year\b)|\(c\)\W*\d{4}|©|all rights reserved\W*$)"), F.lit("")).otherwise(line)
        for version in (".0", ".1"):  # "GPL-2.0+" is "GPL-2.0-or-later"
            line = F.replace(line, F.lit(f"{version}+"), F.lit(f"{version} or later"))
        line = F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))
        for spelling, usual in EQUIVALENT.items():
            line = F.replace(line, F.lit(spelling), F.lit(usual))
        return line

    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), canonical), lambda line: line != "")


def _joined(lines: Column) -> Column:
    """The lines as one text, in which spellings of two words may have stood on two lines."""
    text = F.array_join(lines, " ")
    for spelling, usual in EQUIVALENT.items():
        if " " in spelling or " " in usual:
            text = F.replace(text, F.lit(spelling), F.lit(usual))
    return text


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def known_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of the licences above, with and without a title."""
    return [(name, f"{title}\n{text}") for name, text in LICENCES.items() for title in ["", *TITLES[name]]] + licence_files()


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """``digest, licence`` of each known ``(licence, text)``."""
    rows = spark.createDataFrame(texts, "licence string, text string")
    return rows.select(_digest(_joined(canonical_lines(F.col("text")))).alias("digest"), "licence").dropDuplicates(["digest"])


def scan_licences(docs: DataFrame, licences: list[tuple[str, str]] | None = None, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id, licence, notices`` of every row of ``docs(doc_id, text)``.

    ``licence`` names the known text that the whole document is, or is null.
    ``notices`` lists the licences that single lines or file headers announce, sorted; it is
    empty for most documents, and for null or empty texts.  Rows that repeat
    an id share their notices.
    """
    spark, notices = docs.sparkSession, notices or [*NOTICES, *HEADERS]
    headers = spark.createDataFrame(HEADERS, "licence string, text string").select(_joined(canonical_lines(F.col("text"))).alias("text"))
    headers = [r.text for r in headers.collect()]
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines")).select("doc_id", "lines", _joined(F.col("lines")).alias("joined"))
    whole = lines.select("doc_id", _digest(F.col("joined")).alias("digest")).join(known_digests(spark, [*(licences or known_texts()), *notices]), "digest", "left")
    padded = F.concat(F.col("joined"), F.lit(" "))
    found = F.when(F.col("joined").contains("license"), F.array_compact(F.array(*[F.when(padded.contains(f"{x} "), F.lit(x)) for x in headers])))
    announced = (
        lines.select("doc_id", F.explode(F.concat("lines", F.coalesce(found, F.array().cast("array<string>")))).alias("line"))
        .select("doc_id", _digest(F.col("line")).alias("digest"))
        .join(known_digests(spark, notices), "digest")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    )
    empty = F.array().cast("array<string>")
    return whole.join(announced, "doc_id", "left").select("doc_id", "licence", F.coalesce("notices", empty).alias("notices"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, and those that its lines announce."""
    return scan_licences(read_table(spark, data_dir, "documents"))
