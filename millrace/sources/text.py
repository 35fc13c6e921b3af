"""Delimited and plain-text readers.

All of them keep the work in the JVM: splitting, picking fields by position and
casting are Column expressions, and a bad field becomes null through
``try_cast`` rather than failing the job under ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "|") -> DataFrame:
    """Headerless delimited file with a declared schema (pipe or tab separated)."""
    return spark.read.csv(path, schema=schema, sep=sep, header=False, mode="PERMISSIVE")


def read_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited file with a header line and inferred column types."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def read_lines(
    spark: SparkSession,
    path: str,
    sep: str,
    fields: list[tuple[str, int, str]],
) -> DataFrame:
    """Split text lines on ``sep`` (no quoting) and pick typed fields by position.

    ``fields`` holds ``(name, position, type)`` with 0-based positions; a
    missing field or a failed cast gives null.
    """
    parts = F.split(F.col("value"), re.escape(sep), -1)
    return spark.read.text(path).select(
        *[F.try_element_at(parts, F.lit(pos + 1)).try_cast(typ).alias(name) for name, pos, typ in fields]
    )


def read_labeled_corpus(spark: SparkSession, root: str, categories: list[str] | None = None) -> DataFrame:
    """One document per file, labelled by the name of the folder holding it.

    Files are read whole; invalid bytes become U+FFFD and are then removed.
    Only folders listed in ``categories`` are kept when it is given.
    """
    docs = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
    path = F.col("_metadata.file_path")
    label = F.regexp_extract(path, r"/([^/]+)/[^/]+$", 1)
    out = docs.select(
        label.alias("label"),
        strip_replacement_chars(F.make_valid_utf8(F.col("value"))).alias("text"),
        path.alias("path"),
    )
    if categories is not None:
        out = out.where(F.col("label").isin(list(categories)))
    return out


def strip_replacement_chars(col: Column) -> Column:
    """Remove every U+FFFD replacement character."""
    return F.regexp_replace(col, "�", "")
