"""Readers for the raw tables and for the delimited, line and word-vector text formats."""

from millrace.sources.tables import read_table, table_path
from millrace.sources.text import (
    read_delimited,
    read_inferred,
    read_labeled_corpus,
    read_lines,
)

__all__ = [
    "read_table",
    "table_path",
    "read_delimited",
    "read_inferred",
    "read_lines",
    "read_labeled_corpus",
]
