"""Column expressions and their SQL registration."""

from millrace.functions.scalar import (
    GENRES,
    cosine,
    dot,
    hour_of_day,
    l2_normalize,
    norm,
    normalized_text,
    parse_year,
    split_tokens,
    squared_distance,
    strip_title,
    time_of_day,
    tokenize,
    word_tokens,
)
from millrace.functions.sql import register_sql_functions

__all__ = [
    "GENRES",
    "cosine",
    "dot",
    "hour_of_day",
    "l2_normalize",
    "norm",
    "normalized_text",
    "parse_year",
    "split_tokens",
    "squared_distance",
    "strip_title",
    "time_of_day",
    "tokenize",
    "word_tokens",
    "register_sql_functions",
]
