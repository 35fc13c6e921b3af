"""Register the year, hour, time-of-day and title functions for SQL.

They are SQL functions defined by expressions (``CREATE TEMPORARY FUNCTION ...
RETURN``), so queries over temp views call them without a Python worker and
Catalyst can still push filters on them down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.scalar import SINGLE_WORD_BRACKET

_DEFINITIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION parse_year(s STRING)
       RETURNS INT RETURN try_cast(right(s, 4) AS INT)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION hour_of_day(seconds BIGINT)
       RETURNS INT RETURN hour(timestampadd(SECOND, seconds, TIMESTAMP_NTZ'1970-01-01 00:00:00'))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION time_of_day(h INT)
       RETURNS STRING RETURN CASE
         WHEN h IS NULL THEN NULL
         WHEN h >= 7 AND h < 12 THEN 'morning'
         WHEN h >= 12 AND h < 14 THEN 'lunch'
         WHEN h >= 14 AND h < 18 THEN 'afternoon'
         WHEN h >= 18 AND h < 23 THEN 'evening'
         WHEN (h >= 23 AND h < 24) OR (h >= 0 AND h < 7) THEN 'night'
         ELSE 'error' END""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION strip_title(t STRING)
       RETURNS STRING RETURN CASE
         WHEN regexp_instr(t, '{SINGLE_WORD_BRACKET.replace(chr(92), chr(92) * 2)}') > 0
         THEN trim(substring(t, 1, regexp_instr(t, '{SINGLE_WORD_BRACKET.replace(chr(92), chr(92) * 2)}') - 1))
         ELSE t END""",
]

FUNCTION_NAMES = ["parse_year", "hour_of_day", "time_of_day", "strip_title"]


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Define the functions in this session; returns their names."""
    for statement in _DEFINITIONS:
        spark.sql(statement)
    return list(FUNCTION_NAMES)


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
