"""The year, hour, time-of-day and title functions used from SQL over temp views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import register_sql_functions, register_views
from millrace.sources.tables import read_table

RATING_CALENDAR_QUERY = """
SELECT r.member_id, r.film_id, r.rated_at,
       hour_of_day(r.rated_at) AS hour,
       time_of_day(hour_of_day(r.rated_at)) AS time_of_day,
       parse_year(f.release_date) AS release_year,
       strip_title(f.title) AS clean_title
FROM film_ratings r LEFT JOIN films f ON r.film_id = f.film_id
WHERE r.rated_at > 0
"""


def sql_function_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the functions and views, then run a SQL query that calls all four.

    Each timed rating event gets its hour and period and its film's release
    year and clean title.
    """
    register_sql_functions(spark)
    register_views(
        spark,
        {
            "film_ratings": read_table(spark, data_dir, "film_ratings"),
            "films": read_table(spark, data_dir, "films"),
        },
    )
    return spark.sql(RATING_CALENDAR_QUERY)


SQL_FUNCTION_REGISTRATION_SQL = """
SELECT r.member_id, r.film_id, r.rated_at,
       ((r.rated_at // 3600) % 24)::INTEGER AS hour,
       CASE WHEN (r.rated_at // 3600) % 24 BETWEEN 7 AND 11 THEN 'morning'
            WHEN (r.rated_at // 3600) % 24 BETWEEN 12 AND 13 THEN 'lunch'
            WHEN (r.rated_at // 3600) % 24 BETWEEN 14 AND 17 THEN 'afternoon'
            WHEN (r.rated_at // 3600) % 24 BETWEEN 18 AND 22 THEN 'evening'
            ELSE 'night' END AS time_of_day,
       TRY_CAST(right(f.release_date, 4) AS INTEGER) AS release_year,
       CASE WHEN regexp_matches(f.title, '\\([\\p{L}\\p{Nd}_]+\\)')
            THEN trim(regexp_extract(f.title, '^(.*?)\\([\\p{L}\\p{Nd}_]+\\)', 1)) ELSE f.title END AS clean_title
FROM film_ratings r LEFT JOIN films f ON r.film_id = f.film_id
WHERE r.rated_at > 0
"""
