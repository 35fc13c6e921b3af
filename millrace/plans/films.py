"""Film-table jobs: clean films, release years, ages, title vocabulary and title vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.scalar import GENRES, SINGLE_WORD_BRACKET, parse_year, split_tokens, strip_title
from millrace.operators.clean import impute_mean
from millrace.operators.ranking import ordered_row_number
from millrace.session import run_dir
from millrace.sources.tables import read_table


def genre_list() -> F.Column:
    """Names of the genre flags equal to 1, in the table's flag order."""
    named = F.array(*[F.when(F.col(g) == 1, F.lit(g)) for g in GENRES])
    return F.filter(named, lambda g: g.isNotNull())


def parse_films(films: DataFrame) -> DataFrame:
    return films.select(
        "film_id",
        "title",
        strip_title("title").alias("clean_title"),
        parse_year("release_date").alias("release_year"),
        genre_list().alias("genres"),
        "url",
    )


def load_films(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean film table (year, clean title, genre list) and return it."""
    out = out_dir or run_dir(spark, "films")
    parse_films(read_table(spark, data_dir, "films")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def film_year_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year as double, missing years filled with the mean known year."""
    years = read_table(spark, data_dir, "films").select("film_id", parse_year("release_date").alias("year"))
    return impute_mean(years, "year", out="year_filled", flag="was_missing").select(
        "film_id", "year_filled", "was_missing"
    )


def film_age_distribution(spark: SparkSession, data_dir: str, as_of: int = 1998) -> DataFrame:
    """Number of films at each age ``as_of - release year``; films without a year are left out."""
    years = read_table(spark, data_dir, "films").select(parse_year("release_date").alias("year"))
    return (
        years.where(F.col("year").isNotNull())
        .groupBy((F.lit(as_of) - F.col("year")).cast("int").alias("age"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("films"))
    )


def title_terms(films: DataFrame) -> DataFrame:
    """(film_id, term) for each distinct term of the clean title split on single spaces."""
    return films.select("film_id", F.explode(split_tokens(strip_title("title"))).alias("term")).distinct()


def term_dictionary(terms: DataFrame) -> DataFrame:
    """Distinct terms numbered from 0 in ascending binary string order."""
    distinct = terms.select("term").distinct()
    numbered = ordered_row_number(distinct, [F.col("term").asc()], name="_pos")
    return numbered.select("term", (F.col("_pos") - 1).cast("int").alias("term_index"))


def title_term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title vocabulary: every distinct clean-title word with its index."""
    films = read_table(spark, data_dir, "films").select("film_id", "title")
    return term_dictionary(title_terms(films))


def title_binary_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title as the sorted indexes of the vocabulary terms it contains, plus the vocabulary size."""
    films = read_table(spark, data_dir, "films").select("film_id", "title")
    terms = title_terms(films)
    dictionary = term_dictionary(terms)
    size = dictionary.agg(F.count(F.lit(1)).cast("int").alias("size"))
    indexed = terms.join(dictionary, "term", "inner")
    vectors = indexed.groupBy("film_id").agg(F.array_sort(F.collect_list("term_index")).alias("term_indices"))
    return vectors.join(F.broadcast(size), how="inner").select("film_id", "term_indices", "size")


CLEAN_TITLE_SQL = f"""CASE WHEN regexp_matches(title, '{SINGLE_WORD_BRACKET}')
     THEN trim(regexp_extract(title, '^(.*?){SINGLE_WORD_BRACKET}', 1)) ELSE title END"""

LOAD_FILMS_SQL = f"""
SELECT film_id, title, {CLEAN_TITLE_SQL} AS clean_title,
       TRY_CAST(right(release_date, 4) AS INTEGER) AS release_year,
       list_filter([{", ".join(f"CASE WHEN {g} = 1 THEN '{g}' END" for g in GENRES)}], lambda g: g IS NOT NULL)
         AS genres,
       url
FROM films
"""

FILM_YEAR_FILL_SQL = """
WITH y AS (SELECT film_id, TRY_CAST(right(release_date, 4) AS INTEGER) AS year FROM films),
m AS (SELECT avg(year) AS mean FROM y)
SELECT film_id, coalesce(CAST(year AS DOUBLE), mean) AS year_filled, year IS NULL AS was_missing
FROM y CROSS JOIN m
"""

FILM_AGE_DISTRIBUTION_SQL = """
SELECT (1998 - year)::INTEGER AS age, count(*)::BIGINT AS films
FROM (SELECT TRY_CAST(right(release_date, 4) AS INTEGER) AS year FROM films)
WHERE year IS NOT NULL GROUP BY 1
"""

_TITLE_TERMS = f"""
ft AS (SELECT DISTINCT film_id, unnest(string_split({CLEAN_TITLE_SQL}, ' ')) AS term FROM films),
dict AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index
         FROM (SELECT DISTINCT term FROM ft))
"""

TITLE_TERM_DICTIONARY_SQL = f"WITH {_TITLE_TERMS} SELECT term, term_index FROM dict"

TITLE_BINARY_VECTORS_SQL = f"""
WITH {_TITLE_TERMS}
SELECT film_id, list_sort(list(term_index)) AS term_indices, (SELECT count(*) FROM dict)::INTEGER AS size
FROM ft JOIN dict USING (term) GROUP BY film_id
"""
