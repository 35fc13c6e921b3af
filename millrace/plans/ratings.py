"""Rating-event jobs: validation, statistics, per-member views, splits, folds and baskets.

Two derived views recur:

- *rating events*: distinct raw rows with a rating between 1 and 5;
- *current ratings*: per (member, film), the event with the latest
  ``rated_at`` (then the larger rating) - a member's re-rating replaces the
  earlier one, whatever order the rows were stored in.

Film 1000 holds about a tenth of all rows and members are Zipf-like, so
per-member orderings use the range-partitioned numbering in
``operators.ranking`` rather than one window task per member, and per-member
top-n uses a window limit that trims on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.scalar import hour_of_day, time_of_day
from millrace.operators.clean import first_failing, latest_per_key
from millrace.operators.profile import median_expression, with_cumulative_counts
from millrace.operators.ranking import ordered_row_number, top_n_per_group
from millrace.operators.splits import assign_split, contiguous_folds
from millrace.session import run_dir
from millrace.sources.tables import read_table

RATING_COLUMNS = ["member_id", "film_id", "rating", "rated_at"]


def valid_rating():
    return F.col("rating").between(1, 5)


def rating_events(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with a rating between 1 and 5 (re-ratings stay separate events)."""
    return raw.select(*RATING_COLUMNS).where(valid_rating()).distinct()


def current_ratings(raw: DataFrame) -> DataFrame:
    """Per (member, film) the latest rating by ``rated_at``, then the larger rating."""
    events = raw.select(*RATING_COLUMNS).where(valid_rating())
    return latest_per_key(events, ["member_id", "film_id"], ["rated_at", "rating"], []).select(*RATING_COLUMNS)


def read_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "film_ratings"))


def load_film_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw ratings, write the latest rating per (member, film) and the quarantine.

    Rules in order: rating 1-5, ``rated_at`` after the epoch, member known,
    film known.  Membership is a left join against the distinct ids of each
    dimension (broadcast by the planner when the dimension is small, a
    skew-split sort-merge join otherwise).  Every raw row is read once: rows
    are written tagged with their first failing rule, and both outputs come
    from that table.
    """
    out = out_dir or run_dir(spark, "film_ratings")
    raw = read_table(spark, data_dir, "film_ratings").select(*RATING_COLUMNS)
    members = read_table(spark, data_dir, "members").select("member_id").distinct().withColumn("_member", F.lit(True))
    films = read_table(spark, data_dir, "films").select("film_id").distinct().withColumn("_film", F.lit(True))
    checked = raw.join(members, "member_id", "left").join(films, "film_id", "left")
    failed = first_failing(
        [
            ("rating", valid_rating()),
            ("rated_at", F.col("rated_at") > 0),
            ("member_id", F.col("_member").isNotNull()),
            ("film_id", F.col("_film").isNotNull()),
        ]
    )
    tagged = checked.select(*RATING_COLUMNS, failed.alias("failed_rule")).withColumn(
        "status", F.when(F.col("failed_rule").isNull(), "valid").otherwise("quarantined")
    )
    tagged.write.mode("overwrite").partitionBy("status").parquet(f"{out}/tagged")
    stored = spark.read.schema(tagged.schema).parquet(f"{out}/tagged")
    stored.where(F.col("status") == "quarantined").drop("status").distinct().write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = stored.where(F.col("status") == "valid").select(*RATING_COLUMNS)
    latest = latest_per_key(valid, ["member_id", "film_id"], ["rated_at", "rating"], [])
    table = latest.select("member_id", "film_id", "rating", F.timestamp_seconds("rated_at").alias("rated_at"))
    table.write.mode("overwrite").parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rating events per rating value."""
    events = rating_events(read_table(spark, data_dir, "film_ratings"))
    return events.groupBy("rating").agg(F.count(F.lit(1)).cast("bigint").alias("ratings"))


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and exact median of rating events; ratings per member and per film.

    The median comes from the per-value counts, so no task holds the events.
    Members and films are the sizes of the dimension tables.
    """
    events = rating_events(read_table(spark, data_dir, "film_ratings"))
    # per-value counts are as many rows as distinct rating values; every
    # statistic, the exact median included, comes from them in one pass
    per_value = with_cumulative_counts(events.groupBy("rating").agg(F.count(F.lit(1)).alias("n")), "rating", "n")
    summary = per_value.agg(
        F.sum("n").cast("bigint").alias("ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        (F.sum(F.col("rating") * F.col("n")) / F.sum("n")).alias("mean_rating"),
        median_expression("rating", "n", "_cum", "_total").cast("double").alias("median_rating"),
    )
    members = read_table(spark, data_dir, "members").agg(F.countDistinct("member_id").cast("bigint").alias("members"))
    films = read_table(spark, data_dir, "films").agg(F.countDistinct("film_id").cast("bigint").alias("films"))
    row = summary.join(members, how="inner").join(films, how="inner")
    return row.select(
        F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("ratings"),
        "min_rating",
        "max_rating",
        "mean_rating",
        "median_rating",
        "members",
        "films",
        F.try_divide(F.col("ratings").cast("double"), F.col("members")).alias("per_member"),
        F.try_divide(F.col("ratings").cast("double"), F.col("films")).alias("per_film"),
    )


def ratings_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events per member who rated (members absent from the member table included)."""
    events = rating_events(read_table(spark, data_dir, "film_ratings"))
    return events.groupBy("member_id").agg(F.count(F.lit(1)).cast("bigint").alias("ratings"))


def films_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending list of the distinct films each member rated.

    Pairs are made distinct first (a partial aggregate), so the per-member
    list holds each film once however often it was rated.
    """
    raw = read_table(spark, data_dir, "film_ratings").select(*RATING_COLUMNS).where(valid_rating())
    pairs = raw.select("member_id", "film_id").distinct()
    return pairs.groupBy("member_id").agg(F.array_sort(F.collect_list("film_id")).alias("films"))


def member_history(spark: SparkSession, data_dir: str, members: Sequence[int] | None = None) -> DataFrame:
    """Current ratings of the chosen members, ranked best first (then latest, then film id)."""
    current = read_current(spark, data_dir)
    if members is not None:
        current = current.where(F.col("member_id").isin(list(members)))
    ranked = ordered_row_number(
        current,
        [F.col("rating").desc(), F.col("rated_at").desc(), F.col("film_id").asc()],
        partition_by=["member_id"],
        name="rank",
    )
    return ranked.select("member_id", "film_id", "rating", "rank")


def rating_hour_buckets(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Hour of day (in ``zone``) and its named period for every distinct timed rating event."""
    raw = read_table(spark, data_dir, "film_ratings").select("member_id", "film_id", "rated_at")
    events = raw.where(F.col("rated_at") > 0).distinct()
    hour = hour_of_day("rated_at", zone)
    return events.select("member_id", "film_id", "rated_at", hour.alias("hour"), time_of_day(hour).alias("time_of_day"))


def random_split_assign(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = (0.8, 0.2), seed: int = 123
) -> DataFrame:
    """Training/test split of current ratings, fixed by the seed and the (member, film) pair."""
    current = read_current(spark, data_dir)
    return assign_split(current, ["member_id", "film_id"], list(weights), seed).select("member_id", "film_id", "split")


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k contiguous folds of current ratings in time order (then member, film)."""
    current = read_current(spark, data_dir)
    return contiguous_folds(current, ["rated_at", "member_id", "film_id"], k).select("member_id", "film_id", "fold")


def per_member_holdout(
    spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10, max_test: int = 0
) -> DataFrame:
    """Rows ``start..stop`` of each member's ratings (by time, then film) are test, the rest train.

    With ``max_test > 0`` only the first ``max_test`` candidates, ordered by
    member then position, are test.
    """
    current = read_current(spark, data_dir)
    numbered = ordered_row_number(
        current, [F.col("rated_at").asc(), F.col("film_id").asc()], partition_by=["member_id"], name="position"
    )
    candidate = F.col("position").between(start, stop)
    if max_test > 0:
        candidates = numbered.where(candidate)
        ranked = ordered_row_number(candidates, [F.col("member_id").asc(), F.col("position").asc()], name="_order", kind="bigint")
        chosen = ranked.where(F.col("_order") <= max_test).select("member_id", "film_id", F.lit(True).alias("_test"))
        numbered = numbered.join(chosen, ["member_id", "film_id"], "left")
        is_test = F.col("_test").isNotNull()
    else:
        is_test = candidate
    return numbered.select(
        "member_id", "film_id", "position", F.when(is_test, "test").otherwise("train").alias("part")
    )


def rated_baskets(current: DataFrame, n: int = 10, member_range: tuple[int, int] | None = None) -> DataFrame:
    """Each member's n best-rated films (ties by film id) as an ascending list."""
    if member_range is not None:
        current = current.where(F.col("member_id").between(*member_range))
    top = top_n_per_group(current, ["member_id"], [F.col("rating").desc(), F.col("film_id").asc()], n)
    return top.groupBy("member_id").agg(F.array_sort(F.collect_list("film_id")).alias("films"))


def top_rated_baskets(
    spark: SparkSession, data_dir: str, n: int = 10, member_range: tuple[int, int] | None = None
) -> DataFrame:
    """A basket of each member's n best-rated films for frequent-set mining."""
    return rated_baskets(read_current(spark, data_dir), n, member_range)


def frequent_favorite_sets(spark: SparkSession, data_dir: str, n: int = 10, min_support: float = 0.3) -> DataFrame:
    """Sets of films found together in at least ceil(min_support * baskets) top-rated baskets."""
    from millrace.models.patterns import frequent_itemsets

    baskets = rated_baskets(read_current(spark, data_dir), n)
    return frequent_itemsets(baskets.select(F.col("films").alias("items")), "items", min_support)


def popularity_positions(current: DataFrame) -> DataFrame:
    """Every rated film with its position in the most-popular-first list (ties by film id)."""
    counts = current.groupBy("film_id").agg(F.count(F.lit(1)).alias("_c"))
    return ordered_row_number(counts, [F.col("_c").desc(), F.col("film_id").asc()], name="pos").select(
        "film_id", "pos"
    )


def popularity_hits(current: DataFrame) -> DataFrame:
    """Each member's rated films with their popularity position and hit number h.

    h is the number of the member's films at or before that position, so
    precision at a hit is h / pos.
    """
    positions = popularity_positions(current)
    hits = current.select("member_id", "film_id").join(positions, "film_id", "inner")
    return ordered_row_number(hits, [F.col("pos").asc()], partition_by=["member_id"], name="h")


def _relevant_counts(current: DataFrame) -> DataFrame:
    return current.groupBy("member_id").agg(F.count(F.lit(1)).alias("nrel"))


def popularity_average_precision(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """AP@k per member of the most-popular-first ranking against the member's rated films."""
    current = read_current(spark, data_dir)
    hits = popularity_hits(current).where(F.col("pos") <= k)
    ap = hits.groupBy("member_id").agg(F.sum(F.col("h") / F.col("pos")).alias("_s"))
    rel = _relevant_counts(current)
    return rel.join(ap, "member_id", "left").select(
        "member_id", (F.coalesce(F.col("_s"), F.lit(0.0)) / F.least(F.col("nrel"), F.lit(k))).alias("average_precision")
    )


def popularity_ranking_metrics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """MAP@k, untruncated MAP and precision@k of the most-popular-first baseline, in one row."""
    current = read_current(spark, data_dir)
    hits = popularity_hits(current)
    top = F.col("pos") <= k
    per_member = hits.groupBy("member_id").agg(
        F.sum(F.when(top, F.col("h") / F.col("pos")).otherwise(0.0)).alias("s_k"),
        F.sum(F.col("h") / F.col("pos")).alias("s_full"),
        F.sum(F.when(top, 1).otherwise(0)).alias("n_k"),
        F.count(F.lit(1)).alias("nrel"),
    )
    return per_member.agg(
        F.avg(F.col("s_k") / F.least(F.col("nrel"), F.lit(k))).alias("map_at_k"),
        F.avg(F.col("s_full") / F.col("nrel")).alias("map_full"),
        F.avg(F.col("n_k") / F.lit(float(k))).alias("precision_at_k"),
    )


CURRENT_RATINGS_SQL = """
cur AS (SELECT member_id, film_id, rating, rated_at FROM film_ratings WHERE rating BETWEEN 1 AND 5
        QUALIFY row_number() OVER (PARTITION BY member_id, film_id ORDER BY rated_at DESC, rating DESC) = 1)
"""

_EVENTS = "e AS (SELECT DISTINCT member_id, film_id, rating, rated_at FROM film_ratings WHERE rating BETWEEN 1 AND 5)"

LOAD_FILM_RATINGS_SQL = """
WITH v AS (SELECT DISTINCT member_id, film_id, rating, rated_at FROM film_ratings
           WHERE rating BETWEEN 1 AND 5 AND rated_at > 0
             AND member_id IN (SELECT member_id FROM members) AND film_id IN (SELECT film_id FROM films))
SELECT member_id, film_id, rating, to_timestamp(rated_at) AS rated_at FROM v
QUALIFY row_number() OVER (PARTITION BY member_id, film_id ORDER BY rated_at DESC, rating DESC) = 1
"""

RATING_VALUE_COUNTS_SQL = f"WITH {_EVENTS} SELECT rating, count(*)::BIGINT AS ratings FROM e GROUP BY rating"

RATING_STATS_SQL = f"""
WITH {_EVENTS},
s AS (SELECT count(*)::BIGINT AS ratings, min(rating) AS min_rating, max(rating) AS max_rating,
             avg(rating) AS mean_rating, median(rating)::DOUBLE AS median_rating FROM e),
m AS (SELECT count(DISTINCT member_id)::BIGINT AS members FROM members),
f AS (SELECT count(DISTINCT film_id)::BIGINT AS films FROM films)
SELECT ratings, min_rating, max_rating, mean_rating, median_rating, members, films,
       CASE WHEN members = 0 THEN NULL ELSE ratings / members END AS per_member,
       CASE WHEN films = 0 THEN NULL ELSE ratings / films END AS per_film
FROM s CROSS JOIN m CROSS JOIN f
"""

RATINGS_PER_MEMBER_SQL = f"WITH {_EVENTS} SELECT member_id, count(*)::BIGINT AS ratings FROM e GROUP BY member_id"

FILMS_PER_MEMBER_SQL = """
SELECT member_id, list_sort(list(DISTINCT film_id)) AS films
FROM film_ratings WHERE rating BETWEEN 1 AND 5 GROUP BY member_id
"""

MEMBER_HISTORY_SQL = f"""
WITH {CURRENT_RATINGS_SQL}
SELECT member_id, film_id, rating,
       (row_number() OVER (PARTITION BY member_id ORDER BY rating DESC, rated_at DESC, film_id ASC))::INTEGER AS rank
FROM cur
"""

RATING_HOUR_BUCKETS_SQL = """
SELECT DISTINCT member_id, film_id, rated_at, ((rated_at // 3600) % 24)::INTEGER AS hour,
       CASE WHEN (rated_at // 3600) % 24 BETWEEN 7 AND 11 THEN 'morning'
            WHEN (rated_at // 3600) % 24 BETWEEN 12 AND 13 THEN 'lunch'
            WHEN (rated_at // 3600) % 24 BETWEEN 14 AND 17 THEN 'afternoon'
            WHEN (rated_at // 3600) % 24 BETWEEN 18 AND 22 THEN 'evening'
            ELSE 'night' END AS time_of_day
FROM film_ratings WHERE rated_at > 0
"""

RANDOM_SPLIT_ASSIGN_SQL = f"""
WITH {CURRENT_RATINGS_SQL}
SELECT member_id, film_id,
       (CASE WHEN ('0x' || substr(md5('123:' || member_id || ':' || film_id), 1, 8))::BIGINT / 4294967296.0 < 0.8
             THEN 0 ELSE 1 END)::INTEGER AS split
FROM cur
"""

KFOLD_ASSIGN_SQL = f"""
WITH {CURRENT_RATINGS_SQL},
o AS (SELECT member_id, film_id, row_number() OVER (ORDER BY rated_at, member_id, film_id) AS p,
             count(*) OVER () AS n FROM cur)
SELECT member_id, film_id,
       (CASE WHEN p <= (n % 5) * (n // 5 + 1) THEN (p - 1) // (n // 5 + 1) + 1
             ELSE (n % 5) + (p - 1 - (n % 5) * (n // 5 + 1)) // (n // 5) + 1 END)::INTEGER AS fold
FROM o
"""

PER_MEMBER_HOLDOUT_SQL = f"""
WITH {CURRENT_RATINGS_SQL},
o AS (SELECT member_id, film_id,
             (row_number() OVER (PARTITION BY member_id ORDER BY rated_at, film_id))::INTEGER AS position FROM cur)
SELECT member_id, film_id, position, CASE WHEN position BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS part
FROM o
"""

TOP_RATED_BASKETS_SQL = f"""
WITH {CURRENT_RATINGS_SQL},
r AS (SELECT member_id, film_id,
             row_number() OVER (PARTITION BY member_id ORDER BY rating DESC, film_id ASC) AS rn FROM cur)
SELECT member_id, list_sort(list(film_id)) AS films FROM r WHERE rn <= 10 GROUP BY member_id
"""

_POPULARITY = f"""
{CURRENT_RATINGS_SQL},
cnt AS (SELECT film_id, count(*) AS c FROM cur GROUP BY film_id),
fullpos AS (SELECT film_id, row_number() OVER (ORDER BY c DESC, film_id) AS pos FROM cnt),
rel AS (SELECT member_id, count(*) AS nrel FROM cur GROUP BY member_id),
hits AS (SELECT member_id, pos, row_number() OVER (PARTITION BY member_id ORDER BY pos) AS h
         FROM cur JOIN fullpos USING (film_id))
"""

POPULARITY_AVERAGE_PRECISION_SQL = f"""
WITH {_POPULARITY},
ap AS (SELECT member_id, sum(h / pos) AS s FROM hits WHERE pos <= 10 GROUP BY member_id)
SELECT rel.member_id, coalesce(ap.s, 0) / least(rel.nrel, 10) AS average_precision
FROM rel LEFT JOIN ap USING (member_id)
"""

POPULARITY_RANKING_METRICS_SQL = f"""
WITH {_POPULARITY},
per AS (SELECT member_id, sum(CASE WHEN pos <= 10 THEN h / pos ELSE 0 END) AS s_k, sum(h / pos) AS s_full,
               sum(CASE WHEN pos <= 10 THEN 1 ELSE 0 END) AS n_k FROM hits GROUP BY member_id)
SELECT avg(s_k / least(nrel, 10)) AS map_at_k, avg(s_full / nrel) AS map_full, avg(n_k / 10) AS precision_at_k
FROM rel JOIN per USING (member_id)
"""
