"""Column expressions for years, hours, titles, tokens and array vectors.

Every function returns a ``Column`` built from Spark built-ins, so it stays in
whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Film genre flags, in the order the film table stores them.
GENRES = [
    "unknown", "action", "adventure", "animation", "childrens", "comedy", "crime",
    "documentary", "drama", "fantasy", "film_noir", "horror", "musical", "mystery",
    "romance", "sci_fi", "thriller", "war", "western",
]

# A bracketed group holding one word of letters (any script), digits or
# underscores: where a film title is cut.
SINGLE_WORD_BRACKET = r"\([\p{L}\p{Nd}_]+\)"

# A word token: a run of two or more letters, digits or underscores, any script.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_year(c: ColumnOrName, default: int | None = None) -> Column:
    """The last four characters as an integer; null (or ``default``) when they are not one."""
    year = F.right(_col(c), F.lit(4)).try_cast("int")
    return F.coalesce(year, F.lit(default)) if default is not None else year


def utc_wall_time(seconds: ColumnOrName) -> Column:
    """Unix seconds as a ``TIMESTAMP_NTZ`` holding the UTC wall-clock time.

    Working in NTZ keeps hour extraction independent of the session zone.
    """
    return F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def hour_of_day(seconds: ColumnOrName, zone: str = "UTC") -> Column:
    """Hour 0-23 of Unix seconds, read in ``zone`` whatever the session zone is."""
    wall = utc_wall_time(seconds)
    if zone != "UTC":
        wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), wall)
    return F.hour(wall)


def time_of_day(hour: ColumnOrName) -> Column:
    """Name of the period an hour falls in; null stays null, values outside 0-23 give 'error'."""
    h = _col(hour)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when((h >= 7) & (h < 12), "morning")
        .when((h >= 12) & (h < 14), "lunch")
        .when((h >= 14) & (h < 18), "afternoon")
        .when((h >= 18) & (h < 23), "evening")
        .when(((h >= 23) & (h < 24)) | ((h >= 0) & (h < 7)), "night")
        .otherwise("error")
    )


def strip_title(title: ColumnOrName) -> Column:
    """Cut a title just before its first bracketed single word, then trim.

    ``"Name (1994)"`` and ``"Name (Word) (1994)"`` become ``"Name"``; a
    multi-word bracket is not a cut point; a title without a cut point is
    returned as it is, untrimmed.
    """
    t = _col(title)
    pos = F.regexp_instr(t, F.lit(SINGLE_WORD_BRACKET))
    return F.when(pos > 0, F.trim(F.substring(t, F.lit(1), pos - 1))).otherwise(t)


def split_tokens(text: ColumnOrName) -> Column:
    """Split on each single space; case and empty pieces are kept."""
    return F.split(_col(text), " ", -1)


def tokenize(text: ColumnOrName) -> Column:
    """Lower-case and split on white space, as a simple tokenizer does."""
    return F.split(F.lower(_col(text)), r"\s", -1)


def word_tokens(text: ColumnOrName, stop_words: list[str] | None = None) -> Column:
    """Lower-cased runs of two or more letters, digits or underscores, minus stop words."""
    tokens = F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_TOKEN), 0)
    if stop_words:
        stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
        tokens = F.filter(tokens, lambda t: ~F.array_contains(stops, t))
    return tokens


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Dot product of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: ColumnOrName) -> Column:
    """Euclidean norm of a numeric array."""
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(a: ColumnOrName) -> Column:
    """The array divided by its Euclidean norm; a zero vector is returned unchanged."""
    v = _col(a)
    n = norm(v)
    return F.when(n == 0, F.transform(v, lambda x: x.cast("double"))).otherwise(F.transform(v, lambda x: x / n))


def cosine(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Cosine of two arrays; null when either is a zero vector."""
    denom = norm(a) * norm(b)
    return F.when(denom == 0, F.lit(None).cast("double")).otherwise(dot(a, b) / denom)


def squared_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Squared Euclidean distance of two equal-length arrays."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


def normalized_text(c: ColumnOrName) -> Column:
    """Trimmed and lower-cased text, the form names are compared in."""
    return F.lower(F.trim(_col(c)))
