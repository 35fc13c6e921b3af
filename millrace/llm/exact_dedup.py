"""Groups of equal texts, found with DataFrame functions only.

Texts are equal when identical after lower-casing A-Z.  They are combined in
three steps, each grouping by the whole text and not only by its digest: Spark
first merges the copies inside each input partition, then the partial groups
of each (digest, salt), then the salts' winners.  A text that holds a third of
all rows so reaches the last step as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import ascii_lower
from millrace.sources.tables import read_table

SALTS = 64


def _digested(docs: DataFrame, digest) -> DataFrame:
    content = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    return docs.withColumn("_content", content).withColumn("_digest", digest(F.col("_content")))


def _sha256(content):
    return F.sha2(content.cast("binary"), 256)


def text_groups(docs: DataFrame, salts: int = SALTS, digest=_sha256) -> DataFrame:
    """``_digest, keep_id, group_size``: one row for each distinct text.

    ``keep_id`` is the group's largest ``doc_id``.  Two different texts with
    one digest raise an error instead of being merged.
    """
    rows = _digested(docs.select("doc_id", "text"), digest)
    salted = (
        rows.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int"))
        .groupBy("_digest", "_salt", "_content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    )
    whole = salted.groupBy("_digest", "_content").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    by_digest = whole.groupBy("_digest").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("_texts"))
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("_digest")))
    return by_digest.select("_digest", "keep_id", F.when(F.col("_texts") == 1, F.col("group_size")).otherwise(clash.cast("long")).alias("group_size"))


def duplicate_groups(docs: DataFrame, salts: int = SALTS, digest=_sha256) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of ``docs(doc_id, text)``.

    Of equal texts, the row with the largest ``doc_id`` stays.  A null text
    equals the empty one.  Rows that repeat an id and its text count in
    ``group_size`` and are all marked alike.
    """
    rows = _digested(docs.select("doc_id", "text"), digest).select("doc_id", "_digest")
    return rows.join(text_groups(docs, salts, digest), "_digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("_digest").alias("text_sha256")
    )


def drop_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    # plain columns as keys, null ids included: the join's partitioning then serves the last step too
    keys = ["_digest", "_id", "_no_id"]

    def keyed(rows: DataFrame, id_col: str) -> DataFrame:
        return rows.withColumns({"_id": F.coalesce(id_col, F.lit(0).cast("long")), "_no_id": F.col(id_col).isNull()})

    kept = keyed(text_groups(docs, salts), "keep_id").select(*keys)
    # the caller's columns are packed, so that none can clash with those made here
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    rows = keyed(_digested(packed, _sha256), "doc_id").select(*keys, "_row")
    return rows.join(kept, keys, "left_semi").dropDuplicates(keys).select("_row.*")


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


#: The same groups by grouping on the text itself.
DUPLICATE_GROUPS_SQL = """
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
  FROM documents
), g AS (SELECT content, max(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY content)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM d JOIN g USING (content)
"""
