"""Prepare a document table for language-model training.

Each stage takes what the one before it kept: toxic documents go, then copies
of a text, then near copies, and what is left is packed into training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.common import tokenizer_path
from millrace.llm.exact_dedup import drop_duplicates
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.packing import pack_corpus
from millrace.llm.toxicity import drop_toxic
from millrace.session import run_dir
from millrace.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the lexicon learned from the ``labels`` table finds harmless."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs, words=5, percent=80)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return pack_corpus(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written as Parquet and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"pipeline/{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
