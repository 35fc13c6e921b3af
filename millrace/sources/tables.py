"""Parquet tables: one file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Callers select the columns they need right after, so the scan's
    ``ReadSchema`` carries only those columns.
    """
    return spark.read.parquet(table_path(data_dir, name))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The file source watches folders; a table stored as a single file is
    matched through a one-file glob so that the same job runs on both.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
