"""Rental demand learnt from a stream of lines: predict a day, then learn from it.

The model is a ridge regression, kept as sums of products of each day's
values.  Sums add up, so the model before a day is the sum of all earlier days,
however the stream was cut into micro-batches.  A day is learnt when a line of
a later day has come; its rows wait in a table of their own until then.

Every micro-batch writes to its own folders and reads those of earlier ones
only.  One that is replayed after a stop therefore starts from the same model,
and replaces what it left behind.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.bikes import BIKE_FEATURES, TARGET
from millrace.session import run_dir
from millrace.streaming.sources import ALL_FILES, read_table_stream
from millrace.streaming.words import path_exists

LINE = "instant long, dteday string, " + ", ".join(f"{c} double" for c in [*BIKE_FEATURES, TARGET])
_REPORT = "dteday string, rows long, rmse double, mae double, baseline_rmse double"


def _values() -> list:
    return [F.lit(1.0), *(F.col(c) for c in BIKE_FEATURES), F.col(TARGET)]


def _judge_days(rows: DataFrame, known: np.ndarray) -> DataFrame:
    """The report of each day of ``rows``, and the ``sums`` to learn from it; ``known`` are those of all days before."""
    spark, z = rows.sparkSession, _values()
    size = len(z)
    products = F.array(*(F.sum(z[i] * z[j]) for i in range(size) for j in range(size)))
    # one row for each day of the calendar
    days = sorted(rows.groupBy("dteday").agg(products.alias("sums")).collect(), key=lambda r: r.dteday)
    models = []
    for day in days:
        gram, target = known[:-1, :-1], known[:-1, -1]
        w = np.linalg.solve(gram + np.eye(size - 1), target)
        mean = known[0, -1] / known[0, 0] if known[0, 0] else 0.0
        models.append((day.dteday, w.tolist(), float(mean), day.sums))
        known = known + np.array(day.sums).reshape(size, size)
    table = F.broadcast(spark.createDataFrame(models, "dteday string, w array<double>, mean double, sums array<double>"))
    guess = sum((z[i] * F.col("w")[i] for i in range(1, size - 1)), F.col("w")[0])
    error, plain = F.col(TARGET) - guess, F.col(TARGET) - F.col("mean")
    return rows.join(table, "dteday").groupBy("dteday").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(plain * plain)).alias("baseline_rmse"),
        F.first("sums").alias("sums"),
    )


def _learnt(spark: SparkSession, out_dir: str, before: int | None = None) -> tuple[np.ndarray, str]:
    """The sums of all days learnt by micro-batches ``before`` this one, and the last of these days."""
    size = len(_values())
    if not path_exists(spark, f"{out_dir}/days"):
        return np.zeros((size, size)), ""
    days = spark.read.parquet(f"{out_dir}/days")
    rows = (days if before is None else days.where(F.col("mb") < before)).select("dteday", "sums").collect()
    # added in the same order each time
    return sum((np.array(r.sums).reshape(size, size) for r in sorted(rows)), np.zeros((size, size))), max((r.dteday for r in rows), default="")


def learn_demand(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> str:
    """Learn from a stream of JSON lines (``value``), one row each; resumes what an earlier run left in ``out_dir``.

    Days come in order.  A repeated ``instant`` counts once, rows without a
    value for every feature are skipped, and so are lines of a day that has
    been learnt already.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(F.from_json("value", LINE).alias("r")).select("r.*")
        waiting = f"{out_dir}/waiting/mb={batch_id - 1}"
        if path_exists(spark, waiting):
            rows = rows.unionByName(spark.read.parquet(waiting))
        known, last = _learnt(spark, out_dir, batch_id)
        rows = rows.where(F.col("dteday") > last).dropna().dropDuplicates(["instant"]).persist()
        newest = rows.agg(F.max("dteday")).first()[0]
        rows.where(F.col("dteday") == newest).write.mode("overwrite").parquet(f"{out_dir}/waiting/mb={batch_id}")
        judged = _judge_days(rows.where(F.col("dteday") < newest), known)
        judged.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/days/mb={batch_id}")
        rows.unpersist()

    query = (
        lines.select("value")
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return out_dir


def read_demand_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per day so far; the newest is judged by the rows that have come."""
    if not path_exists(spark, f"{out_dir}/days"):
        return spark.createDataFrame([], _REPORT)
    columns = [c.split()[0] for c in _REPORT.split(", ")]
    days = spark.read.parquet(f"{out_dir}/days")
    newest = days.sparkSession.read.parquet(f"{out_dir}/waiting")
    newest = newest.where(F.col("mb") == newest.agg(F.max("mb")).first()[0]).drop("mb")
    return days.select(*columns).unionByName(_judge_days(newest, _learnt(spark, out_dir)[0]).select(*columns))


def stream_demand_learning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well each day's rentals are predicted by a model that has learnt from all days before."""
    out = out_dir or run_dir(spark, "stream_demand_learning")
    # files hold days in any order, so those that are there at the start come together
    table = read_table_stream(spark, data_dir, "bike_hours", ALL_FILES)
    lines = table.select(F.to_json(F.struct("instant", "dteday", *BIKE_FEATURES, TARGET)).alias("value"))
    return read_demand_report(spark, learn_demand(lines, out))
