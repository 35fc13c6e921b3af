"""Hourly bike-rental regression jobs.

Rows are one per distinct ``instant`` with identifier and leaking columns
dropped (``casual + registered = cnt``).  Features, in order: season, yr,
mnth, hr, holiday, weekday, workingday, weathersit, temp, atemp, hum,
windspeed.  A feature with at most 4 distinct values is re-coded as the
0-based position of its value among its sorted distinct values.

Fits are ``pyspark.ml`` estimators: their sufficient statistics (Gram
matrices, gradients, split histograms) are aggregated across the cluster and
only model-sized results reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    IsotonicRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.clean import dedupe_on
from millrace.operators.splits import assign_split
from millrace.sources.tables import read_table

BIKE_FEATURES = [
    "season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
    "temp", "atemp", "hum", "windspeed",
]
TARGET = "cnt"
MAX_CODED_VALUES = 4
SEED = 42


def load_bike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per instant: identifier and leaking columns dropped, the rest as double."""
    raw = read_table(spark, data_dir, "bike_hours").select("instant", "station_id", *BIKE_FEATURES, TARGET)
    rows = dedupe_on(raw, ["instant"])
    return rows.select(
        "instant",
        F.col("station_id").cast("bigint"),
        *[F.col(c).cast("double").alias(c) for c in BIKE_FEATURES],
        F.col(TARGET).cast("double").alias(TARGET),
    )


def recode_small_domains(df: DataFrame, features: Sequence[str], max_values: int = MAX_CODED_VALUES) -> DataFrame:
    """Re-code each feature with at most ``max_values`` distinct values as its value's sorted position.

    Distinct values are found with one exploded grouping (no per-column
    distinct state in one task); only features with few values send their
    handful of values to the driver to build the CASE expressions.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).alias("v")) for c in features])).alias("p")
    ).select("p.f", "p.v")
    distinct = pairs.distinct()
    counts = distinct.groupBy("f").agg(F.count(F.lit(1)).alias("n"))
    small = distinct.join(counts.where(F.col("n") <= max_values), "f").collect()
    domains: dict[str, list[float]] = {}
    for r in small:
        domains.setdefault(r.f, []).append(r.v)
    cols = []
    for c in df.columns:
        if c in domains:
            values = sorted(domains[c])
            expr = F.lit(None).cast("double")
            for pos, v in reversed(list(enumerate(values))):
                expr = F.when(F.col(c) == F.lit(v), F.lit(float(pos))).otherwise(expr)
            cols.append(expr.alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with every feature present, small-domain features re-coded, plus a feature vector."""
    rows = load_bike_hours(spark, data_dir).dropna(subset=BIKE_FEATURES)
    coded = recode_small_domains(rows, BIKE_FEATURES)
    return VectorAssembler(inputCols=BIKE_FEATURES, outputCol="features").transform(coded)


def _coefficient_rows(model, extra: list[tuple[str, float]]) -> list[tuple[str, float]]:
    rows = [("intercept", float(model.intercept))]
    rows += [(f, float(v)) for f, v in zip(BIKE_FEATURES, model.coefficients)]
    return rows + extra


def _terms(spark: SparkSession, rows: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(rows, "term string, value double")


def bike_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of cnt on the features: coefficients and training RMSE."""
    data = regression_rows(spark, data_dir)
    model = LinearRegression(labelCol=TARGET, solver="normal", regParam=0.0, standardization=False).fit(data)
    return _terms(spark, _coefficient_rows(model, [("rmse", float(model.summary.rootMeanSquaredError))]))


def bike_log_target_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on ln(1 + cnt); RMSE and MAE of exp(fit) - 1 against cnt."""
    data = regression_rows(spark, data_dir).withColumn("_log_cnt", F.log1p(F.col(TARGET)))
    model = LinearRegression(labelCol="_log_cnt", solver="normal", regParam=0.0, standardization=False).fit(data)
    back = F.expm1(F.col("prediction")) - F.col(TARGET)
    err = model.transform(data).agg(F.sqrt(F.avg(back * back)).alias("rmse"), F.avg(F.abs(back)).alias("mae")).collect()[0]
    return _terms(spark, _coefficient_rows(model, [("rmse", float(err.rmse)), ("mae", float(err.mae))]))


def bike_penalized_regression(
    spark: SparkSession,
    data_dir: str,
    regs: Sequence[float] = (0.01, 0.1, 1.0),
    l1_ratios: Sequence[float] = (0.0, 1.0),
) -> DataFrame:
    """Elastic-net regressions on standardised features over a penalty grid; coefficients on the original scale.

    Minimises ``mean squared error / 2 + reg * (l1_ratio * |w|_1 + (1 - l1_ratio) / 2 * |w|^2)``.
    The library scales the target to unit deviation first, which divides the
    quadratic part of the penalty by that deviation; it is multiplied in here.
    """
    data = regression_rows(spark, data_dir).cache()
    rows = []
    try:
        deviation = data.agg(F.stddev_pop(TARGET)).first()[0] or 1.0
        for reg in regs:
            for l1 in l1_ratios:
                linear, square = reg * l1, reg * (1 - l1) * deviation
                model = LinearRegression(
                    labelCol=TARGET, regParam=linear + square, elasticNetParam=linear / ((linear + square) or 1.0), standardization=True, maxIter=1000, tol=1e-10
                ).fit(data)
                for term, value in _coefficient_rows(model, [("rmse", float(model.summary.rootMeanSquaredError))]):
                    rows.append((float(reg), float(l1), term, value))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "reg double, l1_ratio double, term string, value double")


def bike_poisson_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson GLM with log link by maximum likelihood: coefficients and residual deviance."""
    data = regression_rows(spark, data_dir)
    model = GeneralizedLinearRegression(
        labelCol=TARGET, family="poisson", link="log", regParam=0.0, maxIter=100, tol=1e-10
    ).fit(data)
    return _terms(spark, _coefficient_rows(model, [("deviance", float(model.summary.deviance))]))


def bike_tree_regression(spark: SparkSession, data_dir: str, kinds: Sequence[str] = ("tree", "forest", "boosted")) -> DataFrame:
    """Held-out RMSE and MAE of a regression tree, a random forest and boosted trees.

    Re-coded small-domain features are marked categorical (``VectorIndexer``
    with at most 4 values); the split is 80/20 by a hash of the instant.
    """
    data = regression_rows(spark, data_dir)
    indexed = VectorIndexer(inputCol="features", outputCol="tree_features", maxCategories=MAX_CODED_VALUES).fit(data)
    data = indexed.transform(data)
    tagged = assign_split(data, ["instant"], [0.8, 0.2], SEED, "_part").cache()
    rows = []
    try:
        train = tagged.where(F.col("_part") == 0)
        test = tagged.where(F.col("_part") == 1)
        builders = {
            "tree": lambda: DecisionTreeRegressor(labelCol=TARGET, featuresCol="tree_features", maxDepth=5, seed=SEED),
            "forest": lambda: RandomForestRegressor(
                labelCol=TARGET, featuresCol="tree_features", numTrees=20, maxDepth=5, seed=SEED
            ),
            "boosted": lambda: GBTRegressor(labelCol=TARGET, featuresCol="tree_features", maxIter=20, maxDepth=5, seed=SEED),
        }
        for kind in kinds:
            model = builders[kind]().fit(train)
            diff = F.col("prediction") - F.col(TARGET)
            err = model.transform(test).agg(
                F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(diff * diff)).alias("rmse"), F.avg(F.abs(diff)).alias("mae")
            ).collect()[0]
            rows.append((kind, int(err.n), float(err.rmse) if err.rmse is not None else None, float(err.mae) if err.mae is not None else None))
    finally:
        tagged.unpersist()
    return spark.createDataFrame(rows, "kind string, test_rows bigint, rmse double, mae double")


def bike_isotonic_by_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-decreasing least-squares fit of cnt on temp, one fitted value per distinct temp.

    Rows are first pooled per temp (mean cnt, weight = rows), so equal temps
    share a value; Spark's parallel pool-adjacent-violators then runs on the
    pooled points with their weights.
    """
    rows = load_bike_hours(spark, data_dir).where(F.col("temp").isNotNull())
    pooled = rows.groupBy("temp").agg(F.count(F.lit(1)).alias("rows"), F.avg(TARGET).alias("_mean"))
    model = IsotonicRegression(
        featuresCol="temp", labelCol="_mean", weightCol="_w", isotonic=True
    ).fit(pooled.withColumn("_w", F.col("rows").cast("double")))
    fitted = model.transform(pooled)
    return fitted.select("temp", F.col("rows").cast("bigint"), F.col("prediction").alias("fitted"))


def bike_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, RMSLE and R squared of the mean-per-(hour, working day) baseline."""
    rows = load_bike_hours(spark, data_dir)
    means = rows.groupBy("hr", "workingday").agg(F.avg(TARGET).alias("_p"))
    overall = rows.agg(F.avg(TARGET).alias("_mu"))
    joined = rows.join(means, ["hr", "workingday"]).join(F.broadcast(overall), how="inner")
    err = F.col("_p") - F.col(TARGET)
    log_err = F.log1p(F.col("_p")) - F.log1p(F.col(TARGET))
    total = F.sum((F.col(TARGET) - F.col("_mu")) ** 2)
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(log_err * log_err)).alias("rmsle"),
        F.when(total == 0, F.lit(None)).otherwise(1 - F.sum(err * err) / total).alias("r2"),
    )


LOAD_BIKE_HOURS_SQL = f"""
SELECT DISTINCT instant, station_id::BIGINT AS station_id,
       {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in BIKE_FEATURES)}, CAST(cnt AS DOUBLE) AS cnt
FROM bike_hours
"""

BIKE_REGRESSION_REPORT_SQL = f"""
WITH b AS ({LOAD_BIKE_HOURS_SQL}),
m AS (SELECT hr, workingday, avg(cnt) AS p FROM b GROUP BY hr, workingday),
mu AS (SELECT avg(cnt) AS mu FROM b),
j AS (SELECT b.cnt, m.p FROM b JOIN m USING (hr, workingday))
SELECT count(*)::BIGINT AS rows, avg(abs(p - cnt)) AS mae, sqrt(avg((p - cnt) * (p - cnt))) AS rmse,
       sqrt(avg((ln(1 + p) - ln(1 + cnt)) * (ln(1 + p) - ln(1 + cnt)))) AS rmsle,
       CASE WHEN sum((cnt - mu) * (cnt - mu)) = 0 THEN NULL
            ELSE 1 - sum((cnt - p) * (cnt - p)) / sum((cnt - mu) * (cnt - mu)) END AS r2
FROM j CROSS JOIN mu
"""

