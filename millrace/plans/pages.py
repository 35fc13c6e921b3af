"""Web-page jobs: the numeric page table, single-feature AUC screening, and the
evergreen classifiers (tree, forest) with hold-out and k-fold tuning.

Raw feature columns are text with ``?`` for missing.  The model pipeline is
all ``pyspark.ml`` stages, so it is saved and reloaded as one
``PipelineModel``: category index by frequency (learnt on training rows,
unseen categories get their own index), one-hot with the last slot dropped,
the 22 numeric features (nulls as 0), then the classifier.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ranking import ordered_running_sum
from millrace.operators.splits import assign_split
from millrace.session import run_dir
from millrace.sources.tables import read_table

# The 22 numeric page features, in the order the page table stores them.
PAGE_FEATURES = [
    "alchemy_category_score", "avglinksize", "commonlinkratio_1", "commonlinkratio_2",
    "commonlinkratio_3", "commonlinkratio_4", "compression_ratio", "embed_ratio", "framebased",
    "frameTagRatio", "hasDomainLink", "html_ratio", "image_ratio", "is_news", "lengthyLinkDomain",
    "linkwordscore", "news_front_page", "non_markup_alphanum_characters", "numberOfLinks",
    "numwords_in_url", "parametrizedLinkRatio", "spelling_errors_ratio",
]
MISSING = "?"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
SEED = 42

# Decision-tree settings searched by the tuning jobs, in grid order.
TREE_GRID = [(imp, depth, bins) for imp in ("gini", "entropy") for depth in (5, 10, 20) for bins in (8, 16, 32)]


def numeric_pages(pages: DataFrame) -> DataFrame:
    """``?`` becomes 0 and every feature and the label become doubles (null if not a finite decimal number)."""

    def num(c: str):
        text = F.col(c).cast("string")
        return F.when(text == MISSING, F.lit(0.0)).when(text.rlike(DECIMAL_TEXT), text.try_cast("double")).alias(c)

    return pages.select("urlid", "url", "alchemy_category", *[num(c) for c in PAGE_FEATURES], num("label"))


def load_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled page table with numeric features."""
    return numeric_pages(read_table(spark, data_dir, "web_pages"))


def feature_auc(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """AUC of each feature used alone as a score, ties counting one half.

    Per feature and distinct value: positive and negative counts; then the
    running count of negatives below each value (distributed running sum per
    feature).  AUC = sum over values of pos * (neg below + neg / 2) / (P * N).
    """
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in features])
        ).alias("c"),
        F.col(label).alias("_y"),
    ).select("c.feature", "c.v", "_y")
    cells = cells.where(F.col("v").isNotNull() & F.col("_y").isNotNull())
    positive = F.col("_y") == 1.0
    counts = cells.groupBy("feature", "v").agg(
        F.sum(F.when(positive, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(positive, 0).otherwise(1)).cast("bigint").alias("neg"),
    )
    running = ordered_running_sum(counts, [F.col("v").asc()], "neg", "_upto", partition_by=["feature"])
    per = running.groupBy("feature").agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (F.col("_upto") - F.col("neg") * 0.5)).alias("_s"),
    )
    listed = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = listed.join(per, "feature", "left")
    return out.select(
        "feature",
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_s") / (F.col("positives") * F.col("negatives")))
        .alias("auc"),
    )


def page_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each numeric page feature by the AUC it gives alone."""
    return feature_auc(load_web_pages(spark, data_dir), PAGE_FEATURES, "label")


def split_pages(pages: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """70/30 train/test split fixed by the seed and the page id."""
    tagged = assign_split(pages, ["urlid"], [0.7, 0.3], seed, "_part")
    return tagged.where(F.col("_part") == 0).drop("_part"), tagged.where(F.col("_part") == 1).drop("_part")


def feature_stages(categories: int) -> list:
    """Index, one-hot (k-1 slots for k training categories), fill numeric nulls, assemble."""
    fill = SQLTransformer(
        statement="SELECT *, "
        + ", ".join(f"coalesce(`{c}`, 0D) AS `_f_{c}`" for c in PAGE_FEATURES)
        + " FROM __THIS__"
    )
    return [
        StringIndexer(
            inputCol="alchemy_category", outputCol="_cat_index", handleInvalid="keep", stringOrderType="frequencyDesc"
        ),
        OneHotEncoder(inputCol="_cat_index", outputCol="_cat_full", dropLast=False, handleInvalid="keep"),
        VectorSlicer(inputCol="_cat_full", outputCol="_cat", indices=list(range(max(categories - 1, 0)))),
        fill,
        VectorAssembler(inputCols=["_cat"] + [f"_f_{c}" for c in PAGE_FEATURES], outputCol="features"),
    ]


def _categories(train: DataFrame) -> int:
    return train.select("alchemy_category").distinct().count()


def tree_pipeline(train: DataFrame, impurity: str = "gini", depth: int = 5, bins: int = 32) -> Pipeline:
    tree = DecisionTreeClassifier(labelCol="label", impurity=impurity, maxDepth=depth, maxBins=bins, seed=SEED)
    return Pipeline(stages=feature_stages(_categories(train)) + [tree])


def scored_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(
        "urlid", "label", "prediction", vector_to_array("probability")[1].alias("probability"), "rawPrediction"
    )


def auc_of(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability", metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored.select("label", "probability")))


def _labelled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_web_pages(spark, data_dir).where(F.col("label").isNotNull())


def _write_report(spark: SparkSession, out: str, rows: list[tuple[str, float]]) -> None:
    spark.createDataFrame(rows, "metric string, value double").write.mode("overwrite").parquet(f"{out}/report")


def page_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the page tree pipeline; score the test pages with the reloaded model."""
    train, test = split_pages(_labelled_pages(spark, data_dir))
    out = run_dir(spark, "page_tree")
    tree_pipeline(train).fit(train).write().overwrite().save(f"{out}/model")
    reloaded = PipelineModel.load(f"{out}/model")
    scored = scored_rows(reloaded, test)
    scored.drop("rawPrediction").write.mode("overwrite").parquet(f"{out}/scored")
    result = spark.read.parquet(f"{out}/scored")
    _write_report(spark, out, [("test_auc", auc_of(result))])
    return result


def page_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (10 trees, depth 5, 32 bins, gini) on the page features; scores of test pages."""
    train, test = split_pages(_labelled_pages(spark, data_dir))
    forest = RandomForestClassifier(
        labelCol="label", numTrees=10, maxDepth=5, maxBins=32, impurity="gini", seed=SEED
    )
    model = Pipeline(stages=feature_stages(_categories(train)) + [forest]).fit(train)
    out = run_dir(spark, "page_forest")
    scored_rows(model, test).drop("rawPrediction").write.mode("overwrite").parquet(f"{out}/scored")
    result = spark.read.parquet(f"{out}/scored")
    _write_report(spark, out, [("test_auc", auc_of(result))])
    return result


def _grid_rows(spark: SparkSession, scores: list[float], metric: str) -> DataFrame:
    best = max(range(len(scores)), key=lambda i: (scores[i], -i)) if scores else -1
    rows = [(imp, depth, bins, float(s), i == best) for i, ((imp, depth, bins), s) in enumerate(zip(TREE_GRID, scores))]
    return spark.createDataFrame(rows, f"impurity string, max_depth int, max_bins int, {metric} double, best boolean")


def grid_scores(fit_part: DataFrame, valid: DataFrame) -> list[float]:
    """Validation AUC of each tree setting; the feature stages are fitted once, on ``fit_part`` alone."""
    stages = Pipeline(stages=feature_stages(_categories(fit_part))).fit(fit_part)
    train, rest = (stages.transform(part).select("urlid", "label", "features").persist() for part in (fit_part, valid))

    def score(setting: tuple[str, int, int]) -> float:
        impurity, depth, bins = setting
        tree = DecisionTreeClassifier(labelCol="label", impurity=impurity, maxDepth=depth, maxBins=bins, seed=SEED).fit(train)
        return auc_of(tree.transform(rest).select("label", vector_to_array("probability")[1].alias("probability")))

    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            return list(pool.map(score, TREE_GRID))
    finally:
        train.unpersist()
        rest.unpersist()


def _tuned(spark: SparkSession, job: str, train: DataFrame, test: DataFrame, scores: list[float], metric: str) -> DataFrame:
    """The scored grid; the best setting is refitted on all training pages and its test AUC written."""
    best = TREE_GRID[max(range(len(scores)), key=lambda i: (scores[i], -i))]
    final = tree_pipeline(train, *best).fit(train)
    _write_report(spark, run_dir(spark, job), [("test_auc", auc_of(scored_rows(final, test)))])
    return _grid_rows(spark, scores, metric)


def page_tree_holdout_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of the 18 tree settings on an 80/20 split of the training pages; best refit on all training."""
    train, test = split_pages(_labelled_pages(spark, data_dir))
    tagged = assign_split(train, ["urlid"], [0.8, 0.2], SEED + 1, "_part")
    scores = grid_scores(tagged.where(F.col("_part") == 0), tagged.where(F.col("_part") == 1))
    return _tuned(spark, "page_tree_holdout", train, test, scores, "auc")


def page_tree_cv_tuning(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Mean k-fold validation AUC of the 18 tree settings, feature stages sized and fitted inside each fold."""
    train, test = split_pages(_labelled_pages(spark, data_dir))
    digest = F.md5(F.concat_ws(":", F.lit(str(SEED)), F.col("urlid").cast("string")))
    share = F.conv(F.substring(digest, 9, 8), 16, 10).cast("double") / float(16**8)
    data = train.withColumn("fold", F.floor(share * folds).cast("int"))
    by_fold = [grid_scores(data.where(F.col("fold") != f), data.where(F.col("fold") == f)) for f in range(folds)]
    scores = [sum(each) / folds for each in zip(*by_fold, strict=True)]
    return _tuned(spark, "page_tree_cv", train, test, scores, "mean_auc")


_NUMERIC = ", ".join(
    f"TRY_CAST(CASE WHEN {c} = '?' THEN '0' ELSE {c} END AS DOUBLE) AS {c}" for c in PAGE_FEATURES
)

LOAD_WEB_PAGES_SQL = f"""
SELECT urlid, url, alchemy_category, {_NUMERIC}, CAST(label AS DOUBLE) AS label FROM web_pages
"""

PAGE_FEATURE_AUC_SQL = f"""
WITH p AS ({LOAD_WEB_PAGES_SQL}),
u AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS v, label FROM p WHERE {c} IS NOT NULL AND label IS NOT NULL" for c in PAGE_FEATURES)}),
c AS (SELECT feature, v, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg FROM u GROUP BY feature, v),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY v
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT feature, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY feature
"""
