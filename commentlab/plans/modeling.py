"""Text classifiers: hashed word counts into logistic regression or a random forest.

Design for large inputs:

* For tuning, each row is tokenized and hashed once, to every width that the
  settings ask for, and only these counts are cached. Fits of all models read
  them; no text is touched again.
* The class dictionary is fitted once on all prepared rows, so a class that is
  missing from a fold or from the test side never aborts a fit.
* The train/test split and the folds come from hashes of the comment id, so
  all models share one split and copies of a comment never straddle it.
* A forest keeps four bytes per row and bucket, far more than the text takes.
  Rows are therefore spread by their number, not by the size of their files.
* Training is Spark ML's distributed L-BFGS and tree learner; only model
  coefficients, class names and tuning scores reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (HashingTF, SQLTransformer, StopWordsRemover, StringIndexer, StringIndexerModel,
                                Tokenizer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from commentlab.operators import metrics
from commentlab.operators.sampling import assign_folds, split_by_key
from commentlab.operators.text import hashed_counts, stop_free_tokens

LR_NUM_FEATURES = [10, 100, 1000]
LR_REG_PARAMS = [0.1, 0.01]
RF_NUM_FEATURES = [10, 100, 1000]
MAX_ITER = 10
NUM_TREES = 10
MAX_DEPTH = 5
SEED = 42
#: Most rows of one partition; a forest's task then reads about 400 MB at 1000 buckets.
ROWS_PER_PARTITION = 100_000

INDEX_COL = "label_idx"


def logistic_regression(reg_param: float = 0.01, max_iter: int = MAX_ITER) -> LogisticRegression:
    """L2-regularized logistic regression; binomial for 2 classes, softmax otherwise."""
    return LogisticRegression(featuresCol="features", labelCol=INDEX_COL, maxIter=max_iter,
                              regParam=reg_param, elasticNetParam=0.0)


def random_forest(seed: int = SEED, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                  feature_subset: str = "auto") -> RandomForestClassifier:
    """Random forest: Gini, 32 bins, bootstrap, fixed seed; square-root feature subsets by default."""
    return RandomForestClassifier(featuresCol="features", labelCol=INDEX_COL, numTrees=num_trees,
                                  maxDepth=max_depth, maxBins=32, impurity="gini",
                                  featureSubsetStrategy=feature_subset, bootstrap=True, seed=seed)


def learner(kind: str, **params):
    if kind == "lr":
        return logistic_regression(**params)
    if kind == "rf":
        return random_forest(**params)
    raise ValueError(f"unknown learner {kind!r}; use 'lr' or 'rf'")


def label_dictionary(df: DataFrame, label_col: str) -> StringIndexerModel:
    """Classes numbered by descending frequency (ties by name), fitted once on ``df``."""
    return StringIndexer(inputCol=label_col, outputCol=INDEX_COL, stringOrderType="frequencyDesc").fit(df)


def spread_rows(rows: DataFrame) -> DataFrame:
    """The rows, dealt evenly to more partitions if one holds more than ``ROWS_PER_PARTITION``."""
    parts = rows.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
    found = parts.agg(F.sum("n").alias("n"), F.max("n").alias("largest"), F.count("n").alias("parts")).first()
    if (found["largest"] or 0) <= ROWS_PER_PARTITION:
        return rows
    return rows.repartition(max(found["parts"], -(-found["n"] // ROWS_PER_PARTITION)))


def modelling_table(rows: DataFrame, key_col: str = "id", text_col: str = "comment_text",
                    test_fraction: float = 0.2, k: int = 3, persist: bool = True) -> DataFrame:
    """Rows with stop-word-free tokens, a train/test side and a fold.

    Persisted (memory, spilling to disk) when it feeds many fits, as in tuning;
    a single fit needs no copy, since the learners cache their own training
    instances.
    """
    table = stop_free_tokens(spread_rows(rows), text_col)
    table = assign_folds(split_by_key(table, key_col, test_fraction), key_col, k)
    return table.persist(StorageLevel.MEMORY_AND_DISK) if persist else table


def features_col(num_features: int) -> str:
    return f"features_{num_features}"


def tuning_table(rows: DataFrame, key_col: str = "id", text_col: str = "comment_text",
                 num_features: list[int] = LR_NUM_FEATURES) -> DataFrame:
    """Rows with their hashed counts at every width, a train/test side and a fold; persisted without text or tokens."""
    table = modelling_table(rows, key_col, text_col, persist=False)
    for n in num_features:
        table = hashed_counts(table, output_col=features_col(n), num_features=n)
    return table.drop("stop_free", text_col).persist(StorageLevel.MEMORY_AND_DISK)


def class_name(index_col: str, classes: list[str]):
    """Map a class index column back to its name."""
    return F.element_at(F.array(*[F.lit(c) for c in classes]), F.col(index_col).cast("int") + 1)


def probability_of(index: int, prob_col: str = "probability"):
    return vector_to_array(F.col(prob_col))[index]


def fit_classifier(train: DataFrame, kind: str, num_features: int = 1000, **params) -> PipelineModel:
    """Hashing stage plus classifier, fitted on rows that already carry ``stop_free`` tokens."""
    pipe = Pipeline(stages=[HashingTF(inputCol="stop_free", outputCol="features", numFeatures=num_features),
                            learner(kind, **params)])
    return pipe.fit(train)


def text_pipeline(kind: str, num_features: int = 1000, text_col: str = "comment_text", **params) -> Pipeline:
    """The full estimator from raw text: tokenizer, stop words, hashing, classifier."""
    return Pipeline(stages=[
        # Spark's own lower() does not depend on the JVM's locale; the tokenizer's does.
        SQLTransformer(statement=f"SELECT *, lower({text_col}) AS _lowered FROM __THIS__"),
        Tokenizer(inputCol="_lowered", outputCol="_words"),
        StopWordsRemover(inputCol="_words", outputCol="stop_free", locale="en_US"),
        HashingTF(inputCol="stop_free", outputCol="features", numFeatures=num_features),
        learner(kind, **params),
    ])


@dataclass
class ExperimentResult:
    """Outcome of one tuned experiment."""

    name: str
    classes: list[str]
    metrics: DataFrame
    cells: DataFrame
    grid_scores: DataFrame
    best_num_features: int
    best_reg_param: float | None
    predictions: DataFrame = field(repr=False)


def run_together(spark: SparkSession, tasks: list[Callable], at_once: int) -> list:
    """Results of the tasks, up to ``at_once`` of them running in threads.

    Spark keeps a thread's job settings in an object that a finishing job also
    clears, so every task gets a copy of its own.
    """
    with ThreadPool(max(1, at_once)) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(spark)(task) for task in tasks], chunksize=1)


def tuning_settings(kind: str, num_features: list[int] | None = None,
                    reg_params: list[float] | None = None) -> list[tuple[int, float | None]]:
    """(width, regularization) of every setting to try; forests have no regularization."""
    widths = num_features or (LR_NUM_FEATURES if kind == "lr" else RF_NUM_FEATURES)
    return [(n, r) for n in widths for r in ((reg_params or LR_REG_PARAMS) if kind == "lr" else [None])]


def fit_setting(train: DataFrame, kind: str, num_features: int, reg_param: float | None):
    """The learner fitted on the counts of one width."""
    params = {} if reg_param is None else {"reg_param": reg_param}
    return learner(kind, **params).setFeaturesCol(features_col(num_features)).fit(train)


def fold_scores(train: DataFrame, kind: str, settings: list[tuple[int, float | None]],
                parallelism: int | None = None) -> list[float]:
    """Mean weighted F1 of each setting over the folds, each fold scored by a model of the others."""
    spark = train.sparkSession
    evaluator = MulticlassClassificationEvaluator(labelCol=INDEX_COL, predictionCol="prediction", metricName="f1")
    folds = [r["fold"] for r in train.select("fold").distinct().sort("fold").collect()]

    def score(fold: int, setting: tuple[int, float | None]) -> float:
        model = fit_setting(train.filter(F.col("fold") != fold), kind, *setting)
        return evaluator.evaluate(model.transform(train.filter(F.col("fold") == fold)))

    at_once = parallelism or min(len(settings), spark.sparkContext.defaultParallelism)
    found = run_together(spark, [partial(score, f, s) for f in folds for s in settings], at_once)
    return [sum(found[k::len(settings)]) / len(folds) for k in range(len(settings))]


def run_experiment(table: DataFrame, label_col: str, kind: str, name: str, *,
                   num_features=None, reg_params=None, parallelism: int | None = None,
                   dictionary: StringIndexerModel | None = None,
                   keep: list[str] | None = None) -> ExperimentResult:
    """Tune by k-fold cross-validation on weighted F1, refit on all training rows, test.

    ``table`` comes from ``tuning_table``: it holds hashed counts, ``split``
    and ``fold`` columns plus the label column. ``keep`` names extra columns
    carried into the predictions.
    """
    spark = table.sparkSession
    settings = tuning_settings(kind, num_features, reg_params)
    dictionary = dictionary or label_dictionary(table, label_col)
    classes = list(dictionary.labels)
    indexed = dictionary.transform(table)
    train = indexed.filter(F.col("split") == "train")
    test = indexed.filter(F.col("split") == "test")

    means = fold_scores(train, kind, settings, parallelism)
    scores = [(*setting, mean) for setting, mean in zip(settings, means)]
    best = max(range(len(scores)), key=lambda i: (scores[i][2], -i))
    grid_scores = spark.createDataFrame(scores, "num_features int, reg_param double, mean_f1 double")

    scored = fit_setting(train, kind, *settings[best]).transform(test)
    predictions = scored.select(
        "id", *(keep or []), class_name(INDEX_COL, classes).alias("label"),
        class_name("prediction", classes).alias("prediction"),
        F.array_max(vector_to_array(F.col("probability"))).alias("p_prediction"))
    # Cells and the metric row are a few rows; they are cached right away so the
    # caller can release the modelling table.
    cells = metrics.confusion_cells(predictions, classes=classes).persist()
    cells.count()
    summary = metrics.weighted_metrics(cells).select(
        F.lit(name).alias("model"), F.lit(len(classes)).cast("int").alias("num_classes"),
        F.col("n").alias("n_test"), "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
        F.lit(scores[best][0]).cast("int").alias("best_num_features"),
        F.lit(scores[best][1]).cast("double").alias("best_reg_param")).persist()
    summary.count()
    return ExperimentResult(name=name, classes=classes, metrics=summary, cells=cells, grid_scores=grid_scores,
                            best_num_features=scores[best][0], best_reg_param=scores[best][1],
                            predictions=predictions)


def grid_search(table: DataFrame, label_col: str, kind: str = "lr", num_features=None, reg_params=None,
                parallelism: int | None = None) -> DataFrame:
    """Mean weighted F1 over the folds for every setting, on the training side only."""
    settings = tuning_settings(kind, num_features, reg_params)
    train = label_dictionary(table, label_col).transform(table).filter(F.col("split") == "train")
    means = fold_scores(train, kind, settings, parallelism)
    table.unpersist()
    return table.sparkSession.createDataFrame(
        [(*setting, mean) for setting, mean in zip(settings, means)], "num_features int, reg_param double, mean_f1 double")


def best_setting(grid_scores: DataFrame) -> DataFrame:
    """The setting with the greatest mean F1; ties go to the first setting in grid order.

    ``grid_scores`` holds one row per setting (a handful), so this runs on a
    single small partition.
    """
    from pyspark.sql import Window
    order = F.array_position(F.array(*[F.lit(n) for n in LR_NUM_FEATURES]), F.col("num_features")) * 10 \
        + F.coalesce(F.array_position(F.array(*[F.lit(r) for r in LR_REG_PARAMS]), F.col("reg_param")), F.lit(0))
    w = Window.orderBy(F.col("mean_f1").desc(), order.asc())
    return grid_scores.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
