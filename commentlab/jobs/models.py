"""Jobs: single model fits, tuning, experiments, the full model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions.columns import ALL_IDENTITY_COLUMNS, binarize, mentioned, topic_label, type_label
from commentlab.operators import clean
from commentlab.plans import comparison, modeling, prepare
from commentlab.sources.tables import comment_rows


def _valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean.filter_valid(comment_rows(spark, data_dir))
    return rows.select("id", "comment_text", binarize("target").alias("target_label"),
                       type_label().alias("toxicity_type"), topic_label().alias("toxicity_topic"))


def _binary(spark: SparkSession, data_dir: str, kind: str, **params) -> DataFrame:
    # The learners pass over the training rows several times (split finding,
    # iterations), so the tokenized table is cached for the fit and released after.
    table = modeling.modelling_table(_valid_rows(spark, data_dir))
    labelled = table.withColumn(modeling.INDEX_COL, F.col("target_label").cast("double"))
    model = modeling.fit_classifier(labelled.filter("split = 'train'"), kind, 1000, **params)
    table.unpersist()
    scored = model.transform(labelled.filter("split = 'test'"))
    p = modeling.probability_of(1)
    return scored.select("id", F.col("target_label").alias("label"), p.alias("p_toxic"),
                         (p > 0.5).cast("int").alias("prediction"))


def _multiclass(spark: SparkSession, data_dir: str, label_col: str, kind: str, **params) -> DataFrame:
    table = modeling.modelling_table(_valid_rows(spark, data_dir))
    dictionary = modeling.label_dictionary(table, label_col)
    indexed = dictionary.transform(table)
    model = modeling.fit_classifier(indexed.filter("split = 'train'"), kind, 1000, **params)
    table.unpersist()
    scored = model.transform(indexed.filter("split = 'test'"))
    classes = list(dictionary.labels)
    from pyspark.ml.functions import vector_to_array
    return scored.select("id", F.col(label_col).alias("label"),
                         modeling.class_name("prediction", classes).alias("prediction"),
                         F.array_max(vector_to_array("probability")).alias("p_prediction"))


def logreg_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial LR (reg 0.01, 10 iterations) on 1000 hashed buckets; test rows scored."""
    return _binary(spark, data_dir, "lr", reg_param=0.01)


def logreg_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax LR predicting the toxicity type; test rows scored."""
    return _multiclass(spark, data_dir, "toxicity_type", "lr", reg_param=0.01)


def forest_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-tree random forest for toxic or not; test rows scored."""
    return _binary(spark, data_dir, "rf")


def forest_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-tree random forest predicting the identity topic; test rows scored."""
    return _multiclass(spark, data_dir, "toxicity_topic", "rf")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold weighted F1 of each LR setting for toxic or not."""
    return modeling.grid_search(modeling.tuning_table(_valid_rows(spark, data_dir)), "target_label", "lr")


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning LR setting of the grid search."""
    return modeling.best_setting(grid_search(spark, data_dir))


def _experiment(spark: SparkSession, data_dir: str, label: str, kind: str) -> DataFrame:
    prepared = prepare.prepare_comments(comment_rows(spark, data_dir))
    table = modeling.tuning_table(prepared)
    name = comparison.MODEL_NAMES[(kind, label)]
    result = modeling.run_experiment(table, comparison.LABEL_COLUMNS[label], kind, name)
    table.unpersist()
    return result.metrics


def experiment_lr_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned LR for toxic or not, held-out metrics."""
    return _experiment(spark, data_dir, "target", "lr")


def experiment_lr_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned softmax LR for the toxicity type, held-out metrics."""
    return _experiment(spark, data_dir, "type", "lr")


def experiment_lr_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned softmax LR for the identity topic, held-out metrics."""
    return _experiment(spark, data_dir, "topic", "lr")


def experiment_rf_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned random forest for toxic or not, held-out metrics."""
    return _experiment(spark, data_dir, "target", "rf")


def experiment_rf_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned random forest for the toxicity type, held-out metrics."""
    return _experiment(spark, data_dir, "type", "rf")


def experiment_rf_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned random forest for the identity topic, held-out metrics."""
    return _experiment(spark, data_dir, "topic", "rf")


def compare_models(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All six tuned models on one shared split; writes the text report, returns the metrics."""
    from commentlab.sources.tables import table_path
    return comparison.compare_models(spark, table_path(data_dir, "comment_rows"), output_dir).metrics


def metrics_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and error rates of the tuned toxic-or-not LR per identity topic."""
    prepared = prepare.prepare_comments(comment_rows(spark, data_dir))
    table = modeling.tuning_table(prepared)
    result = modeling.run_experiment(table, "target", "lr", "LR_target", keep=["toxicity_topic"])
    rates = comparison.error_rates_by_group(result.predictions, "toxicity_topic").persist()
    rates.count()
    table.unpersist()
    return rates


def identity_false_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias audit of the tuned toxic-or-not LR: wrongly flagged test rows per mentioned identity."""
    prepared = prepare.prepare_comments(comment_rows(spark, data_dir),
                                        keep={"mentions": mentioned(ALL_IDENTITY_COLUMNS)})
    table = modeling.tuning_table(prepared)
    result = modeling.run_experiment(table, "target", "lr", "LR_target", keep=["mentions"])
    rates = comparison.false_positives_by_mention(result.predictions, ALL_IDENTITY_COLUMNS).persist()
    rates.count()
    table.unpersist()
    return rates
