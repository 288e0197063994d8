"""Jobs: confusion cells, metrics and the report for rule-based stand-in predictions.

The stand-in predictor flags a comment when its lower-cased text holds one of
a few insult words as a whole word. It makes the metric code checkable
without a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions.columns import binarize, type_label
from commentlab.operators import clean, metrics
from commentlab.plans import report
from commentlab.session import scratch_path
from commentlab.sources.tables import comment_rows


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.filter_valid(comment_rows(spark, data_dir))


def binary_rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, prediction) of the toxic-word rule over valid rows."""
    return _valid(spark, data_dir).select(
        binarize("target").alias("label"),
        metrics.contains_word("comment_text", metrics.RULE_WORDS_TOXIC).cast("int").alias("prediction"))


def type_rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(toxicity type, 'insult' or 'threat') of the insult-word rule over valid rows."""
    return _valid(spark, data_dir).select(
        type_label().alias("label"),
        F.when(metrics.contains_word("comment_text", metrics.RULE_WORDS_INSULT), F.lit("insult"))
        .otherwise(F.lit("threat")).alias("prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four zero-filled cells of the binary rule's predictions."""
    return metrics.confusion_cells(binary_rule_pairs(spark, data_dir), classes=[0, 1])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the binary rule."""
    return metrics.weighted_metrics(confusion_matrix(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class support, predicted count, precision, recall and F1 of the type rule."""
    cells = metrics.confusion_cells(type_rule_pairs(spark, data_dir))
    return metrics.per_class_metrics(cells).select("class", "support", "predicted", "precision", "recall", "f1")


def selection_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 of the type rule, the score used to pick tuning settings."""
    cells = metrics.confusion_cells(type_rule_pairs(spark, data_dir))
    return metrics.weighted_metrics(cells).select("weighted_f1")


def rule_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines for the two rule models."""
    binary = metrics.confusion_cells(binary_rule_pairs(spark, data_dir))
    typed = metrics.confusion_cells(type_rule_pairs(spark, data_dir))
    return report.report_lines([("Rule Model 1", binary), ("Rule Model 2", typed)])


def metrics_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Render the rule models' report, write it to a new folder, and return its lines."""
    output_dir = output_dir or scratch_path(spark, "metrics-report")
    if report.path_exists(spark, output_dir):
        raise FileExistsError(f"output folder already exists: {output_dir}")
    lines = rule_report_lines(spark, data_dir).persist()
    report.write_report(lines, output_dir)
    return lines
