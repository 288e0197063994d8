"""Jobs: validity, quarantine, missing values, labels and class dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions.columns import binarize, topic_label, type_label
from commentlab.jobs._output import output_path, written
from commentlab.operators import clean, labels
from commentlab.plans import prepare
from commentlab.sources.tables import comment_rows


def filter_valid_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments fit for labelling: text and target present, id starting with a digit."""
    return clean.filter_valid(comment_rows(spark, data_dir)).select("id", "target", "comment_text")


def quarantine_invalid_comments(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rejected comment rows with the first reason each fails, written to a quarantine table."""
    rejected = clean.quarantine_invalid(comment_rows(spark, data_dir), keep=["id"])
    return written(rejected, output_path(spark, output, "quarantine"))


def fill_missing_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL text columns replaced by "0.0"; numeric columns untouched."""
    rows = comment_rows(spark, data_dir).select("id", "comment_text", "rating", "target")
    return clean.fill_missing_strings(rows)


def binarize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxic-or-not label at 0.5 for every row with a target."""
    rows = comment_rows(spark, data_dir).filter(F.col("target").isNotNull())
    return rows.select("id", "target", binarize("target").alias("label"))


def toxicity_type_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity type of every row by the argmax rule (all-zero rows get 'threat')."""
    return comment_rows(spark, data_dir).select("id", type_label().alias("toxicity_type"))


def toxicity_topic_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity topic of every row by the argmax rule (unannotated rows get 'white')."""
    return comment_rows(spark, data_dir).select("id", topic_label().alias("toxicity_topic"))


def toxicity_type_label_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity type, NotApplicable unless some type score is above zero."""
    return comment_rows(spark, data_dir).select(
        "id", type_label(require_positive=True).alias("toxicity_type"))


def toxicity_topic_label_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity topic, NotApplicable unless some identity score is above zero."""
    return comment_rows(spark, data_dir).select(
        "id", topic_label(require_positive=True).alias("toxicity_topic"))


def _labelled_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.with_labels(clean.filter_valid(comment_rows(spark, data_dir)))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class dictionaries of the three labels over the valid rows."""
    return labels.index_labels(_labelled_valid(spark, data_dir))


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per combination of the three labels."""
    return labels.label_crosstab(_labelled_valid(spark, data_dir))


def prepare_comments(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The prepared training table (labels derived, non-toxic class halved), written as Parquet.

    Required columns are checked before any data is read.
    """
    prepared = prepare.prepare_comments(comment_rows(spark, data_dir))
    return written(prepared, output_path(spark, output, "prepared"))
