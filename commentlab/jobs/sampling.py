"""Jobs: sampling, rebalancing, shuffling, splitting and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlab.functions.columns import binarize
from commentlab.operators import clean, sampling
from commentlab.sources.tables import comment_rows


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.filter_valid(comment_rows(spark, data_dir))


def bernoulli_sample_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment row kept independently with probability one half."""
    rows = comment_rows(spark, data_dir).select("id", "target", "comment_text")
    return sampling.bernoulli_sample(rows, 0.5)


def downsample_nontoxic(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid toxic rows and about half of the valid non-toxic ones."""
    rows = _valid(spark, data_dir).select("id", binarize("target").alias("label"), "comment_text")
    return sampling.downsample_class(rows, "label", {0: 0.5})


def shuffle_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows numbered 1..N in a uniformly random order."""
    rows = _valid(spark, data_dir).select("id", "comment_text")
    return sampling.shuffle_positions(rows).select("position", "id", "comment_text")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows labelled 'train' or 'test' (about 20%), all copies of an id together."""
    return sampling.split_by_key(_valid(spark, data_dir).select("id")).select("id", "split")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows dealt into 3 folds by id."""
    return sampling.assign_folds(_valid(spark, data_dir).select("id"), k=3).select("id", "fold")


def split_text_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the id-based split whose exact text also occurs on the training side."""
    rows = sampling.split_by_key(_valid(spark, data_dir).select("id", "comment_text"))
    return sampling.text_leakage(rows)
