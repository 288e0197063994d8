"""Jobs: tokens, stop words, hashed counts and token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.operators import clean, text
from commentlab.sources.tables import comment_rows


def _with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_rows(spark, data_dir).select("id", "comment_text").filter(F.col("comment_text").isNotNull())


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = comment_rows(spark, data_dir).select("id", "target", "comment_text")
    return clean.filter_valid(rows)


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens split at every whitespace character."""
    return text.tokenize(_with_text(spark, data_dir)).select("id", "words")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without English stop words, order, repeats and empty tokens kept."""
    return text.stop_free_tokens(_with_text(spark, data_dir)).select("id", "stop_free")


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed token counts (1000 buckets) per valid comment id, long form."""
    return text.bucket_counts(_valid(spark, data_dir), num_features=1000)


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent stop-word-free tokens."""
    return text.token_frequency(_valid(spark, data_dir), top=100)


def approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent stop-word-free tokens, repeated rows counted."""
    return text.top_tokens(_valid(spark, data_dir), top=20)


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size of the valid comments."""
    return text.distinct_token_estimate(_valid(spark, data_dir))
