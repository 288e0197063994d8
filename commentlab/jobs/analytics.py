"""Jobs: moderation analytics over annotated comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlab.plans import analytics
from commentlab.sources.tables import PUBLICATIONS, comment_rows, read_table


def toxicity_rate_by_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and toxic share per publication."""
    return analytics.toxicity_rate_by_publication(comment_rows(spark, data_dir),
                                                  read_table(spark, data_dir, PUBLICATIONS))


def toxicity_rate_by_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, toxic share and mean score per article."""
    return analytics.toxicity_rate_by_article(comment_rows(spark, data_dir))


def daily_toxicity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and toxic comments per posting day."""
    return analytics.daily_toxicity_trend(comment_rows(spark, data_dir))


def identity_toxicity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and toxic share for each of the 24 identities."""
    return analytics.identity_toxicity_rates(comment_rows(spark, data_dir))


def toxic_term_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 tokens most over-represented in toxic comments."""
    return analytics.toxic_term_lift(comment_rows(spark, data_dir))


def approx_target_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the score per publication."""
    return analytics.target_quantiles(comment_rows(spark, data_dir))


def publication_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and toxic comments per publication and posting day."""
    return analytics.publication_daily_trend(comment_rows(spark, data_dir))


def reply_toxicity_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxic share of the replies to toxic and to harmless comments, per publication."""
    return analytics.reply_toxicity_by_parent(comment_rows(spark, data_dir))
