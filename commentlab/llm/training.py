"""Labelled documents for the text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int):
    """Whether a row belongs to a fold: crc32 of its doc_id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """(text, label, weight) of about ``most_rows`` labelled documents at most, chosen by a hash of their ids.

    Up to half of the rows go to either label, so that a rare one is well
    covered; ``weight`` is the number of labelled documents that a row stands
    for. The chosen labels are few enough to be sent to every task, so the
    texts are not shuffled. NULL labels do not count; of repeated labels the
    larger one does.
    """
    rows = labels.filter(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.coalesce(*(F.when(F.col("label") == k, F.lit(min(1.0, most_rows / 2 / v))) for k, v in n.items()), F.lit(1.0))
    chosen = rows.withColumn("weight", 1 / share).filter(
        F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "label", "weight")
