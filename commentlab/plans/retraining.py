"""Retraining on revised and newly rated comments, and choosing the better model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.functions.columns import binarize
from commentlab.functions.hashing import uniform
from commentlab.operators import metrics
from commentlab.operators.sampling import SAMPLE_SALT
from commentlab.plans import scoring

TEST_SALT = "retraining-test"


@dataclass
class Retraining:
    """One row of metrics per model, and the model to use from now on."""

    metrics: DataFrame
    promoted: PipelineModel


def training_rows(comments: DataFrame, key_col: str = "id") -> DataFrame:
    """``id, comment_text, target (0/1)``: all toxic comments and half of the others, drawn by id."""
    rows = comments.filter(F.col("comment_text").isNotNull() & F.col("target").isNotNull()).select(
        key_col, "comment_text", binarize("target").alias("target"))
    return rows.filter((F.col("target") == 1) | (uniform(key_col, SAMPLE_SALT) < 0.5))


def retrain(prepared: DataFrame, revised: DataFrame, fresh: DataFrame, test_fraction: float = 0.2) -> Retraining:
    """Compare a model of the prepared table with one of the revised and freshly rated comments.

    A share of the fresh comments, drawn by id, is kept from both models and
    tests them. The one with the greater weighted F1 wins, the old one on a tie.
    """
    spark = prepared.sparkSession
    fresh = fresh.select("id", "comment_text", "target").persist()
    in_test = uniform("id", TEST_SALT) < test_fraction
    test = fresh.filter(in_test)
    known = revised.select("id", "comment_text", "target").unionByName(fresh.filter(~in_test))
    rows, models = [], {}
    for name, table in (("old", prepared.select("id", "comment_text", "target")), ("new", training_rows(known))):
        table = table.join(test.select("id"), "id", "left_anti").persist()
        models[name] = scoring.train_toxicity_model(table)
        scored = scoring.score_toxicity(models[name], test, keep=["target"]).select(
            F.col("target").alias("label"), F.col("predicted_toxic").alias("prediction"))
        found = metrics.weighted_metrics(metrics.confusion_cells(scored, classes=[0, 1])).first()
        rows.append((name, table.count(), *found))
        table.unpersist()
    fresh.unpersist()
    best = "new" if rows[1][-1] > rows[0][-1] else "old"
    report = spark.createDataFrame(
        [(*row, row[0] == best) for row in rows],
        "model string, n_train long, n_test long, accuracy double, weighted_precision double, weighted_recall double, "
        "weighted_f1 double, promoted boolean")
    return Retraining(report, models[best])
