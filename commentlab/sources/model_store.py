"""Fitted models kept as numbered versions, of which readers see the last finished one.

A version counts once its marker file exists, which is made after the model is
saved in full. A run that fails before that leaves the earlier model in use.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from commentlab.sources import versioned


def promote(spark: SparkSession, model: PipelineModel, root: str) -> str:
    """Save a model as the next version below ``root`` and make it the current one; returns its path."""
    path = versioned.next_path(spark, root)
    model.write().save(f"{path}/model")
    versioned.mark_complete(spark, path)
    return f"{path}/model"


def current(spark: SparkSession, root: str) -> PipelineModel | None:
    """The model promoted last, or None."""
    versions = versioned.complete_versions(spark, root)
    return PipelineModel.load(f"{versioned.version_path(root, versions[-1])}/model") if versions else None
