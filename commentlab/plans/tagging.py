"""Several tags per comment: one yes-or-no model for each toxicity type and identity.

Texts are hashed once into a cached table that all models are fitted on, side
by side. New comments are hashed once as well and pass through all models in a
single projection.
"""

from __future__ import annotations

from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlab.functions.columns import TOPIC_COLUMNS, TYPE_COLUMNS
from commentlab.operators import clean
from commentlab.operators.text import hashed_counts, stop_free_tokens
from commentlab.plans import modeling

TAGS = [*TYPE_COLUMNS, *TOPIC_COLUMNS]


def applies(score: Column) -> Column:
    """1.0 when a tag's score is at least 0.5, else 0.0; NULL for a missing or NaN score."""
    return F.when(score.isNotNull() & ~F.isnan(score), (score >= 0.5).cast("double"))


def _hashed(rows: DataFrame, num_features: int) -> DataFrame:
    return hashed_counts(stop_free_tokens(rows), output_col="features", num_features=num_features).drop("stop_free", "comment_text")


def fit_tags(rows: DataFrame, tags: list[str] = TAGS, num_features: int = 1000, parallelism: int | None = None) -> dict:
    """For each tag a fitted model, or the only answer its rows give (None without any).

    A row trains the tags that it has scores for.
    """
    spark = rows.sparkSession
    valid = clean.filter_valid(rows).select("comment_text", *(applies(F.col(t).cast("double")).alias(t) for t in tags))
    table = _hashed(valid, num_features).persist(StorageLevel.MEMORY_AND_DISK)
    answers = table.agg(*(F.struct(F.min(t).alias("low"), F.max(t).alias("high")).alias(t) for t in tags)).first()
    mixed = [t for t in tags if answers[t]["low"] != answers[t]["high"]]

    def fit(tag: str):
        return modeling.logistic_regression().setLabelCol(tag).fit(table.filter(F.col(tag).isNotNull()).select("features", tag))

    models = modeling.run_together(spark, [partial(fit, t) for t in mixed], parallelism or spark.sparkContext.defaultParallelism)
    table.unpersist()
    return {t: answers[t]["low"] for t in tags} | dict(zip(mixed, models))


def tag_comments(models: dict, comments: DataFrame, num_features: int = 1000) -> DataFrame:
    """``id, tag, p_applies, applies`` for every comment and tag."""
    scored, found = _hashed(comments.select("id", "comment_text"), num_features), []
    for k, (tag, model) in enumerate(models.items()):
        p = F.lit(model).cast("double") if model is None or isinstance(model, float) else modeling.probability_of(1, f"_p{k}")
        if hasattr(model, "transform"):
            scored = model.setProbabilityCol(f"_p{k}").setRawPredictionCol("").setPredictionCol("").transform(scored)
        found.append(F.struct(F.lit(tag).alias("tag"), p.alias("p_applies")))
    return scored.select("id", F.inline(F.array(*found))).withColumn("applies", F.col("p_applies") > 0.5)
