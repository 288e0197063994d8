"""Classification metrics computed from confusion cells.

A set of predictions is first reduced to long-form confusion cells
``(label, prediction, n)`` by one aggregation; every metric is then derived
from those at most k x k rows. With ``n[i,j]`` rows of true class i predicted
j, ``N`` the total and ``w[i]`` the true-class share:

* precision ``p[i] = n[i,i] / sum_k n[k,i]``, recall ``r[i] = n[i,i] / sum_j n[i,j]``,
  ``f[i] = 2 p r / (p + r)``; any zero denominator gives 0;
* accuracy ``sum_i n[i,i] / N``; weighted precision, recall and F1 are
  ``sum_i w[i] * p[i]`` etc. (weighted recall always equals accuracy, and
  weighted F1 is not the harmonic mean of the other two).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlab.session import checkpoint_dir

# Words the rule-based stand-in predictor looks for.
RULE_WORDS_TOXIC = ["idiot", "moron", "stupid", "liar", "scum", "trash"]
RULE_WORDS_INSULT = ["idiot", "moron", "stupid", "liar"]


def contains_word(text: Column | str, words: list[str]) -> Column:
    """True when the lower-cased text holds one of ``words`` as a whole word.

    A word is bounded by the text's ends or by a character that is neither a
    letter nor a decimal digit.
    """
    text = F.col(text) if isinstance(text, str) else text
    pattern = r"(^|[^\p{L}\p{Nd}])(" + "|".join(words) + r")($|[^\p{L}\p{Nd}])"
    return F.lower(text).rlike(pattern)


def confusion_cells(pairs: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
                    classes: list | None = None) -> DataFrame:
    """Rows per (label, prediction), zero-filled over all classes.

    The class list is every value seen as a label or prediction, or the given
    ``classes``. The counted cells, at most k x k, are gathered into one row and
    spread over the full grid from there, so the predictions are read once.
    """
    counts = (pairs.groupBy(F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction"))
              .agg(F.count(F.lit(1)).alias("n")))
    seen = F.array_union(F.collect_set("label"), F.collect_set("prediction"))
    if classes is not None:
        seen = F.array(*[F.lit(c).cast(pairs.schema[label_col].dataType) for c in classes])
    cell = F.struct("label", "prediction")
    grid = (counts.agg(seen.alias("c"), F.map_from_entries(F.collect_list(F.struct(cell, "n"))).alias("counted"))
            .select(F.explode("c").alias("label"), "c", "counted")
            .select("label", F.explode("c").alias("prediction"), "counted"))
    return grid.select("label", "prediction",
                       F.coalesce(F.try_element_at("counted", cell), F.lit(0)).cast("bigint").alias("n"))


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_metrics(cells: DataFrame) -> DataFrame:
    """Per class: support, predicted, precision, recall and F1 (zero denominators give 0)."""
    parts = cells.select(F.explode(F.array(
        F.struct(F.col("label").alias("cls"), F.col("n").alias("sup"), F.lit(0).cast("bigint").alias("pred"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
                 .cast("bigint").alias("hit")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("sup"),
                 F.col("n").alias("pred"), F.lit(0).cast("bigint").alias("hit")),
    )).alias("p")).select("p.*")
    per = parts.groupBy("cls").agg(F.sum("sup").cast("bigint").alias("support"),
                                   F.sum("pred").cast("bigint").alias("predicted"),
                                   F.sum("hit").cast("bigint").alias("correct"))
    p = _safe_div(F.col("correct"), F.col("predicted"))
    r = _safe_div(F.col("correct"), F.col("support"))
    per = per.withColumns({"precision": p, "recall": r})
    f1 = _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return per.withColumn("f1", f1).withColumnRenamed("cls", "class")


def weighted_metrics(cells: DataFrame) -> DataFrame:
    """One row: n, accuracy, weighted precision, recall and F1."""
    per = per_class_metrics(cells)
    n = F.sum("support")
    return per.agg(
        n.cast("bigint").alias("n"),
        _safe_div(F.sum("correct"), n).alias("accuracy"),
        _safe_div(F.sum(F.col("support") * F.col("precision")), n).alias("weighted_precision"),
        _safe_div(F.sum(F.col("support") * F.col("recall")), n).alias("weighted_recall"),
        _safe_div(F.sum(F.col("support") * F.col("f1")), n).alias("weighted_f1"),
    )


def roc_auc(scored: DataFrame, label_col: str = "label", score_col: str = "score",
            partitions: int | None = None, scores_per_range: int = 1_000_000) -> DataFrame:
    """Area under the ROC curve, ties counted half, as one row ``auc``.

    Exact Mann-Whitney sum without a single-partition window: rows are reduced
    to distinct scores with positive and negative counts (map-side partial
    aggregation), range-partitioned by score into ranges of about
    ``scores_per_range`` distinct scores (sampled bounds keep them balanced
    however the scores cluster), each range gets the negatives below it from a
    window over the per-range totals, and a window inside each range supplies
    the negatives below each score. The distinct scores are computed once and
    kept while the area is computed; the result is one number.
    """
    spark = scored.sparkSession
    per_score = (scored.groupBy(F.col(score_col).cast("double").alias("s"))
                 .agg(F.sum(F.col(label_col).cast("long")).alias("pos"),
                      F.sum((1 - F.col(label_col)).cast("long")).alias("neg"))
                 .persist())
    try:
        n_scores = per_score.count()
        n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                              -(-n_scores // scores_per_range), 1)
        ranged = per_score.repartitionByRange(n, "s").withColumn("b", F.spark_partition_id())
        per_range = ranged.groupBy("b").agg(F.sum("neg").alias("bneg"), F.min("s").alias("lo"))
        # Ranges are ordered by their smallest score (range partitions hold disjoint, ordered ranges).
        offsets = per_range.select("b", F.coalesce(F.sum("bneg").over(
            Window.orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off"))
        inside = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
        ranked = ranged.withColumn("neg_in", F.coalesce(F.sum("neg").over(inside), F.lit(0))).join(offsets, "b")
        row = ranked.agg(
            F.when((F.sum("pos") > 0) & (F.sum("neg") > 0),
                   F.sum(F.col("pos") * (F.col("off") + F.col("neg_in") + 0.5 * F.col("neg")))
                   / (F.sum("pos").cast("double") * F.sum("neg"))).alias("auc")).collect()[0]
    finally:
        per_score.unpersist()
    return spark.createDataFrame([(row.auc,)], "auc double")


def threshold_curve(scored: DataFrame, label_col: str = "label", score_col: str = "score") -> DataFrame:
    """``threshold, n_flagged, n_caught, precision, recall`` for every distinct score.

    Rows are flagged when their score is at or above the threshold; recall is
    NULL without positive rows. The running totals are built like those of
    ``roc_auc``: inside score ranges, plus the totals of the ranges above.
    """
    checkpoint_dir(scored.sparkSession)
    ranged = (scored.groupBy(F.col(score_col).cast("double").alias("threshold"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label_col).cast("long")).alias("pos"))
              .repartitionByRange("threshold").withColumn("b", F.spark_partition_id()).checkpoint())
    higher = Window.orderBy(F.col("top").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = (ranged.groupBy("b").agg(F.max("threshold").alias("top"), F.sum("n").alias("n"), F.sum("pos").alias("pos"))
             .select("b", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("n_above"),
                     F.coalesce(F.sum("pos").over(higher), F.lit(0)).alias("pos_above"),
                     F.sum("pos").over(Window.partitionBy()).alias("all_pos")))
    inside = Window.partitionBy("b").orderBy(F.col("threshold").desc())
    totals = ranged.select("b", "threshold", F.sum("n").over(inside).alias("n"), F.sum("pos").over(inside).alias("pos"))
    flagged, caught = F.col("n") + F.col("n_above"), F.col("pos") + F.col("pos_above")
    return totals.join(above, "b").select(
        "threshold", flagged.alias("n_flagged"), caught.alias("n_caught"), (caught / flagged).alias("precision"),
        F.when(F.col("all_pos") > 0, caught / F.col("all_pos")).alias("recall"))
