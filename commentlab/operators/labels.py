"""Label derivation: toxic or not, toxicity type, identity topic, class dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlab.functions.columns import binarize, topic_label, type_label


def with_labels(df: DataFrame, *, target_col: str = "target", null_as_zero: bool = True,
                require_positive: bool = False, binary_col: str = "target_label") -> DataFrame:
    """Add ``target_label`` (0/1), ``toxicity_type`` and ``toxicity_topic`` in one projection."""
    opts = {"null_as_zero": null_as_zero, "require_positive": require_positive}
    return df.withColumns({
        binary_col: binarize(target_col),
        "toxicity_type": type_label(**opts),
        "toxicity_topic": topic_label(**opts),
    })


def label_crosstab(labelled: DataFrame) -> DataFrame:
    """Row count per combination of the three labels (at most 2 x 6 x 14 groups)."""
    return (labelled.groupBy("target_label", "toxicity_type", "toxicity_topic")
            .agg(F.count(F.lit(1)).alias("n")))


def index_labels(labelled: DataFrame) -> DataFrame:
    """Class dictionaries of the three labels, numbered by descending frequency.

    One pass builds the small crosstab; the per-kind counts and the numbering
    then run on at most a few hundred rows. Equal counts are numbered by class
    name ascending, the order Spark's ``StringIndexer`` uses.
    """
    cross = label_crosstab(labelled)
    kinds = F.explode(F.array(
        F.struct(F.lit("target").alias("label_kind"), F.col("target_label").cast("string").alias("class")),
        F.struct(F.lit("type").alias("label_kind"), F.col("toxicity_type").alias("class")),
        F.struct(F.lit("topic").alias("label_kind"), F.col("toxicity_topic").alias("class")),
    ))
    counts = (cross.select(kinds.alias("k"), "n").select("k.*", "n")
              .groupBy("label_kind", "class").agg(F.sum("n").cast("bigint").alias("n")))
    order = Window.partitionBy("label_kind").orderBy(F.col("n").desc(), F.col("class").asc())
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))
