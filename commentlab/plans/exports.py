"""Labels straight from raw CSV exports, whose score columns can hold junk text.

A score has three states. An absent one counts as 0.0; junk such as ``n/a`` is
no number, so it makes a target toxic and never wins a label; anything else is
compared as the number it is, NaN above all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlab.functions.columns import TOPIC_COLUMNS, TYPE_COLUMNS, binarize, topic_label, type_label
from commentlab.sources import csv_lines
from commentlab.sources.csv_types import NUMBER


def _value(name: str) -> Column:
    at = F.array_position("columns", name).cast("int")
    return F.when(at > 0, F.try_element_at("values", F.greatest(at, F.lit(1))))


def number_or_null(value: Column) -> Column:
    """The number a value spells, blanks around it aside; NULL for absent values and junk."""
    # The cast itself ignores blanks at both ends.
    return F.when(value.rlike(rf"^\s*{NUMBER[1:-1]}\s*$"), value.try_cast("double"))


def score(value: Column) -> Column:
    """0.0 for an absent value, negative infinity for junk, else the number."""
    return F.when(value.isNull(), F.lit(0.0)).otherwise(F.coalesce(number_or_null(value), F.lit(float("-inf"))))


def label_exports(lines: DataFrame, cache: list | None = None) -> tuple[DataFrame, DataFrame]:
    """(labelled records, malformed records) of export lines.

    Labelled are the records with a text, a target and an id that begins with a
    digit. No value rejects a record; only an open quote or a wrong field count
    does. Text and id keep their exact characters. ``cache`` is for
    ``csv_lines.record_values``.
    """
    records, bad = csv_lines.record_values(lines, cache=cache)
    scores = [*TYPE_COLUMNS, *TOPIC_COLUMNS]
    values = records.select("file_name", "line_no", *(_value(c).alias(c) for c in ("id", "target", "comment_text")),
                            *(score(_value(c)).alias(c) for c in scores))
    usable = values.filter(F.col("comment_text").isNotNull() & F.col("target").isNotNull() & F.col("id").rlike("^[0-9]"))
    return usable.select("file_name", "line_no", "id", binarize(number_or_null(F.col("target"))).alias("target"),
                         "comment_text", type_label().alias("toxicity_type"), topic_label().alias("toxicity_topic")), bad
