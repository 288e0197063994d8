"""Preparation of the training table: clean, label, downsample.

The labelling job's first half: keep valid rows, binarize the target, name
the toxicity type and identity topic, then keep every toxic row and about half
of the non-toxic ones. All of it is one narrow projection and filter over one
scan; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlab.functions.columns import REQUIRED_COLUMNS, binarize
from commentlab.operators.clean import filter_valid
from commentlab.operators.labels import with_labels
from commentlab.operators.sampling import keep_by_position

PREPARED_COLUMNS = ["id", "target", "comment_text", "toxicity_type", "toxicity_topic"]


class MissingColumnsError(ValueError):
    """The input lacks columns the job requires."""


def check_required_columns(df: DataFrame, required: list[str] | None = None) -> None:
    """Fail before any work when required columns are missing (names compared ignoring case)."""
    required = required or REQUIRED_COLUMNS
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")


def prepare_comments(comment_rows: DataFrame, nontoxic_fraction: float = 0.5, *,
                     null_as_zero: bool = True, require_positive: bool = False,
                     downsample: bool = True, keep: dict[str, Column] | None = None) -> DataFrame:
    """Prepared rows: ``id, target (0/1), comment_text, toxicity_type, toxicity_topic``.

    Non-toxic rows are kept with probability ``nontoxic_fraction`` by a hash of
    their place in the input files, so that repeated rows are separate draws and
    a row is kept or dropped alike in batch and streaming runs and after
    restarts. ``keep`` adds columns computed from the input row.
    """
    check_required_columns(comment_rows)
    if downsample:
        comment_rows = keep_by_position(comment_rows, binarize("target"), {0: nontoxic_fraction})
    labelled = with_labels(filter_valid(comment_rows), null_as_zero=null_as_zero,
                           require_positive=require_positive).withColumns(keep or {})
    return labelled.select("id", F.col("target_label").alias("target"), "comment_text",
                           "toxicity_type", "toxicity_topic", *(keep or {}))
