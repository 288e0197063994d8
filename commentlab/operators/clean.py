"""Cleaning: keep rows fit for labelling, list the rejects, fill missing text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlab.functions.columns import id_is_valid, valid_comment


def filter_valid(df: DataFrame, text_col: str = "comment_text", target_col: str = "target",
                 id_col: str = "id") -> DataFrame:
    """Rows with text and target present and an id whose text starts with a digit.

    Repeated rows and ids are kept; empty text and NaN targets pass.
    """
    return df.filter(valid_comment(df, text_col, target_col, id_col))


def rejection_reason(df: DataFrame, text_col: str = "comment_text", target_col: str = "target",
                     id_col: str = "id"):
    """The first failed check of a row ('bad_id', 'null_text', 'null_target'), NULL if none."""
    return (F.when(~F.coalesce(id_is_valid(df, id_col), F.lit(False)), F.lit("bad_id"))
            .when(F.col(text_col).isNull(), F.lit("null_text"))
            .when(F.col(target_col).isNull(), F.lit("null_target")))


def quarantine_invalid(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows ``filter_valid`` rejects, each with its first failing reason.

    Together with ``filter_valid`` this partitions the input: every row lands
    in exactly one of the two outputs.
    """
    keep = keep or ["id"]
    reason = rejection_reason(df)
    return df.select(*keep, reason.alias("reason")).filter(F.col("reason").isNotNull())


def fill_missing_strings(df: DataFrame, value: str = "0.0") -> DataFrame:
    """Replace NULL in string columns with ``value``; other types keep their NULLs."""
    return df.na.fill(value)
