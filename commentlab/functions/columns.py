"""Column names of the comment table and the label expressions built on them.

All expressions here are built-in Spark SQL functions, so they run inside
whole-stage code generation and can be pushed into scans where possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

# The five toxicity-type score columns, in the order the labelling job lists them.
TYPE_COLUMNS = ["severe_toxicity", "threat", "obscene", "insult", "identity_attack"]

# The thirteen identity columns that become topic classes, in the job's order.
TOPIC_COLUMNS = ["asian", "buddhist", "transgender", "bisexual", "black", "male", "female",
                 "jewish", "latino", "white", "christian", "muslim", "atheist"]

# All 24 identity columns of the comment table, in table order.
ALL_IDENTITY_COLUMNS = [
    "asian", "atheist", "bisexual", "black", "buddhist", "christian", "female", "heterosexual",
    "hindu", "homosexual_gay_or_lesbian", "intellectual_or_learning_disability", "jewish",
    "latino", "male", "muslim", "other_disability", "other_gender", "other_race_or_ethnicity",
    "other_religion", "other_sexual_orientation", "physical_disability",
    "psychiatric_or_mental_illness", "transgender", "white",
]

# Class name used when no score column wins.
FALLBACK_CLASS = "NotApplicable"

# The 21 columns the labelling job needs: key, target, text, 5 type scores, 13 identities.
REQUIRED_COLUMNS = (["id", "target", "comment_text",
                     "severe_toxicity", "obscene", "identity_attack", "insult", "threat"]
                    + TOPIC_COLUMNS)

TOXIC_THRESHOLD = 0.5


def id_is_valid(df: DataFrame, id_col: str = "id") -> Column:
    """True when the id's decimal text starts with a digit.

    For an integral id this is ``id >= 0``, which Parquet can push into the
    scan; for a string id it is the ``^[0-9]`` pattern on the raw text.
    """
    dtype = df.schema[id_col].dataType
    if isinstance(dtype, IntegralType):
        return F.col(id_col) >= 0
    return F.col(id_col).cast("string").rlike("^[0-9]")


def valid_comment(df: DataFrame, text_col: str = "comment_text", target_col: str = "target",
                  id_col: str = "id") -> Column:
    """Rows fit for labelling: text and target present, id starting with a digit."""
    return (F.col(text_col).isNotNull() & F.col(target_col).isNotNull()
            & id_is_valid(df, id_col))


def binarize(score: Column | str, threshold: float = TOXIC_THRESHOLD) -> Column:
    """0 below the threshold, otherwise 1: the threshold itself, NaN, NULL and text that is no number give 1."""
    score = F.col(score) if isinstance(score, str) else score
    return F.when(score.try_cast("double") < F.lit(threshold), F.lit(0)).otherwise(F.lit(1)).cast("int")


def is_toxic(score: Column | str, threshold: float = TOXIC_THRESHOLD) -> Column:
    """True for a toxic score: at least the threshold, or NaN. NULL gives NULL."""
    score = F.col(score) if isinstance(score, str) else score
    return (score >= F.lit(threshold)) | F.isnan(score)


def at_least(score: Column | str, threshold: float) -> Column:
    """True when a number is at least the threshold; NULL and NaN are False."""
    score = F.col(score) if isinstance(score, str) else score
    return F.coalesce((score >= F.lit(threshold)) & ~F.isnan(score), F.lit(False))


def argmax_label(columns: list[str], fallback: str = FALLBACK_CLASS, *,
                 null_as_zero: bool = True, require_positive: bool = False,
                 source: dict[str, Column] | None = None) -> Column:
    """Name of the greatest-scoring column of each row.

    Default rules: each candidate is ``(score, name)`` plus ``(0.0, fallback)``;
    candidates compare by score, then by name in byte order, so ties go to the
    greatest name and NaN beats every number. NULL scores count as 0.0 unless
    ``null_as_zero`` is False, in which case they never win. Text that is no
    number counts as NULL.

    With ``require_positive`` NULL and NaN count as 0.0 and the fallback is
    returned unless some score exceeds zero.
    """
    source = source or {}

    def score(name: str) -> Column:
        return source.get(name, F.col(name)).try_cast("double")

    if require_positive:
        cands = [F.struct(F.when(F.isnan(score(c)), F.lit(0.0))
                          .otherwise(F.coalesce(score(c), F.lit(0.0))).alias("value"),
                          F.lit(c).alias("key")) for c in columns]
        best = F.greatest(*cands)
        return F.when(best["value"] > 0, best["key"]).otherwise(F.lit(fallback))
    cands = [F.struct((F.coalesce(score(c), F.lit(0.0)) if null_as_zero else score(c)).alias("value"),
                      F.lit(c).alias("key")) for c in columns]
    cands.append(F.struct(F.lit(0.0).alias("value"), F.lit(fallback).alias("key")))
    return F.greatest(*cands)["key"]


def type_label(**kwargs) -> Column:
    """Toxicity type: the argmax over the five type scores."""
    return argmax_label(TYPE_COLUMNS, **kwargs)


def topic_label(**kwargs) -> Column:
    """Identity topic: the argmax over the thirteen topic identities."""
    return argmax_label(TOPIC_COLUMNS, **kwargs)


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_timestamp(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_timestamp(ts) / F.lit(3600)) * F.lit(3600))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC month holding a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_timestamp(ts) / F.lit(86400)).cast("int")), "month")


def mentioned(identities: list[str]) -> Column:
    """The identity columns whose score is at least 0.5; NULL and NaN scores don't count."""
    return F.array_compact(F.array(*[
        F.when((F.col(c) >= 0.5) & ~F.isnan(c), F.lit(c)) for c in identities]))
