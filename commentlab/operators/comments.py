"""One row per comment id from a table that may hold copies and re-exports.

A comment can appear several times: exact copies, and re-exports with more
annotators and updated scores. The current view of an id is given by its rows
with the greatest ``toxicity_annotator_count``. Everything here is computed in a
single ``groupBy(id)`` using max/min over structs led by the annotator count,
so Spark aggregates partially on the map side and a hot id never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlab.functions.columns import ALL_IDENTITY_COLUMNS, at_least, is_toxic

COUNT_COL = "toxicity_annotator_count"


def _top(value: Column, count_col: str = COUNT_COL) -> Column:
    """Greatest ``value`` among the rows with the greatest annotator count."""
    return F.max(F.struct(F.col(count_col).alias("c"), value.alias("v")))["v"]


def _top_flag(flag: Column, count_col: str = COUNT_COL) -> Column:
    """1 when any row with the greatest annotator count has ``flag``, else 0.

    ``max(count * 2 + flag)`` is reached on the greatest count, and its low bit
    is set exactly when one of those rows carries the flag. Being a plain long,
    it keeps the aggregation hash-based (a struct maximum needs a sort).
    """
    return (F.max(F.col(count_col).cast("long") * 2 + flag.cast("long")) % 2).cast("int")


_DEC = "decimal(38,0)"


def _two_64() -> Column:
    return F.lit(str(2 ** 64)).cast(_DEC)


def _max_long() -> Column:
    return F.lit(str(2 ** 63 - 1)).cast(_DEC)


def _top_min_code(value: Column, count_col: str = COUNT_COL) -> Column:
    """Packed code for the smallest non-NULL bigint ``value`` among the top-count rows.

    ``count * 2^64 + (2^63 - 1 - value)`` is exact in a 38-digit decimal, and
    its maximum sits on the greatest count with the smallest value. A decimal
    maximum keeps the aggregation hash-based; ``_decode_top_min`` unpacks it.
    """
    code = F.col(count_col).cast(_DEC) * _two_64() + (_max_long() - value.cast(_DEC))
    return F.max(F.when(value.isNotNull(), code))


def _decode_top_min(code: Column, top_count: Column) -> Column:
    """The value packed by ``_top_min_code``; NULL when the top-count rows hold only NULLs.

    The remainder modulo 2^64 is exact for 38-digit decimals; dividing the exact
    multiple that is left gives the count without rounding.
    """
    rest = code % _two_64()
    count = (code - rest) / _two_64()
    return F.when(count == top_count.cast(_DEC), (_max_long() - rest).cast("bigint"))


def comments_per_id(rows: DataFrame, identities: list[str] | None = None,
                    count_col: str = COUNT_COL) -> DataFrame:
    """Reduce (already valid) comment rows to one row per id.

    Columns: ``id``, ``n_annotators`` (the greatest count), ``toxic`` (0/1: any
    top row has target >= 0.5 or NaN), ``publication_id`` and ``article_id``
    (smallest among top rows), ``best_target`` (greatest non-NaN target among
    top rows), ``first_created`` (earliest created_date over all rows), and
    ``mentions_<identity>`` (any top row scores the identity >= 0.5) for each
    identity asked for. Unused columns are pruned by the optimizer.
    """
    identities = ALL_IDENTITY_COLUMNS if identities is None else identities
    names = set(rows.columns)
    aggs = [F.max(count_col).alias("n_annotators"),
            _top_flag(F.coalesce(is_toxic("target"), F.lit(False)), count_col).alias("toxic")]
    if "publication_id" in names:
        aggs.append(_top_min_code(F.col("publication_id"), count_col).alias("_pub_code"))
    if "article_id" in names:
        aggs.append(_top_min_code(F.col("article_id"), count_col).alias("_art_code"))
    aggs.append(_top(F.when(~F.isnan("target"), F.col("target")), count_col).alias("best_target"))
    if "created_date" in names:
        aggs.append(F.min("created_date").alias("first_created"))
    for ident in identities:
        if ident in names:
            aggs.append(_top_flag(at_least(ident, 0.5), count_col).alias(f"mentions_{ident}"))
    out = rows.groupBy("id").agg(*aggs)
    if "publication_id" in names:
        out = out.withColumn("publication_id", _decode_top_min(F.col("_pub_code"), F.col("n_annotators")))
    if "article_id" in names:
        out = out.withColumn("article_id", _decode_top_min(F.col("_art_code"), F.col("n_annotators")))
    return out.drop("_pub_code", "_art_code")
