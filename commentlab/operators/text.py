"""Text features: tokens, stop-word removal, hashed term counts, token statistics.

Tokenizing, stop-word removal and hashing use Spark ML's JVM transformers,
so no text leaves the JVM. Statistics are plain aggregations whose partial
(map-side) phase collapses repeated tokens before the shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tokenize(df: DataFrame, input_col: str = "comment_text", output_col: str = "words") -> DataFrame:
    """Lower-case and split at every single whitespace character (space, \\t, \\n, \\r, \\f, \\v).

    Leading and repeated separators give empty tokens, which are kept; empty
    tokens at the end are dropped; punctuation stays attached. NULL text must be
    filtered out first.
    """
    # Spark's own lower() does not depend on the JVM's locale; the tokenizer's does.
    lowered = df.withColumn("_lowered", F.lower(F.col(input_col)))
    return Tokenizer(inputCol="_lowered", outputCol=output_col).transform(lowered).drop("_lowered")


def remove_stop_words(df: DataFrame, input_col: str = "words", output_col: str = "stop_free") -> DataFrame:
    """Drop tokens equal, ignoring case, to a word of Spark's default English stop list."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, locale="en_US").transform(df)


def stop_free_tokens(df: DataFrame, text_col: str = "comment_text", output_col: str = "stop_free") -> DataFrame:
    """Tokenize and remove stop words in one projection."""
    words = "_words"
    out = remove_stop_words(tokenize(df, text_col, words), words, output_col)
    return out.drop(words)


def hashed_counts(df: DataFrame, input_col: str = "stop_free", output_col: str = "features",
                  num_features: int = 1000) -> DataFrame:
    """Raw token counts per MurmurHash3 bucket as a sparse vector (no weighting)."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features).transform(df)


def sparse_entries(df: DataFrame, vector_col: str, index_col: str = "bucket",
                   value_col: str = "n", keep: list[str] | None = None) -> DataFrame:
    """One row per non-zero entry of a vector column, read without densifying it."""
    keep = keep or []
    parsed = F.unwrap_udt(F.col(vector_col))
    pairs = F.arrays_zip(parsed["indices"].alias("i"), parsed["values"].alias("x"))
    return (df.select(*keep, F.explode(pairs).alias("_e"))
            .select(*keep, F.col("_e.i").cast("int").alias(index_col),
                    F.col("_e.x").cast("bigint").alias(value_col)))


def bucket_counts(comments: DataFrame, key_col: str = "id", text_col: str = "comment_text",
                  num_features: int = 1000) -> DataFrame:
    """Long-form hashed counts: one row per (key, bucket) with n > 0.

    Each distinct (key, text) is counted once and counts of a key's distinct
    texts add up.
    """
    distinct = comments.select(key_col, text_col).dropDuplicates([key_col, text_col])
    feats = hashed_counts(stop_free_tokens(distinct, text_col), num_features=num_features)
    entries = sparse_entries(feats, "features", keep=[key_col])
    return entries.groupBy(key_col, "bucket").agg(F.sum("n").cast("bigint").alias("n"))


def exploded_tokens(df: DataFrame, tokens_col: str = "stop_free", keep: list[str] | None = None,
                    drop_empty: bool = True, distinct: bool = False) -> DataFrame:
    """One row per token occurrence, or per distinct token of a row with ``distinct``.

    De-duplicating inside each row (``array_distinct``) before exploding keeps
    presence-only statistics from shuffling every repeated occurrence.
    """
    keep = keep or []
    tokens = F.col(tokens_col)
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    if distinct:
        tokens = F.array_distinct(tokens)
    return df.select(*keep, F.explode(tokens).alias("token"))


def token_frequency(comments: DataFrame, top: int = 100, key_col: str = "id",
                    text_col: str = "comment_text") -> DataFrame:
    """The ``top`` most frequent stop-word-free tokens with occurrence and comment counts.

    Each distinct (key, text) is read once. Counting per (token, key) first
    turns the comment count into a plain count in the second aggregation.
    """
    distinct = comments.select(key_col, text_col).dropDuplicates([key_col, text_col])
    toks = exploded_tokens(stop_free_tokens(distinct, text_col), keep=[key_col])
    per_key = toks.groupBy("token", key_col).agg(F.count(F.lit(1)).alias("occ"))
    per_token = per_key.groupBy("token").agg(F.sum("occ").cast("bigint").alias("n_occurrences"),
                                              F.count(F.lit(1)).cast("bigint").alias("n_comments"))
    best = per_token.orderBy(F.col("n_occurrences").desc(), F.col("token").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("n_occurrences").desc(), F.col("token").asc()))
    return best.select(rank.cast("int").alias("rank"), "token", "n_occurrences", "n_comments")


def top_tokens(comments: DataFrame, top: int = 20, text_col: str = "comment_text") -> DataFrame:
    """The ``top`` most frequent stop-word-free tokens, repeats counted, in one scan.

    Counting happens map-side per partition before a single shuffle of
    (token, partial count) pairs, and only the ``top`` rows leave the final
    distributed top-k.
    """
    toks = exploded_tokens(stop_free_tokens(comments.select(text_col), text_col))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).cast("bigint").alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("token").asc()).limit(top)


def distinct_token_estimate(comments: DataFrame, text_col: str = "comment_text",
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct stop-word-free tokens."""
    toks = exploded_tokens(stop_free_tokens(comments.select(text_col), text_col))
    return toks.agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("approx_distinct"))
