"""Sampling, shuffling, splitting and cross-validation folds.

Three kinds of randomness are used on purpose:

* Per-row draws (``bernoulli_sample``, ``downsample_class``, ``shuffle_positions``)
  use Spark's seeded ``rand``, applied right after the scan where the row order of
  each input split is fixed, so a retried task redraws the same values. Repeated
  rows are separate draws.
* ``keep_by_position`` hashes a row's place in its file: repeated rows are separate
  draws, and batch and streaming runs over the same files agree.
* Key-based choices (``split_by_key``, ``assign_folds``) hash the key, so all copies of a comment go the same way and the result is
  independent of partitioning, row order and streaming batch boundaries.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlab.functions.hashing import uniform, uniform_row

SPLIT_SALT = "split"
FOLD_SALT = "fold"
SAMPLE_SALT = "sample"


def bernoulli_sample(df: DataFrame, fraction: float = 0.5, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability ``fraction``, without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def downsample_class(df: DataFrame, label_col: str, fractions: dict, seed: int = 11) -> DataFrame:
    """Keep rows of each class with its own probability (classes not listed: all kept).

    One filter over one scan, where a filter-sample-union would read the input twice.
    """
    keep = F.lit(1.0)
    for value, frac in fractions.items():
        keep = F.when(F.col(label_col) == F.lit(value), F.lit(float(frac))).otherwise(keep)
    return df.filter(F.rand(seed) < keep)


def row_position(df: DataFrame, key_col: str = "id") -> list[Column]:
    """Columns that tell the rows of Parquet files apart: file, place in it and key.

    Other inputs have no such places. There a row is told by its content, so that
    exact copies of a row count as the same one.
    """
    place = ["_metadata.file_name", "_metadata.row_index"]
    try:
        df.select(*place)
    except AnalysisException:
        return [F.col(c) for c in df.columns]
    return [*map(F.col, place), F.col(key_col)]


def keep_by_position(df: DataFrame, label: Column, fractions: dict, salt: str = SAMPLE_SALT) -> DataFrame:
    """Keep rows of each class with its own probability (classes not listed: all kept).

    ``df`` must come straight from its reader. The draw depends on the row's
    place alone, so a row gets the same answer in a batch run, in any streaming
    micro-batch and after any restart.
    """
    keep = F.lit(1.0)
    for value, frac in fractions.items():
        keep = F.when(label == F.lit(value), F.lit(float(frac))).otherwise(keep)
    return df.filter(uniform_row(row_position(df), salt) < keep)


def split_by_key(df: DataFrame, key_col: str = "id", test_fraction: float = 0.2,
                 salt: str = SPLIT_SALT, out_col: str = "split") -> DataFrame:
    """Label each row 'train' or 'test'; every row of one key gets the same side."""
    return df.withColumn(out_col, F.when(uniform(key_col, salt) < F.lit(test_fraction), F.lit("test"))
                         .otherwise(F.lit("train")))


def assign_folds(df: DataFrame, key_col: str = "id", k: int = 3, salt: str = FOLD_SALT,
                 out_col: str = "fold") -> DataFrame:
    """Deal keys uniformly into ``k`` folds; all rows of a key share a fold."""
    return df.withColumn(out_col, F.floor(uniform(key_col, salt) * F.lit(k)).cast("int"))


def shuffle_positions(df: DataFrame, seed: int = 13, rows_per_bucket: int = 1_000_000,
                      position_col: str = "position") -> DataFrame:
    """Number the rows 1..N in a uniformly random order.

    Each row draws a random key; the key range is cut into equal buckets of
    about ``rows_per_bucket`` rows, so every window task sorts a bounded
    number of rows, even when one row is copied many times. A small aggregate
    gives each bucket its offset and a per-bucket window numbers the rows.
    The keyed rows are checkpointed first so every pass sees the same draws.
    """
    spark = df.sparkSession
    from commentlab.session import checkpoint_dir
    checkpoint_dir(spark)
    keyed = df.withColumn("_u", F.rand(seed)).checkpoint(eager=True)
    n_rows = keyed.count()
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // rows_per_bucket), 1)
    keyed = keyed.withColumn("_b", F.floor(F.col("_u") * F.lit(n_buckets)).cast("int"))
    sizes = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket; the window over it is small (about N / rows_per_bucket rows).
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    local = Window.partitionBy("_b").orderBy("_u")
    ranked = keyed.withColumn("_r", F.row_number().over(local))
    out = ranked.join(offsets, "_b")
    return (out.withColumn(position_col, (F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_u", "_b", "_r", "_off"))


def text_leakage(split_rows: DataFrame, text_col: str = "comment_text", split_col: str = "split") -> DataFrame:
    """How many test rows share their exact text with some training row.

    One aggregation by text (copies of a popular text collapse map-side)
    marks texts present on both sides; a second, global one sums them up.
    """
    per_text = split_rows.groupBy(text_col).agg(
        F.sum((F.col(split_col) == "test").cast("long")).alias("_test_rows"),
        F.max((F.col(split_col) == "train").cast("int")).alias("_in_train"))
    return per_text.agg(
        F.coalesce(F.sum("_test_rows"), F.lit(0)).cast("bigint").alias("n_test_rows"),
        F.coalesce(F.sum(F.when(F.col("_in_train") == 1, F.col("_test_rows"))), F.lit(0)).cast("bigint")
        .alias("n_test_rows_seen_in_train"),
        F.sum(((F.col("_in_train") == 1) & (F.col("_test_rows") > 0)).cast("long")).cast("bigint")
        .alias("n_shared_texts"),
    ).withColumn("leaked_share", F.when(F.col("n_test_rows") > 0,
                                        F.col("n_test_rows_seen_in_train") / F.col("n_test_rows")))
