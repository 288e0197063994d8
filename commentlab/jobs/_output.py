"""Writing a job's result table and handing back what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlab.session import scratch_path


def output_path(spark: SparkSession, path: str | None, purpose: str) -> str:
    """The given path, or a new folder below the session's checkpoint folder."""
    return path or scratch_path(spark, purpose)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back from it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
