"""Table readers.

Tables are stored as Parquet, one dataset per name below a data folder. Only
the columns a job selects are read (Parquet column pruning), and filters on
plain columns reach the scan as pushed-down predicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMENT_ROWS = "comment_rows"
COMMENT_CSV_LINES = "comment_csv_lines"
UNSCORED_COMMENTS = "unscored_comments"
RATER_VOTES = "rater_votes"
SCORE_REVISIONS = "score_revisions"
PUBLICATIONS = "publications"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMMENT_ROWS)


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files.

    A folder streams every file that lands in it. A single file streams from
    its parent folder restricted to that file name, so one-file datasets can
    be replayed as streams too. Pass ``schema`` when the folder may still be
    empty; otherwise it is taken from the files already there.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)
