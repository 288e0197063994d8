"""Jobs: the streaming pipelines, run until caught up over a data folder's tables.

``folder`` holds a job's sink and checkpoint. Call a job again with the same
folder and it goes on where it stopped, reading only what has landed since.
Without one, a new folder below the session's checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlab.jobs._output import output_path
from commentlab.plans import prepare, scoring
from commentlab.sources import model_store
from commentlab.sources.tables import (COMMENT_CSV_LINES, COMMENT_ROWS, RATER_VOTES, UNSCORED_COMMENTS,
                                       comment_rows, read_table, table_path)
from commentlab.streaming import jobs


def _dirs(spark: SparkSession, name: str, folder: str | None) -> tuple[str, str]:
    base = output_path(spark, folder, name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_prepare_comments(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Prepared rows appended as comment files land."""
    sink, ckpt = _dirs(spark, "stream-prepare", folder)
    return jobs.prepare_stream(spark, table_path(data_dir, COMMENT_ROWS), sink, ckpt)


def stream_toxicity_windows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Comments and toxic comments per posting hour over the comment stream."""
    sink, ckpt = _dirs(spark, "stream-windows", folder)
    return jobs.hourly_toxicity_stream(spark, table_path(data_dir, COMMENT_ROWS), sink, ckpt)


def stream_label_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running counts per label class over the comment stream."""
    sink, ckpt = _dirs(spark, "stream-labels", folder)
    return jobs.label_counts_stream(spark, table_path(data_dir, COMMENT_ROWS), sink, ckpt)


def stream_rebuild_scores(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-comment scores maintained from the vote stream."""
    sink, ckpt = _dirs(spark, "stream-votes", folder)
    comments = read_table(spark, data_dir, UNSCORED_COMMENTS)
    return jobs.rebuild_scores_stream(spark, table_path(data_dir, RATER_VOTES), comments, sink, ckpt)


def stream_score_comments(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """New comments scored once each as they arrive, by a model trained on the annotated table.

    The model is trained by the first run and kept in the folder for later ones.
    """
    sink, ckpt = _dirs(spark, "stream-scores", folder)
    models = f"{sink}-models"
    model = model_store.current(spark, models)
    if model is None:
        model = scoring.train_toxicity_model(prepare.prepare_comments(comment_rows(spark, data_dir)))
        model_store.promote(spark, model, models)
    return jobs.score_stream(spark, model, table_path(data_dir, UNSCORED_COMMENTS), sink, ckpt)


def stream_ingest_comment_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export files parsed as they land, each file once."""
    sink, ckpt = _dirs(spark, "stream-csv", folder)
    out = jobs.ingest_csv_stream(spark, table_path(data_dir, COMMENT_CSV_LINES), sink, ckpt)
    return out.select("file_name", "line_no", "id", "target", "comment_text", "created_date")


def stream_thread_toxicity(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Size and number of toxic comments of every reply thread, as comments and replies stream in."""
    sink, ckpt = _dirs(spark, "stream-threads", folder)
    return jobs.thread_toxicity_stream(spark, table_path(data_dir, COMMENT_ROWS), sink, ckpt)
