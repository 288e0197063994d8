"""Streaming versions of preparation, scoring, counting, vote rebuilding and CSV ingest.

Design notes:

* Row-level steps (cleaning, labels, hash-based downsampling, model scoring)
  are stateless, so each micro-batch is processed exactly like the batch job.
* Nothing relies on a watermark: results do not depend on arrival order, and
  late rows count however late they come. Where a stream must remember what
  it has seen (scoring each id once), it keeps that in the state store.
* Aggregations whose result can only grow (counts, latest votes) are written
  in update mode and re-reduced when read, so a replayed micro-batch can never
  double-count.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.functions.columns import is_toxic, utc_hour
from commentlab.operators import clean, labels, thread_updates, votes
from commentlab.plans import prepare, scoring
from commentlab.sources import change_log, csv_lines
from commentlab.plans.report import path_exists
from commentlab.sources.tables import stream_table


def _join(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}" if "://" in base else os.path.join(base, name)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a stream writer with the available-now trigger and wait until it has caught up."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def prepare_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append prepared rows for every comment file that lands; returns the prepared table."""
    rows = stream_table(spark, source, max_files_per_trigger)
    prepared = prepare.prepare_comments(rows)
    run_until_caught_up(prepared.writeStream.format("parquet").option("path", sink), checkpoint)
    return spark.read.parquet(sink)


def hourly_toxicity_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Comments and toxic comments (distinct ids) per posting hour, late rows included.

    Each micro-batch reduces its rows to (hour, id, toxic) and writes them to a
    folder named after the batch, so a replay overwrites its own output. The
    distinct counts are a rollup over those records when read. Nothing depends
    on arrival order and no state has to be kept, however late a row arrives.
    """
    rows = stream_table(spark, source, max_files_per_trigger)
    valid = clean.filter_valid(rows).filter(F.col("created_date").isNotNull())
    events = valid.select(utc_hour("created_date").alias("window_start"), "id",
                          F.coalesce(is_toxic("target"), F.lit(False)).cast("int").alias("toxic"))

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("window_start", "id").agg(F.max("toxic").alias("toxic"))
         .write.mode("overwrite").parquet(_join(sink, f"batch={batch_id}")))

    run_until_caught_up(events.writeStream.foreachBatch(append), checkpoint)
    per_id = (spark.read.parquet(sink).groupBy("window_start", "id").agg(F.max("toxic").alias("toxic")))
    return (per_id.groupBy("window_start")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_comments"),
                 F.sum("toxic").cast("bigint").alias("n_toxic"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "n_comments", "n_toxic"))


def label_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of each label class; the latest (greatest) count per class is the answer."""
    rows = stream_table(spark, source, max_files_per_trigger)
    lab = labels.with_labels(clean.filter_valid(rows))
    stacked = lab.select(F.explode(F.array(
        F.struct(F.lit("target").alias("label_kind"), F.col("target_label").cast("string").alias("class")),
        F.struct(F.lit("type").alias("label_kind"), F.col("toxicity_type").alias("class")),
        F.struct(F.lit("topic").alias("label_kind"), F.col("toxicity_topic").alias("class")),
    )).alias("l")).select("l.*")
    counts = stacked.groupBy("label_kind", "class").agg(F.count(F.lit(1)).cast("bigint").alias("n"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_join(sink, f"batch={batch_id}"))

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(append), checkpoint)
    return spark.read.parquet(sink).groupBy("label_kind", "class").agg(F.max("n").alias("n"))


def rebuild_scores_stream(spark: SparkSession, votes_source: str, comments: DataFrame, sink: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          scores_table: str | None = None) -> DataFrame:
    """Per-comment scores from streamed votes; resubmitted and late votes replace earlier ones.

    The stream keeps the latest vote per (comment, rater) in its state and
    writes each batch's changes to ``sink`` (idempotent: the latest vote is a
    maximum, so replays change nothing). After catching up, the scores of all
    comments are rebuilt from those votes and published as the next version of
    ``scores_table`` (default ``<sink>/scores``), which readers switch to at once.
    """
    from commentlab.sources import versioned
    stream = stream_table(spark, votes_source, max_files_per_trigger)
    known = votes.known_votes(stream, comments)
    latest = votes.latest_per_rater(known)
    votes_dir = _join(sink, "votes")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_join(votes_dir, f"batch={batch_id}"))

    run_until_caught_up(latest.writeStream.outputMode("update").foreachBatch(append), checkpoint)
    stored = spark.read.parquet(votes_dir).drop("batch")
    counted = votes.latest_per_rater(stored).filter(F.col("toxic").isNotNull()).drop("_rank")
    scores_root = scores_table or _join(sink, "scores")
    versioned.publish(votes.scores_from_votes(counted), scores_root)
    return versioned.read_current(spark, scores_root)


def score_stream(spark: SparkSession, model: PipelineModel, source: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each new comment once as it arrives; redelivered copies are dropped.

    Deduplication keeps every id seen in the streaming state (no watermark),
    so an id is scored once however late its first or second delivery comes;
    on a large deployment use the RocksDB state store for this state.
    """
    stream = stream_table(spark, source, max_files_per_trigger).filter(F.col("comment_text").isNotNull())
    once = stream.select("id", "comment_text").dropDuplicates(["id"])
    scored = scoring.score_toxicity(model, once)
    run_until_caught_up(scored.writeStream.format("parquet").option("path", sink), checkpoint)
    return spark.read.parquet(sink)


def ingest_csv_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse export files as they land; each file name is ingested once.

    Every micro-batch parses its files with the batch parser, skips files
    already registered by an earlier batch, and writes records, quarantine and
    the file registry into folders named after the batch, so replaying a batch
    after a failure overwrites its own output instead of adding to it.
    """
    records_dir, quarantine_dir, registry_dir = (_join(sink, n) for n in ("records", "quarantine", "files"))
    stream = stream_table(spark, source, max_files_per_trigger)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        names = batch.select("file_name").distinct()
        if path_exists(spark, registry_dir):  # it does not before the first batch
            seen = spark.read.parquet(registry_dir).filter(F.col("batch") < batch_id).select("file_name")
            names = names.join(seen, "file_name", "left_anti")
        # A file that is delivered twice within the batch brings each line twice.
        lines = batch.join(names, "file_name", "left_semi").dropDuplicates(["file_name", "line_no"])
        # Parse once; the records and the quarantine are both read from it.
        parsed = csv_lines.parse_records(lines).persist()
        try:
            good = parsed.filter(F.col("reason").isNull()).drop("reason")
            bad = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
            good.write.mode("overwrite").parquet(_join(records_dir, f"batch={batch_id}"))
            bad.write.mode("overwrite").parquet(_join(quarantine_dir, f"batch={batch_id}"))
            names.write.mode("overwrite").parquet(_join(registry_dir, f"batch={batch_id}"))
        finally:
            parsed.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(ingest_batch), checkpoint)
    return spark.read.parquet(records_dir).drop("batch")


def thread_toxicity_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Comments and toxic comments per reply thread, current after every batch.

    A reply may come before its parent: it heads a thread of its own until the
    parent joins the two. ``<sink>/comments`` logs what is known of each comment
    and ``<sink>/threads`` the differences in each thread's counts, so a batch
    writes only what it changes, and repeating it changes nothing more.
    """
    comments = change_log.ChangeLog(spark, _join(sink, "comments"), thread_updates.COMMENTS, change_log.newest_by("id"))
    threads = change_log.ChangeLog(spark, _join(sink, "threads"), thread_updates.THREADS,
                                   change_log.summed_by("root_id"))

    def update(batch: DataFrame, batch_id: int) -> None:
        comments.compact(batch_id)
        threads.compact(batch_id)
        arrived = thread_updates.stored(thread_updates.arrivals(batch))
        changes = comments.write(thread_updates.changed_comments(comments.read(batch_id), arrived), batch_id)
        threads.write(thread_updates.changed_threads(changes), batch_id)

    run_until_caught_up(stream_table(spark, source, max_files_per_trigger).writeStream.foreachBatch(update), checkpoint)
    return threads.read().filter("n_comments > 0")
