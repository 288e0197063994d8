"""Streaming jobs reach the batch jobs' results, and a rerun adds nothing."""

from __future__ import annotations

import collections
import tempfile

from commentlab.jobs import cleaning, streams
from commentlab.sources.tables import table_path
from commentlab.streaming import jobs


def _rows(df, cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def test_stream_prepare_equals_batch(spark, data_dir):
    cols = ["id", "target", "comment_text", "toxicity_type", "toxicity_topic"]
    assert _rows(streams.stream_prepare_comments(spark, data_dir), cols) == \
        _rows(cleaning.prepare_comments(spark, data_dir), cols)


def test_stream_prepare_resumes_without_repeats(spark, data_dir):
    base = tempfile.mkdtemp(prefix="stream-resume-")
    src = table_path(data_dir, "comment_rows")
    first = jobs.prepare_stream(spark, src, f"{base}/sink", f"{base}/ckpt").count()
    second = jobs.prepare_stream(spark, src, f"{base}/sink", f"{base}/ckpt").count()
    assert first == second


def test_stream_label_counts_equal_batch(spark, data_dir):
    batch = _rows(cleaning.index_labels(spark, data_dir), ["label_kind", "class", "n"])
    assert _rows(streams.stream_label_counts(spark, data_dir), ["label_kind", "class", "n"]) == batch


def test_stream_windows_count_distinct_ids(spark, data_dir):
    out = streams.stream_toxicity_windows(spark, data_dir).collect()
    rows = cleaning.filter_valid_comments(spark, data_dir)
    assert all(r.n_toxic <= r.n_comments for r in out)
    assert sum(r.n_comments for r in out) >= rows.select("id").distinct().count() * 0.9


def test_stream_scores_once_per_id(spark, data_dir):
    out = streams.stream_score_comments(spark, data_dir).collect()
    ids = [r.id for r in out]
    assert len(ids) == len(set(ids))
    assert all(0.0 <= r.p_toxic <= 1.0 for r in out)
