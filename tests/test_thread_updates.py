"""Reply threads updated batch by batch equal those worked out from all comments at once."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pytest

from commentlab.jobs import streams
from commentlab.operators import thread_updates
from commentlab.sources import change_log

ROWS = "id long, parent_id long, comment_text string, target double, toxicity_annotator_count long"


def _rows(df):
    return sorted(tuple(r) for r in df.select("root_id", "n_comments", "n_toxic").collect())


def _expected(rows):
    """(root, comments, toxic ones) per thread, following every comment's parents in plain Python."""
    parents, ratings = {}, {}
    for id, parent, text, target, n in rows:
        if id is None or id < 0:
            continue
        parents.setdefault(id, set()).update({parent} - {None})
        if text is not None and target is not None:
            ratings.setdefault(id, set()).add((n, not target < 0.5))
    threads = {}
    for id in parents:
        at, seen = id, set()
        while at not in seen and parents[at] and min(parents[at]) in parents:
            seen.add(at)
            at = min(parents[at])
        if at not in seen:
            size, toxic = threads.get(at, (0, 0))
            threads[at] = size + 1, toxic + (max(ratings.get(id, {(0, False)}))[1])
    return sorted((root, *counts) for root, counts in threads.items())


@pytest.mark.parametrize("seed", range(3))
def test_random_batches(spark, seed):
    """Made-up comments: replies before parents, changed parents, cycles, repeats, odd ids and scores."""
    rng = random.Random(seed)
    rows = [(rng.choice([None, -3, *range(40)]), rng.choice([None, None, -3, 99, *range(40)]), rng.choice(["a", "", None]),
             rng.choice([None, 0.1, 0.5, float("nan")]), rng.randrange(3)) for _ in range(60)]
    rows += rows[:5]
    known, counts = spark.createDataFrame([], thread_updates.COMMENTS), spark.createDataFrame([], thread_updates.THREADS)
    batches = [rows[:25], rows[25:27], [], rows[27:50], rows[50:]]
    for n, batch in enumerate(batches):
        arrived = thread_updates.arrivals(spark.createDataFrame(batch, ROWS))
        changes = thread_updates.stored(thread_updates.changed_comments(known, arrived))
        row = changes.select(*known.columns)
        known = thread_updates.stored(known.join(row, "id", "left_anti").union(row))
        counts = thread_updates.stored(
            change_log.summed_by("root_id")(counts, thread_updates.changed_threads(changes)))
        assert _rows(counts.filter("n_comments > 0")) == _expected(sum(batches[:n + 1], []))


def test_repeated_batch_replaces_its_changes(spark):
    log = change_log.ChangeLog(spark, f"{tempfile.mkdtemp(prefix='log-')}/t", "k long, n long", change_log.summed_by("k"))
    for batch_id, n in ((0, 5), (1, 7), (1, 8)):
        log.write(spark.createDataFrame([(1, n)], "k long, n long"), batch_id)
    assert [tuple(r) for r in log.read().collect()] == [(1, 13)]
    assert [tuple(r) for r in log.read(before=1).collect()] == [(1, 5)]


def test_stream_job_goes_on_in_its_folder(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="stream-folder-")
    first = _rows(streams.stream_thread_toxicity(spark, small_dir, folder))
    assert _rows(streams.stream_thread_toxicity(spark, small_dir, folder)) == first
