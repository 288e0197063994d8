"""Streams over tables split into several files: many micro-batches, restarts, re-delivery."""

from __future__ import annotations

import collections
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from commentlab.jobs import cleaning
from commentlab.plans import prepare
from commentlab.sources.tables import comment_rows
from commentlab.streaming import jobs


def _rows(df, cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def _split(df, folder, parts, order_col=None):
    """Write ``df`` as ``parts`` Parquet files with increasing names, in ``order_col`` order."""
    out = df.repartitionByRange(parts, order_col) if order_col else df.repartition(parts)
    out.write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


@pytest.fixture(scope="module")
def work():
    return tempfile.mkdtemp(prefix="stream-batches-")


def test_prepare_over_batches_and_restart(spark, data_dir, work):
    src = comment_rows(spark, data_dir)
    staged = f"{work}/staged-rows"
    files = _split(src, staged, 4)
    landing = f"{work}/landing-rows"
    os.makedirs(landing)
    for f in files[:2]:
        shutil.copy(os.path.join(staged, f), landing)
    jobs.prepare_stream(spark, landing, f"{work}/prep-sink", f"{work}/prep-ckpt", max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(os.path.join(staged, f), landing)
    out = jobs.prepare_stream(spark, landing, f"{work}/prep-sink", f"{work}/prep-ckpt", max_files_per_trigger=1)
    cols = ["id", "target", "comment_text", "toxicity_type", "toxicity_topic"]
    assert _rows(out, cols) == _rows(prepare.prepare_comments(spark.read.parquet(landing)), cols)


def test_label_counts_and_windows_over_batches(spark, data_dir, work):
    src = comment_rows(spark, data_dir)
    folder = f"{work}/rows-by-time"
    _split(src, folder, 5, "created_date")
    counts = jobs.label_counts_stream(spark, folder, f"{work}/lc-sink", f"{work}/lc-ckpt", max_files_per_trigger=1)
    assert _rows(counts, ["label_kind", "class", "n"]) == \
        _rows(cleaning.index_labels(spark, data_dir), ["label_kind", "class", "n"])
    windows = jobs.hourly_toxicity_stream(spark, folder, f"{work}/hw-sink", f"{work}/hw-ckpt",
                                          max_files_per_trigger=1)
    expected = (src.filter("comment_text is not null and target is not null and id >= 0 "
                           "and created_date is not null")
                .select(F.date_trunc("hour", "created_date").alias("window_start"), "id",
                        ((F.col("target") >= 0.5) | F.isnan("target")).cast("int").alias("t"))
                .groupBy("window_start", "id").agg(F.max("t").alias("t"))
                .groupBy("window_start").agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("k")))
    assert _rows(windows, ["window_start", "n_comments", "n_toxic"]) == _rows(expected, ["window_start", "n", "k"])
