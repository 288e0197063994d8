"""Jobs that write tables: what lands on disk, and reruns of the in-place merge."""

from __future__ import annotations

import os
import tempfile

import pytest

from commentlab.jobs import cleaning


def test_quarantine_table_is_written(spark, data_dir):
    out = tempfile.mkdtemp(prefix="quarantine-") + "/table"
    got = cleaning.quarantine_invalid_comments(spark, data_dir, output=out)
    assert spark.read.parquet(out).count() == got.count() > 0
    assert {r.reason for r in got.select("reason").distinct().collect()} <= {"bad_id", "null_text", "null_target"}
