"""Large CSV files in several tasks, column types, and labels from junk scores."""

from __future__ import annotations

import csv
import io
import math
import random

import pytest
from commentlab.plans import exports


@pytest.fixture
def small_splits(spark):
    """Files are cut into splits of a few hundred bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, k, line) for name, lines in files.items() for k, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


@pytest.mark.parametrize("target, threat, insult, asian, expected", [
    ("0.4", "0.1", "0.2", "", (0, "insult", "asian")),  # absent counts as 0.0, and ties go to the greatest name
    (" 0.4 ", "0.2", "0.2", "0.0", (0, "threat", "asian")),
    ("n/a", "junk", "0.1", '"0,5"', (1, "insult", "NotApplicable")),
    ("NaN", "NaN", "3", "#VALUE!", (1, "threat", "NotApplicable")),
    ("0.5", "-1", "-2", "-1", (1, "NotApplicable", "NotApplicable"))])
def test_labels_of_junk_scores(spark, target, threat, insult, asian, expected):
    others = "severe_toxicity,obscene,identity_attack"
    topics = [c for c in exports.TOPIC_COLUMNS if c != "asian"]
    lines = _lines(spark, {"x.csv": [
        f"id,target,comment_text,threat,insult,asian,{others},{','.join(topics)}",
        f"7,{target},a text,{threat},{insult},{asian},-1,-1,-1{',-1' * len(topics)}",
        f"x7,{target},no id,{threat},{insult},{asian},-1,-1,-1{',-1' * len(topics)}",
        f'8,"",no target,{threat},{insult},{asian},-1,-1,-1{",-1" * len(topics)}', "9,short"]})
    labelled, bad = exports.label_exports(lines)
    assert [(r.id, r.line_no, r.target, r.toxicity_type, r.toxicity_topic) for r in labelled.collect()] == [("7", 2, *expected)]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(5, "field_count")]


def test_lines_are_read_once_for_labels_and_malformed_records(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up export with one record that lacks fields.
    text = ["id,target,comment_text,insult", '1,0.7,"well, no", 0.9 ', "2,0.1", "3,n/a,fine,NaN"]
    lines = spark.createDataFrame([("f", k + 1, line) for k, line in enumerate(text)], "file_name string, line_no long, line string")
    cached = []
    labelled, bad = exports.label_exports(lines.mapInArrow(counted, lines.schema), cached)
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(3, "field_count")]
    before = read.value
    rows = {r.id: r for r in labelled.collect()}
    assert read.value == before > 0
    assert (rows["1"].target, rows["1"].comment_text, rows["1"].toxicity_type) == (1, "well, no", "insult")
    assert (rows["3"].target, rows["3"].toxicity_type) == (1, "insult")
    for df in cached:
        df.unpersist()
