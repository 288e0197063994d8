"""Values that look right and are not. All lines and scores here are made up for the test."""

from __future__ import annotations

import pytest

from commentlab.functions.columns import argmax_label, binarize
from commentlab.operators.text import tokenize
from commentlab.operators.threads import thread_roots
from commentlab.streaming.jobs import ingest_csv_stream


def test_text_scores(spark):
    rows = spark.createDataFrame([("0.2", "n/a", "0.7"), ("n/a", "0.1", "junk")], "target string, insult string, threat string")
    got = rows.select(binarize("target").alias("toxic"), argmax_label(["insult", "threat"]).alias("kind")).collect()
    assert [tuple(r) for r in got] == [(0, "threat"), (1, "insult")]


def test_lower_case_does_not_depend_on_the_locale(spark):
    words = tokenize(spark.createDataFrame([("IDIOT says Hi",)], "comment_text string"))
    assert words.columns == ["comment_text", "words"]
    assert words.first()["words"] == ["idiot", "says", "hi"]


def test_cycles_and_long_chains(spark):
    chain = [(k, k - 1 if k else None) for k in range(200)]
    nodes = spark.createDataFrame([*chain, (1000, 1001), (1001, 1000), (1002, 1001)], "id long, parent_id long")
    got = {r["id"]: (r["root_id"], r["depth"]) for r in thread_roots(nodes).collect()}
    assert all(got[k] == (0, k) for k in range(200))
    assert got[1000] == got[1001] == got[1002] == (None, None)
