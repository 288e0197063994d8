"""Consensus labels against the same turns in plain Python. The votes are made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from commentlab.operators.consensus import consensus


def in_python(votes: list[tuple[int, int, int]]) -> dict[int, float]:
    per_comment: dict[int, list[tuple[int, int]]] = {}
    for c, w, t in votes:
        per_comment.setdefault(c, []).append((w, t))
    q = {c: sum(t for _, t in v) / len(v) for c, v in per_comment.items()}
    while True:
        base, hit, clear = sum(q.values()) / len(q), {}, {}
        for w in {w for _, w, _ in votes}:
            own = [(q[c], t) for c, x, t in votes if x == w]
            hit[w] = (1 + sum(p * t for p, t in own)) / (2 + sum(p for p, _ in own))
            clear[w] = (1 + sum((1 - p) * (1 - t) for p, t in own)) / (2 + sum(1 - p for p, _ in own))
        new = {}
        for c, v in per_comment.items():
            a = base * math.prod(hit[w] if t else 1 - hit[w] for w, t in v)
            b = (1 - base) * math.prod(1 - clear[w] if t else clear[w] for w, t in v)
            new[c] = a / (a + b)
        done = max(abs(new[c] - q[c]) for c in q) <= 1e-6
        q = new
        if done:
            return q


def test_consensus_weighs_raters(spark):
    """Raters 0 to 3 are right nine times in ten, rater 4 always says toxic."""
    choose = random.Random(5)
    votes = [(c, w, 1 if w == 4 else (c % 3 == 0) ^ (choose.random() < 0.1)) for c in range(30) for w in range(5)]
    frame = spark.createDataFrame([(c, w, int(t)) for c, w, t in votes] + [(99, 1, None)],
                                  "comment_id long, worker_id long, toxic int")
    comments, raters = consensus(frame)
    got = {r["comment_id"]: r["q"] for r in comments.collect()}
    assert got == pytest.approx(in_python(votes), abs=1e-5)
    rates = {r["worker_id"]: r["clear"] for r in raters.collect()}
    assert rates[4] == min(rates.values())


def test_consensus_without_votes_or_dissent(spark):
    none = spark.createDataFrame([], "comment_id long, worker_id long, toxic int")
    assert consensus(none)[0].count() == 0
    agreed = spark.createDataFrame([(1, 1, 0), (2, 1, 0)], none.schema)
    assert [r["q"] for r in consensus(agreed)[0].collect()] == [0.0, 0.0]
