"""Argmax labels against a direct Python statement of the rules, on random score rows."""

from __future__ import annotations

import math
import random

from commentlab.functions.columns import TOPIC_COLUMNS, TYPE_COLUMNS, topic_label, type_label

VALUES = [None, float("nan"), -1.0, 0.0, 0.0, 0.1, 0.25, 0.5, 0.5, 0.9, 1.0]


def _key(value):
    """Spark's ordering of doubles: NaN above every number."""
    return (1, 0.0) if math.isnan(value) else (0, value)


def expected_label(scores: dict, names: list[str], positive: bool) -> str:
    if positive:
        vals = {n: 0.0 if scores[n] is None or math.isnan(scores[n]) else scores[n] for n in names}
        best = max(names, key=lambda n: (vals[n], n.encode()))
        return best if vals[best] > 0 else "NotApplicable"
    cands = [(0.0 if scores[n] is None else scores[n], n) for n in names] + [(0.0, "NotApplicable")]
    return max(cands, key=lambda c: (_key(c[0]), c[1].encode()))[1]


def _rows(names, count, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        # Mostly few distinct values, so ties and all-zero rows are common.
        rows.append(tuple(rng.choice(VALUES) for _ in names))
    rows += [tuple([0.0] * len(names)), tuple([None] * len(names)), tuple([-1.0] * len(names))]
    return rows


def _check(spark, names, label, seed):
    rows = _rows(names, 600, seed)
    schema = ", ".join(f"{n} double" for n in names)
    df = spark.createDataFrame(rows, schema)
    got = df.select(label().alias("a"), label(require_positive=True).alias("b")).collect()
    for row, g in zip(rows, got):
        scores = dict(zip(names, row))
        assert g.a == expected_label(scores, names, positive=False), row
        assert g.b == expected_label(scores, names, positive=True), row


def test_type_label_rules(spark):
    _check(spark, TYPE_COLUMNS, type_label, 1)


def test_topic_label_rules(spark):
    _check(spark, TOPIC_COLUMNS, topic_label, 2)
