"""Tags against single fits, and the store that holds the promoted model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from commentlab.operators.text import hashed_counts, stop_free_tokens
from commentlab.plans import modeling, tagging


def test_tags_equal_single_fits(spark):
    # Made-up comments; "insult" follows a marker word, "female" is scored on few rows, "threat" never, "white" always.
    rows = [(k, f"the {'zzbad ' if k % 3 == 0 else ''}plan of road {k % 7}", 1.0, 0.9 * (k % 3 == 0),
             None if k % 4 else float(k % 8 == 0), None, float("nan") if k % 2 else 0.7) for k in range(240)]
    frame = spark.createDataFrame(rows, "id long, comment_text string, target double, insult double, female double, "
                                        "threat double, white double")
    tags = ["insult", "female", "threat", "white"]
    new = spark.createDataFrame([(1, "a zzbad plan"), (2, "A ZZBAD plan"), (3, "the road"), (4, "")], "id long, comment_text string")
    found = {(r.id, r.tag): r for r in tagging.tag_comments(tagging.fit_tags(frame, tags), new).collect()}
    assert len(found) == 16
    for tag in ("insult", "female"):
        own = frame.filter(F.col(tag).isNotNull()).withColumn(modeling.INDEX_COL, (F.col(tag) >= 0.5).cast("double"))
        hashed = lambda df: hashed_counts(stop_free_tokens(df))
        scored = modeling.logistic_regression().fit(hashed(own)).transform(hashed(new)).collect()
        assert all(math.isclose(found[(r.id, tag)].p_applies, r.probability[1], abs_tol=1e-6) for r in scored)
    assert found[(1, "insult")].applies and not found[(3, "insult")].applies
    assert found[(1, "insult")].p_applies == found[(2, "insult")].p_applies
    assert {(found[(k, "threat")].p_applies, found[(k, "white")].p_applies) for k in range(1, 5)} == {(None, 1.0)}
