"""Edge cases of the row-level operators and the metric formulas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from commentlab.functions.columns import binarize, id_is_valid, type_label
from commentlab.operators import clean, metrics, text


def test_tokenizer_keeps_empty_tokens_and_punctuation(spark):
    df = spark.createDataFrame([(1, "You  are an IDIOT!"), (2, " a\tb\n\nc  "), (3, "The, the don't"),
                                (4, ""), (5, "   ")], "id long, comment_text string")
    out = {r.id: (list(r.words), list(r.stop_free))
           for r in text.remove_stop_words(text.tokenize(df)).collect()}
    assert out[1] == (["you", "", "are", "an", "idiot!"], ["", "idiot!"])
    assert out[2] == (["", "a", "b", "", "c"], ["", "b", "", "c"])
    assert out[3] == (["the,", "the", "don't"], ["the,"])
    assert out[4] == ([""], [""])
    assert out[5] == ([], [])


def test_hash_buckets_match_murmur3(spark):
    expected = {"": 372, "a": 467, "scum": 910, "idiot": 96, "idiot!": 423, "stupid": 0, "é": 903}
    df = spark.createDataFrame([(i, [w]) for i, w in enumerate(expected)], "id long, stop_free array<string>")
    entries = text.sparse_entries(text.hashed_counts(df), "features", keep=["id"]).collect()
    words = list(expected)
    assert {words[r.id]: r.bucket for r in entries} == expected
    assert all(r.n == 1 for r in entries)


def test_bucket_counts_sum_to_token_count(spark):
    df = spark.createDataFrame([(1, "cat dog cat"), (1, "cat dog cat"), (1, "owl"), (2, "emu yak emu the")],
                               "id long, comment_text string")
    rows = text.bucket_counts(df).groupBy("id").agg(F.sum("n").alias("n")).collect()
    # Each distinct (id, text) counts once; "the" is a stop word.
    assert {r.id: r.n for r in rows} == {1: 4, 2: 3}


ARGMAX_CASES = [
    ((0.0, 0.0, 0.0, 0.7, 0.1), "insult"),
    ((0.0, 0.0, 0.4, 0.4, 0.0), "obscene"),
    ((0.0, 0.0, 0.0, 0.0, 0.0), "threat"),
    ((None, None, None, 0.0, None), "insult"),
    ((None, None, None, None, None), "NotApplicable"),
    ((-1.0, -1.0, -1.0, -1.0, -1.0), "NotApplicable"),
    ((0.0, 0.9, 0.0, float("nan"), 0.0), "insult"),
]


def test_argmax_ties_fallback_and_nan(spark):
    schema = "severe_toxicity double, threat double, obscene double, insult double, identity_attack double"
    df = spark.createDataFrame([c for c, _ in ARGMAX_CASES], schema)
    got = [r[0] for r in df.select(type_label(null_as_zero=False)).collect()]
    assert got == [e for _, e in ARGMAX_CASES]


def test_argmax_positive_variant(spark):
    schema = "severe_toxicity double, threat double, obscene double, insult double, identity_attack double"
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 0.0), (None, float("nan"), 0.0, 0.0, 0.0),
                                (0.2, 0.2, 0.0, 0.0, 0.0)], schema)
    got = [r[0] for r in df.select(type_label(require_positive=True)).collect()]
    assert got == ["NotApplicable", "NotApplicable", "threat"]


def test_string_ids_and_targets(spark):
    df = spark.createDataFrame([("12",), ("9 lives",), ("x1",), ("-1",), (" 3",), (None,)], "id string")
    kept = [r.id for r in df.filter(id_is_valid(df)).collect()]
    assert kept == ["12", "9 lives"]
    scores = spark.createDataFrame([(0.49,), (0.5,), (float("nan"),)], "t double")
    assert [r[0] for r in scores.select(binarize("t")).collect()] == [0, 1, 1]


def test_fill_touches_only_strings(spark):
    df = spark.createDataFrame([(1, None, None)], "id long, comment_text string, target double")
    row = clean.fill_missing_strings(df).collect()[0]
    assert row.comment_text == "0.0" and row.target is None


def test_quarantine_and_filter_partition_the_input(spark):
    df = spark.createDataFrame([(1, 0.1, "a"), (-1, 0.1, "b"), (2, None, "c"), (3, 0.2, None), (-1, None, None)],
                               "id long, target double, comment_text string")
    good = clean.filter_valid(df).count()
    bad = clean.quarantine_invalid(df).collect()
    assert good + len(bad) == df.count()
    assert sorted(r.reason for r in bad) == ["bad_id", "bad_id", "null_target", "null_text"]


def test_whole_word_rule(spark):
    df = spark.createDataFrame([("You IDIOT!",), ("idiotic",), ("moron_x",), ("stupid2",), ("trash",)], "t string")
    got = [r[0] for r in df.select(metrics.contains_word("t", metrics.RULE_WORDS_TOXIC)).collect()]
    assert got == [True, False, True, False, True]


def _cells(spark, matrix):
    rows = [(i, j, int(n)) for i, row in enumerate(matrix) for j, n in enumerate(row)]
    return spark.createDataFrame(rows, "label int, prediction int, n long")


# Large confusion matrices with known metric values
# (accuracy, weighted precision, weighted recall, weighted F1).
GOLDEN = [
    ([[164748, 923], [29245, 1281]],
     (0.8462361809813606, 0.807544566396445, 0.8462361809813606, 0.7857626687660546)),
    ([[154514, 1607, 159, 8, 4, 0], [28822, 1646, 72, 1, 0, 0], [4327, 125, 181, 1, 1, 0],
      [2853, 72, 4, 0, 0, 0], [2352, 39, 3, 0, 0, 0], [628, 10, 2, 0, 0, 0]],
     (0.7918766556417178, 0.7150092706965465, 0.7918766556417179, 0.7160229068385981)),
    ([[165477, 0], [30077, 0]],
     (0.8461959356494881, 0.7160475615097126, 0.8461959356494881, 0.7757005068455083)),
]


@pytest.mark.parametrize("matrix,expected", GOLDEN)
def test_published_metrics(spark, matrix, expected):
    row = metrics.weighted_metrics(_cells(spark, matrix)).collect()[0]
    got = (row.accuracy, row.weighted_precision, row.weighted_recall, row.weighted_f1)
    for g, e in zip(got, expected):
        assert math.isclose(g, e, rel_tol=1e-12)


def test_confusion_cells_zero_fill(spark):
    pairs = spark.createDataFrame([("a", "a"), ("a", "b"), ("c", "a")], "label string, prediction string")
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_cells(pairs).collect()}
    assert len(cells) == 9 and cells[("a", "a")] == 1 and cells[("b", "b")] == 0


def test_roc_auc_with_ties(spark):
    scored = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.1), (0, 0.7)], "label int, score double")
    auc = metrics.roc_auc(scored).collect()[0].auc
    # Positives 0.9, 0.7; negatives 0.9, 0.1, 0.7: wins 0.5 + 1 + 1 and 0 + 1 + 0.5 over 6 pairs.
    assert math.isclose(auc, 4.0 / 6.0)


def test_roc_auc_matches_all_pairs(spark):
    import random
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), round(rng.random() ** 3, 2)) for _ in range(400)]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    scored = spark.createDataFrame(rows, "label int, score double")
    auc = metrics.roc_auc(scored, partitions=5).collect()[0].auc
    assert math.isclose(auc, wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_per_comment_reduction_extremes(spark):
    from commentlab.operators.comments import comments_per_id
    lo, hi = -(2 ** 63), 2 ** 63 - 1
    rows = [(1, 0.1, 5, lo, 0.0), (1, 0.7, 5, 3, 0.6), (1, 0.9, 4, -10, 0.9),
            (2, 0.2, 3, None, None), (2, 0.8, 2, 7, 0.9),
            (3, float("nan"), 1, hi, 0.5)]
    df = spark.createDataFrame(rows, "id long, target double, toxicity_annotator_count long, "
                                     "publication_id long, asian double")
    got = {r.id: r for r in comments_per_id(df, identities=["asian"]).collect()}
    assert (got[1].publication_id, got[1].toxic, got[1].mentions_asian, got[1].n_annotators) == (lo, 1, 1, 5)
    assert (got[2].publication_id, got[2].toxic, got[2].mentions_asian) == (None, 0, 0)
    assert (got[3].publication_id, got[3].toxic, got[3].best_target) == (hi, 1, None)
