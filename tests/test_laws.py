"""Laws and brute-force checks for jobs whose result has no exact SQL statement."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import io
import math
import re

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from commentlab.jobs import cleaning, models, sampling, text
from commentlab.operators import revisions
from commentlab.plans import prepare
from commentlab.sources.tables import comment_rows

_STOP: set[str] = set()


def _stop_words() -> set[str]:
    if not _STOP:
        _STOP.update(w.lower() for w in StopWordsRemover.loadDefaultStopWords("english"))
    return _STOP


def _valid_rows(spark, data_dir):
    return cleaning.filter_valid_comments(spark, data_dir)


def _tokens(textvalue):
    words = re.split(r"[ \t\n\x0b\f\r]", textvalue.lower())
    while words and words[-1] == "":
        words.pop()
    return [w for w in words if w.lower() not in _stop_words()]


def test_bernoulli_sample_bounds(spark, data_dir):
    n = comment_rows(spark, data_dir).count()
    k = sampling.bernoulli_sample_comments(spark, data_dir).count()
    assert abs(k - n / 2) <= 2 * math.sqrt(n)


def test_downsample_keeps_all_toxic(spark, data_dir):
    out = sampling.downsample_nontoxic(spark, data_dir)
    valid = _valid_rows(spark, data_dir)
    toxic = valid.filter((F.col("target") >= 0.5) | F.isnan("target")).count()
    n0 = valid.count() - toxic
    assert out.filter("label = 1").count() == toxic
    assert abs(out.filter("label = 0").count() - n0 / 2) <= 2 * math.sqrt(n0)


def test_prepare_bounds_and_labels(spark, data_dir):
    prepared = cleaning.prepare_comments(spark, data_dir)
    valid = _valid_rows(spark, data_dir)
    n1 = valid.filter((F.col("target") >= 0.5) | F.isnan("target")).count()
    n0 = valid.count() - n1
    assert prepared.filter("target = 1").count() == n1
    assert abs(prepared.filter("target = 0").count() - n0 / 2) <= 2 * math.sqrt(n0)


def test_shuffle_is_a_permutation(spark, data_dir):
    out = sampling.shuffle_comments(spark, data_dir).collect()
    assert sorted(r.position for r in out) == list(range(1, len(out) + 1))
    src = _valid_rows(spark, data_dir).select("id", "comment_text").collect()
    assert collections.Counter((r.id, r.comment_text) for r in out) == \
        collections.Counter((r.id, r.comment_text) for r in src)


def test_split_does_not_depend_on_partitioning(spark, data_dir):
    a = {(r.id, r.split) for r in sampling.train_test_split(spark, data_dir).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = {(r.id, r.split) for r in sampling.train_test_split(spark, data_dir).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b
    ids = {i for i, _ in a}
    test_ids = {i for i, s in a if s == "test"}
    assert abs(len(test_ids) - 0.2 * len(ids)) <= 4 * math.sqrt(0.16 * len(ids))


def test_token_frequency_brute_force(spark, small_dir):
    rows = {(r.id, r.comment_text) for r in _valid_rows(spark, small_dir).collect()}
    occ, docs = collections.Counter(), collections.defaultdict(set)
    for i, t in rows:
        for w in _tokens(t):
            if w:
                occ[w] += 1
                docs[w].add(i)
    expected = sorted(occ.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:100]
    got = text.token_frequency(spark, small_dir).orderBy("rank").collect()
    assert [(r.token, r.n_occurrences, r.n_comments) for r in got] == \
        [(w, n, len(docs[w])) for w, n in expected]


def test_approximate_token_counts(spark, small_dir):
    texts = [r.comment_text for r in _valid_rows(spark, small_dir).collect()]
    counts = collections.Counter(w for t in texts for w in _tokens(t) if w)
    est = text.approx_distinct_tokens(spark, small_dir).collect()[0].approx_distinct
    assert abs(est - len(counts)) <= 0.05 * len(counts)
    top = text.approx_top_tokens(spark, small_dir).collect()
    kth = sorted(counts.values(), reverse=True)[19]
    assert len(top) == 20
    assert all(counts[r.token] >= 0.98 * kth and abs(r.approx_count - counts[r.token]) <= 0.01 * counts[r.token]
               for r in top)


def test_quantiles_rank_bounds(spark, data_dir):
    from commentlab.jobs import analytics
    got = analytics.approx_target_quantiles(spark, data_dir).collect()
    vals = collections.defaultdict(list)
    rows = comment_rows(spark, data_dir).filter("comment_text is not null and target is not null and id >= 0")
    for r in rows.select("publication_id", "target").collect():
        if not math.isnan(r.target):
            vals[r.publication_id].append(r.target)
    for r in got:
        v = sorted(vals[r.publication_id])
        assert r.n == len(v) and r.p50 <= r.p90 <= r.p99
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = v.index(x) + 1
            hi = len(v) - v[::-1].index(x)
            target_rank = math.ceil(q * len(v))
            assert min(abs(rank - target_rank) for rank in range(lo, hi + 1)) <= 0.01 * len(v) + 1


def test_merge_revisions_matches_sequential_replay(spark):
    # Made-up comment rows and revisions covering every action order.
    t = [dt.datetime(2018, 1, d) for d in range(1, 9)]
    base = spark.createDataFrame(
        [(1, "one", 0.1, 5), (1, "one", 0.1, 5), (2, "two", 0.9, 4), (3, "three", 0.2, 4), (3, "three!", 0.2, 4),
         (4, "four", 0.6, 3), (4, "four v2", 0.7, 6)],
        "id long, comment_text string, target double, toxicity_annotator_count long")
    for c in revisions.SCORE_COLUMNS[1:]:
        base = base.withColumn(c, F.lit(0.0))
    revs = spark.createDataFrame(
        [(1, t[0], " Rescore", None, 0.8, 9), (1, t[1], "remove", None, None, None),
         (1, t[1], "add", "one again", 0.3, 2), (2, t[2], "REMOVE ", None, None, None),
         (2, t[3], "rescore", None, 0.5, 7), (5, t[0], "rescore", None, 0.5, 3), (5, t[4], "add", "five", 0.4, 3),
         (5, t[4], "add", "five", 0.4, 3), (6, t[5], "bogus", None, 0.1, 1), (4, t[6], "rescore", None, 0.2, 8),
         (4, t[6], "rescore", None, 0.9, 8)],
        "id long, revised_at timestamp, action string, comment_text string, target double, "
        "toxicity_annotator_count long")
    for c in revisions.SCORE_COLUMNS[1:]:
        revs = revs.withColumn(c, F.lit(None).cast("double"))
    got = {r.id: (r.comment_text, r.target, r.toxicity_annotator_count, r.last_revised_at)
           for r in revisions.merge_revisions(base, revs).collect()}
    # Sequential replay: id 3's top rows differ, so it has no base row.
    state = {1: ("one", 0.1, 5, None), 2: ("two", 0.9, 4, None), 4: ("four v2", 0.7, 6, None)}
    order = {"remove": 0, "add": 1, "rescore": 2}
    rows = sorted(((r.id, r.revised_at, r.action.strip().lower(), r.comment_text, r.target,
                    r.toxicity_annotator_count) for r in revs.collect()),
                  key=lambda x: (x[1], order.get(x[2], 9), x[5] or -1, x[4] if x[4] is not None else -1))
    for i, ts, action, txt, target, tac in rows:
        if action == "remove":
            state.pop(i, None)
        elif action == "add":
            state[i] = (txt, target, tac, ts)
        elif action == "rescore" and i in state:
            state[i] = (state[i][0], target, tac, ts)
    assert got == state
    again = revisions.merge_revisions(
        revisions.merge_revisions(base, revs).drop("last_revised_at"), revs)
    assert {r.id for r in again.collect()} == set(state)


def test_late_revisions_do_not_undo_newer_ones(spark, tmp_path):
    # Made-up comments and revisions; each list is merged on its own, in this order.
    schema = "id long, comment_text string, target double, toxicity_annotator_count long"
    zeros = {c: F.lit(0.0) for c in revisions.SCORE_COLUMNS[1:]}
    base = spark.createDataFrame([(1, "one", 0.1, 5), (2, "two", 0.2, 5), (3, "three", 0.3, 5)], schema).withColumns(zeros)
    day = lambda d: dt.datetime(2018, 1, d)
    deliveries = [[(1, "one", 0.9, 6, day(5), "rescore"), (2, None, None, None, day(5), "remove")],
                  [(1, "one", 0.4, 9, day(2), "rescore"), (2, "two", 0.5, 9, day(2), "add"),
                   (3, "three", 0.6, 9, day(2), "rescore")],
                  [(2, "two again", 0.7, 1, day(6), "add")]]
    for rows in deliveries:
        revs = spark.createDataFrame(rows, schema + ", revised_at timestamp, action string").withColumns(zeros)
        merged = revisions.merge_in_place(spark, str(tmp_path / "table"), revs, initial=base)
    got = {r.id: (r.comment_text, r.target, r.last_revised_at) for r in merged.collect()}
    assert got == {1: ("one", 0.9, day(5)), 2: ("two again", 0.7, day(6)), 3: ("three", 0.6, day(2))}


def test_copies_of_a_row_are_separate_draws(spark, tmp_path, data_dir):
    path = str(tmp_path / "copies")
    one = comment_rows(spark, data_dir).filter("target < 0.5 AND id >= 0 AND comment_text IS NOT NULL").limit(1)
    one.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(1000)))).drop("copy").write.parquet(path)
    prepared = prepare.prepare_comments(spark.read.parquet(path))
    assert 400 < prepared.count() < 600
    assert prepared.count() == prepared.count()
    plan = prepared._jdf.queryExecution().executedPlan().toString()
    assert "publication_id" not in plan


def test_models_beat_majority(spark, data_dir):
    for job in (models.logreg_binary, models.forest_binary):
        out = job(spark, data_dir).collect()
        assert all(0.0 <= r.p_toxic <= 1.0 for r in out)
        m = max(collections.Counter(r.label for r in out).values()) / len(out)
        acc = sum(r.label == r.prediction for r in out) / len(out)
        assert acc >= m - 0.02


def test_experiment_laws(spark, data_dir):
    row = models.experiment_lr_type(spark, data_dir).collect()[0]
    assert math.isclose(row.weighted_recall, row.accuracy, rel_tol=1e-12)
    assert row.best_num_features in (10, 100, 1000) and row.best_reg_param in (0.1, 0.01)
    assert all(0 <= v <= 1 for v in (row.accuracy, row.weighted_precision, row.weighted_f1))


def test_best_params_is_grid_maximum(spark, small_dir):
    grid = models.grid_search(spark, small_dir).collect()
    best = models.best_params(spark, small_dir).collect()
    assert len(grid) == 6 and len(best) == 1
    assert math.isclose(best[0].mean_f1, max(r.mean_f1 for r in grid))


def test_shuffle_with_many_small_buckets(spark, data_dir):
    from commentlab.operators.sampling import shuffle_positions
    rows = _valid_rows(spark, data_dir).select("id", "comment_text")
    out = shuffle_positions(rows, rows_per_bucket=37).collect()
    assert sorted(r.position for r in out) == list(range(1, len(out) + 1))
    assert collections.Counter(r.id for r in out) == collections.Counter(r.id for r in rows.collect())
