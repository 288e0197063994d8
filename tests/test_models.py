"""Model, scoring, comparison and report behaviour."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from commentlab.jobs import evaluation, models
from commentlab.operators import metrics
from commentlab.plans import modeling


@pytest.fixture(scope="module")
def separable(spark):
    # Made-up comments: toxic ones contain a marker word, the rest do not.
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        words = ["council", "budget", "road", "school", "river"][i % 5]
        text = f"the {words} plan {'zzbad ' if toxic else ''}today {i % 7}"
        rows.append((i, text, int(toxic)))
    df = spark.createDataFrame(rows, "id long, comment_text string, target_label int")
    return modeling.modelling_table(df.withColumn(modeling.INDEX_COL, F.col("target_label").cast("double")))


@pytest.mark.parametrize("kind,params", [("lr", {}), ("rf", {"feature_subset": "all"})])
def test_learners_separate_marked_comments(separable, kind, params):
    model = modeling.fit_classifier(separable.filter("split = 'train'"), kind, 1000, **params)
    scored = model.transform(separable.filter("split = 'test'")).collect()
    acc = sum(r.prediction == r.target_label for r in scored) / len(scored)
    assert acc >= 0.95
    assert all(math.isclose(sum(r.probability), 1.0, rel_tol=1e-9) for r in scored)


def test_lr_probability_matches_coefficients(separable):
    model = modeling.fit_classifier(separable.filter("split = 'train'"), "lr", 100)
    lr = model.stages[-1]
    w, b = lr.coefficients, lr.intercept
    for r in model.transform(separable.filter("split = 'test'")).limit(20).collect():
        z = float(r.features.dot(w)) + b
        assert math.isclose(r.probability[1], 1.0 / (1.0 + math.exp(-z)), rel_tol=1e-9)


def test_threshold_curve_equals_brute_force(spark):
    # Made-up scores with ties.
    rows = [(k % 3 == 0 and 1 or 0, (k * 7 % 10) / 10) for k in range(40)]
    got = sorted(tuple(r) for r in metrics.threshold_curve(
        spark.createDataFrame(rows, "label int, score double")).collect())
    positives = sum(y for y, _ in rows)
    want = []
    for t in sorted({p for _, p in rows}):
        hit = [y for y, p in rows if p >= t]
        want.append((t, len(hit), sum(hit), sum(hit) / len(hit), sum(hit) / positives))
    assert got == want
    none = metrics.threshold_curve(spark.createDataFrame([(0, 0.5)], "label int, score double")).collect()
    assert [tuple(r) for r in none] == [(0.5, 1, 0, 0.0, None)]


def test_identity_audit_covers_the_test_rows(spark, data_dir):
    n_test = models.experiment_lr_target(spark, data_dir).first().n_test
    rates = models.identity_false_positive_rates(spark, data_dir).collect()
    assert len(rates) == 24
    assert all(r.n_mentioned + r.n_other == n_test and r.n_flagged <= r.n_nontoxic <= r.n_mentioned for r in rates)


def test_topic_breakdown_adds_up_to_the_experiment(spark, data_dir):
    exp = models.experiment_lr_target(spark, data_dir).collect()[0]
    by_topic = models.metrics_by_topic(spark, data_dir).collect()
    assert sum(r.n for r in by_topic) == exp.n_test
    weighted = sum(r.n * r.accuracy for r in by_topic) / exp.n_test
    assert math.isclose(weighted, exp.accuracy, rel_tol=1e-9)


def test_metrics_report_file(spark, data_dir):
    out = tempfile.mkdtemp(prefix="report-") + "/rules"
    lines = evaluation.metrics_report(spark, data_dir, out).orderBy("line_no").collect()
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.read().split("\n")[:-1] == [r.line for r in lines]
    assert lines[0].line == "Confusion Matrix for Rule Model 1:"
    acc = float(lines[[r.line for r in lines].index("Accuracy for Rule Model 1:") + 1].line)
    expected = evaluation.classification_metrics(spark, data_dir).collect()[0].accuracy
    assert math.isclose(acc, expected, rel_tol=1e-9)
    with pytest.raises(FileExistsError):
        evaluation.metrics_report(spark, data_dir, out)


def test_tuning_hashes_once_and_scores_like_single_fits(spark, small_dir):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from commentlab.plans import prepare
    from commentlab.sources.tables import comment_rows
    prepared = prepare.prepare_comments(comment_rows(spark, small_dir))
    table = modeling.tuning_table(prepared)
    assert not {"comment_text", "stop_free"} & set(table.columns)
    grid = {(r.num_features, r.reg_param): r.mean_f1 for r in modeling.grid_search(table, "target").collect()}
    assert list(grid) == [(n, r) for n in (10, 100, 1000) for r in (0.1, 0.01)]
    # One setting again, from tokens, one fold at a time.
    tokens = modeling.modelling_table(prepared)
    train = modeling.label_dictionary(tokens, "target").transform(tokens).filter("split = 'train'")
    evaluator = MulticlassClassificationEvaluator(labelCol=modeling.INDEX_COL, metricName="f1")
    scores = [evaluator.evaluate(modeling.fit_classifier(train.filter(f"fold != {k}"), "lr", 100, reg_param=0.1)
                                 .transform(train.filter(f"fold = {k}"))) for k in range(3)]
    assert math.isclose(grid[(100, 0.1)], sum(scores) / 3, abs_tol=1e-6)


def test_fits_in_threads_share_no_job_settings(spark):
    import threading
    started, context = threading.Barrier(4), spark.sparkContext

    def task(k):
        context.setLocalProperty("test.own", str(k))
        started.wait(60)
        seen = context.getLocalProperty("test.own")
        started.wait(60)
        context.setLocalProperty("test.own", None)
        return seen

    assert modeling.run_together(spark, [lambda k=k: task(k) for k in range(4)], 4) == ["0", "1", "2", "3"]


def test_lower_casing_does_not_depend_on_the_locale(spark):
    rows = spark.createDataFrame([(k, t, float(k % 2)) for k, t in enumerate(["INSIPID", "calm"] * 20)],
                                 f"id long, comment_text string, {modeling.INDEX_COL} double")
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))  # here the lower case of I has no dot
    try:
        model = modeling.text_pipeline("lr").fit(rows)
        out = [r.probability[1] for r in model.transform(
            spark.createDataFrame([("INSIPID",), ("insipid",)], "comment_text string")).collect()]
    finally:
        locale.setDefault(before)
    assert out[0] == out[1]


@pytest.mark.parametrize("build", [modeling.modelling_table, modeling.tuning_table])
def test_no_partition_holds_more_rows_than_a_forest_task_can_read(spark, monkeypatch, build):
    monkeypatch.setattr(modeling, "ROWS_PER_PARTITION", 50)
    rows = spark.range(0, 1000, 1, 2).select("id", F.lit("some words").alias("comment_text"))
    table = build(rows)
    sizes = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 60
    assert table.select("id").distinct().count() == 1000
    table.unpersist()
