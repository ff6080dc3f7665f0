"""Staff classifiers: the laws of their scores, and saved models reload."""

from __future__ import annotations

import tempfile
from threading import Barrier

from pyspark.sql import functions as F

from cdrscope.plans import jobs, staff


def test_scores_follow_the_laws(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    features = jobs.staff_features_job(spark, folder).checkpoint()
    eligible = features.count()
    root = tempfile.mkdtemp(prefix="cdrscope-models-")
    scores, best = staff.predict_with_best(features, root)
    rows = scores.collect()
    assert len(rows) == eligible == len({r["hash_number_A"] for r in rows})
    for r in rows:
        assert 0.0 <= r["probability"] <= 1.0
        assert r["prediction"] == (1 if r["probability"] >= 0.5 else 0)
    assert best.family in staff.MODEL_FAMILIES
    assert best.held_out_auc is None or 0.0 <= best.held_out_auc <= 1.0
    assert features.where(F.col("label").isNotNull()).count() > 20


def test_saved_model_reloads_and_reports(spark, data_dir):
    from pyspark.ml import PipelineModel

    features = jobs.staff_features_job(spark, f"{data_dir}/sf0.1").checkpoint()
    path = tempfile.mkdtemp(prefix="cdrscope-nb-") + "/model"
    scores, fitted = staff.train_and_score(features, "naive_bayes", path)
    line = staff.report(fitted, path)
    assert "naive_bayes" in line and path in line
    again = staff.score(PipelineModel.load(path), features, only_label=fitted.only_label)
    cols = ["hash_number_A", "probability", "prediction"]
    assert scores.select(*cols).exceptAll(again.select(*cols)).count() == 0


def test_few_labelled_rows_are_tuned_too(spark):
    """Made-up subscribers, 8 of them labelled; the second feature gives the label away."""
    from pyspark.ml.feature import VectorAssembler

    rows = [(f"s{i}", float(i % 2), 1.0, float(5 * (i % 2))) for i in range(8)]
    table = spark.createDataFrame(rows, "hash_number_A string, label double, a double, b double")
    features = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(table)
    for family, settings in (("naive_bayes", 3), ("random_forest", 4)):
        _, best, means = staff.tune(family, features)
        assert len(means) == settings and max(means) == 1.0 and best
    assert staff.tune("naive_bayes", features.limit(2))[2] == []


def test_model_report(spark, monkeypatch):
    """Made-up subscribers whose first feature gives the label away; then all with one label."""
    monkeypatch.setattr(staff, "MODEL_FAMILIES", ["naive_bayes", "random_forest"])
    rows = [(f"s{i}", None if i % 5 == 0 else float(i % 2), float(5 * (i % 2)), 1.0) for i in range(60)]
    features = spark.createDataFrame(rows, "hash_number_A string, label double, a double, b double").coalesce(1)
    bayes, forest = staff.compare_models(features).collect()
    assert bayes["model"] == "staff_naive_bayes" and forest["model"] == "staff_random_forest"
    assert bayes[1:3] == forest[1:3] and sum(bayes[1:3]) == 48
    assert bayes["held_out_auc"] == forest["held_out_auc"] == 1.0
    assert bayes["smoothing"] in (10.0, 5.0, 1.0) and forest["max_depth"] in (3, 5, 7, 10)
    assert bayes["max_depth"] is forest["smoothing"] is forest["regularisation"] is None
    alike = staff.compare_models(features.where("label is null or label = 1")).collect()
    assert all(sum(r[1:3]) == 24 and r[3:] == (None,) * 5 for r in alike)


def test_settings_are_tried_side_by_side(spark, monkeypatch):
    """Made-up subscribers; each trial waits until the other three have come as far."""
    from pyspark.ml.feature import VectorAssembler

    met = Barrier(4)
    monkeypatch.setattr(staff, "_area_under_roc", lambda scored: float(met.wait(timeout=60) >= 0))
    rows = [(f"s{i}", float(i % 2), float(i % 2)) for i in range(10)]
    table = spark.createDataFrame(rows, "hash_number_A string, label double, a double")
    features = VectorAssembler(inputCols=["a"], outputCol="features").transform(table)
    assert staff.tune("random_forest", features)[2] == [1.0] * 4


def _wait_for_all(monkeypatch):
    """Let each family's training wait until all four have begun."""
    met = Barrier(4)

    def train(features, family, key):
        met.wait(timeout=60)
        return staff.StaffModel(family, None, {"gbt": 0.9}.get(family), 0.0, {})

    monkeypatch.setattr(staff, "train", train)


def test_best_model_comes_from_families_trained_side_by_side(spark, monkeypatch):
    _wait_for_all(monkeypatch)
    features = spark.createDataFrame([("s1", 1.0, 0.0)], "hash_number_A string, label double, a double")
    scores, best = staff.predict_with_best(features, tempfile.mkdtemp(prefix="cdrscope-models-"))
    assert best.family == "gbt" and scores.count() == 1


def test_report_trains_the_families_side_by_side(spark, monkeypatch):
    """Made-up subscribers of both labels."""
    _wait_for_all(monkeypatch)
    rows = [(f"s{i}", float(i % 2), 0.0) for i in range(40)]
    report = staff.compare_models(spark.createDataFrame(rows, "hash_number_A string, label double, a double"))
    assert [r["model"] for r in report.collect()] == [staff.MODEL_NAMES[f] for f in staff.MODEL_FAMILIES]
