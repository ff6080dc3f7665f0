"""Classifiers that tell staff of the client company from other subscribers.

Eligible subscribers are those active enough in the ad log (at least 50
distinct requests). Their features are the TF-IDF weights of the 50 apps
most dependent on the label (chi-square), 0 when unused, plus the four
geo/behaviour cluster values, 0 when missing. Labelled eligible subscribers
are split 80/20; each model family is tuned on the 80% and judged by area
under the ROC curve on the held-out 20%. All fitting is MLlib, so it is
distributed like any other Spark job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrscope.operators.apps import active_subscribers, app_usage_tfidf, chi_square_top_apps
from cdrscope.sources.tables import KEY

CLUSTER_COLUMNS = ["number_geo_clusters", "geo_cluster_error", "number_beh_clusters", "beh_cluster_error"]
LOG = logging.getLogger("cdrscope.staff")
SEED = 20171207
HELD_OUT = 0.2
MODEL_FAMILIES = ["logistic", "naive_bayes", "random_forest", "gbt"]
MODEL_NAMES = {family: f"staff_{family}" for family in MODEL_FAMILIES} | {"logistic": "staff_logistic_model"}
REPORT_COLUMNS = ("model string, training_rows long, held_out_rows long, held_out_auc double, "
                  "regularisation double, elastic_net double, smoothing double, max_depth int")
LABEL_METADATA = {"ml_attr": {"type": "nominal", "name": "label", "vals": ["0", "1"]}}
FOLDS = 3
VALIDATION_PARTS = 5
ROWS_PER_TASK = 20_000
FITS_AT_ONCE = 4


def staff_features(counts: DataFrame, labels: DataFrame, cluster_features: DataFrame,
                   requests: DataFrame, key: str = KEY) -> DataFrame:
    """(key, label or NULL, feature columns) for every eligible subscriber."""
    top = chi_square_top_apps(counts, labels, key)
    apps = [r["app_bundle"] for r in top.select("app_bundle").collect()]
    eligible = active_subscribers(requests, key)
    tfidf = app_usage_tfidf(counts, key).join(F.broadcast(top.select("app_bundle")), "app_bundle")
    app_cols = [f"app_{i:02d}" for i in range(len(apps))]
    if apps:
        wide = tfidf.groupBy(key).pivot("app_bundle", apps).agg(F.first("tfidf"))
        wide = wide.select(key, *[F.col(f"`{a}`").alias(c) for a, c in zip(apps, app_cols)])
        base = eligible.join(wide, key, "left")
    else:
        base = eligible
    base = base.join(cluster_features.select(key, *CLUSTER_COLUMNS), key, "left")
    base = base.join(labels.select(key, "label"), key, "left")
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in app_cols + CLUSTER_COLUMNS]
    # Declared as a two-valued nominal column, so every model knows there
    # are two classes even when a fold happens to hold only one.
    label = F.col("label").cast("double").alias("label", metadata=LABEL_METADATA)
    return base.select(key, label, *filled)


def _feature_columns(features: DataFrame, key: str) -> list[str]:
    return [c for c in features.columns if c not in (key, "label")]


def _estimator(family: str):
    """The family's estimator, its grid, and the parts to tune with: (number, those held out in turn)."""
    cross_validation, one_fifth = (FOLDS, range(FOLDS)), (VALIDATION_PARTS, [0])
    if family == "logistic":
        model = LogisticRegression(maxIter=100, labelCol="label")
        grid = (ParamGridBuilder()
                .addGrid(model.regParam, [1.0, 0.5, 0.2, 0.05])
                .addGrid(model.elasticNetParam, [0.5, 0.2, 0.07, 0.01]).build())
        return model, grid, cross_validation
    if family == "naive_bayes":
        model = NaiveBayes(modelType="multinomial", labelCol="label")
        return model, ParamGridBuilder().addGrid(model.smoothing, [10.0, 5.0, 1.0]).build(), cross_validation
    if family == "random_forest":
        model = RandomForestClassifier(numTrees=100, labelCol="label", seed=SEED)
        return model, ParamGridBuilder().addGrid(model.maxDepth, [3, 5, 7, 10]).build(), one_fifth
    if family == "gbt":
        model = GBTClassifier(maxIter=50, labelCol="label", seed=SEED)
        return model, ParamGridBuilder().addGrid(model.maxDepth, [3, 5, 8]).build(), one_fifth
    raise ValueError(f"unknown model family: {family}")


def _at_once(spark: SparkSession, call: Callable, items: Iterable) -> list:
    """``call(item)`` of every item, in order, with several running at a time.

    A fit is a long row of short jobs, which leave most of a cluster idle.
    """
    # Wrapped one by one: each thread needs job properties of its own.
    calls = [inheritable_thread_target(spark)(partial(call, item)) for item in items]
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(lambda run: run(), calls, chunksize=1)


def _compact(rows: DataFrame, count: int) -> DataFrame:
    """Solvers run a job per iteration, so few rows are best kept in few tasks."""
    return rows.repartition(count // ROWS_PER_TASK + 1).persist()


def _with_parts(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """Add ``_part``, dealing the rows of each label evenly, from part 0 on.

    Only the ids are sorted, one task per label; labelled subscribers are few.
    """
    deal = Window.partitionBy("label").orderBy(F.xxhash64(key), key)
    ids = rows.select(key, ((F.row_number().over(deal) - 1) % parts).alias("_part"))
    return rows.join(ids, key)


def tune(family: str, rows: DataFrame, key: str = KEY) -> tuple[object, dict, list[float]]:
    """The estimator, its best setting, and the mean area under ROC of every setting.

    With fewer rows than parts nothing can be held out, and the first setting
    is taken. Equal settings go to the first.
    """
    model, grid, (parts, held_out) = _estimator(family)
    count = rows.count()
    if count < parts:
        return model, grid[0], []
    dealt = _compact(_with_parts(rows, key, parts), count)
    # Parts that hold one label only say nothing about a setting.
    labels = dict(dealt.groupBy("_part").agg(F.count_distinct("label")).collect())

    def area(trial: tuple[int, dict]) -> float:
        part, setting = trial
        fitted = model.fit(dealt.where(F.col("_part") != part), setting)
        return _area_under_roc(fitted.transform(dealt.where(F.col("_part") == part))) if labels.get(part) == 2 else 0.0

    areas = _at_once(rows.sparkSession, area, [(part, setting) for part in held_out for setting in grid])
    dealt.unpersist()
    sums = [sum(areas[i::len(grid)]) for i in range(len(grid))]
    means = [s / len(held_out) for s in sums]
    return model, grid[means.index(max(means))], means


@dataclass
class StaffModel:
    family: str
    model: PipelineModel | None
    held_out_auc: float | None
    # The single label of a training part that held only one class, else None.
    only_label: float | None = None
    # The chosen setting, by parameter name.
    setting: dict | None = None


def _area_under_roc(scored: DataFrame) -> float:
    # Naive Bayes' raw predictions are not comparable between rows; probabilities are.
    evaluator = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="probability", metricName="areaUnderROC")
    return float(evaluator.evaluate(scored))


def _auc(scored: DataFrame) -> float | None:
    return _area_under_roc(scored) if scored.select("label").distinct().count() == 2 else None


def split_labelled(features: DataFrame) -> list[DataFrame]:
    """The labelled rows to learn from, and those held out; the same for every model family."""
    return features.where(F.col("label").isNotNull()).randomSplit([1 - HELD_OUT, HELD_OUT], seed=SEED)


def train(features: DataFrame, family: str, key: str = KEY) -> StaffModel:
    """Fit one model family on 80% of the labelled rows; AUC on the rest."""
    train_rows, test_rows = split_labelled(features)
    seen = train_rows.groupBy("label").count().collect()
    if not seen:
        # Nothing labelled to learn from: no model, every score is 0.
        return StaffModel(family, None, None, 0.0)
    assembler = VectorAssembler(
        inputCols=_feature_columns(features, key), outputCol="features", handleInvalid="keep")
    learn = _compact(assembler.transform(train_rows).select(key, "label", "features"), sum(r["count"] for r in seen))
    model, best, _ = tune(family, learn, key)
    setting = {param.name: value for param, value in best.items()}
    fitted = PipelineModel([assembler, model.fit(learn, best)])
    learn.unpersist()
    if len(seen) < 2:
        return StaffModel(family, fitted, None, seen[0]["label"], setting)
    return StaffModel(family, fitted, _auc(fitted.transform(test_rows)), None, setting)


def train_all(features: DataFrame, key: str = KEY) -> list[StaffModel]:
    """Every model family fitted on the same rows, side by side."""
    return _at_once(features.sparkSession, lambda family: train(features, family, key), MODEL_FAMILIES)


def score(model: PipelineModel | None, features: DataFrame, key: str = KEY,
          only_label: float | None = None) -> DataFrame:
    """(key, probability of label 1, prediction = probability >= 0.5).

    A model trained on one class only scores every row with that class;
    without a model every row scores 0.
    """
    if model is None:
        return features.select(key, F.lit(0.0).alias("probability"), F.lit(0).alias("prediction"))
    scored = model.transform(features)
    probs = vector_to_array(F.col("probability"))
    single = 1.0 if only_label == 1.0 else 0.0
    prob = F.when(F.size(probs) >= 2, probs[1]).otherwise(F.lit(single))
    return scored.select(
        key, prob.alias("probability"),
        F.when(prob >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def report(model: StaffModel, path: str | None = None) -> str:
    """Log and return a one-line account of a fitted model and its held-out AUC."""
    auc = "unknown (held-out part has one class or none)" if model.held_out_auc is None else f"{model.held_out_auc:.4f}"
    line = f"staff model {model.family}: held-out area under ROC {auc}"
    if path and model.model is not None:
        line += f"; saved to {path}"
    LOG.info(line)
    return line


def save(model: StaffModel, path: str) -> None:
    """Save a fitted model, replacing what is at ``path`` (no model, no files)."""
    if model.model is not None:
        model.model.write().overwrite().save(path)


def best_of(models: list[StaffModel]) -> StaffModel:
    """The model with the highest held-out AUC (unknown AUC ranks last)."""
    return max(models, key=lambda m: -1.0 if m.held_out_auc is None else m.held_out_auc)


def compare_models(features: DataFrame, key: str = KEY) -> DataFrame:
    """One row per model family: sizes of the two parts, held-out AUC and chosen settings.

    With a single label to learn from there is nothing to tell apart, so the
    models aren't fitted and AUC and settings are NULL.
    """
    learn, held_out = split_labelled(features)
    sizes = (learn.count(), held_out.count())
    separable = learn.select("label").distinct().count() == 2
    if separable:
        models = train_all(features, key)
    else:
        models = [StaffModel(family, None, None, setting={}) for family in MODEL_FAMILIES]
    rows = []
    for fitted in models:
        chosen = [fitted.setting.get(name) for name in ("regParam", "elasticNetParam", "smoothing", "maxDepth")]
        rows.append((MODEL_NAMES[fitted.family], *sizes, fitted.held_out_auc, *chosen))
    return features.sparkSession.createDataFrame(rows, REPORT_COLUMNS)


def train_and_score(features: DataFrame, family: str, model_path: str | None = None,
                    key: str = KEY) -> tuple[DataFrame, StaffModel]:
    """Fit a family, optionally save it, and score every eligible subscriber."""
    fitted = train(features, family, key)
    if model_path:
        save(fitted, model_path)
    return score(fitted.model, features, key, fitted.only_label), fitted


def predict_with_best(features: DataFrame, model_root: str, key: str = KEY,
                      output_path: str | None = None) -> tuple[DataFrame, StaffModel]:
    """Fit and save all four families, reload the best one and score with it."""
    fitted = train_all(features, key)
    for model in fitted:
        save(model, f"{model_root}/{model.family}")
    best = best_of(fitted)
    loaded = PipelineModel.load(f"{model_root}/{best.family}") if best.model is not None else None
    scores = score(loaded, features, key, best.only_label)
    if output_path:
        scores.write.mode("errorifexists").parquet(output_path)
    return scores, best
