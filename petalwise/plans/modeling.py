"""Model jobs over the sample tables: fits, holdout scores, CV and comparisons.

Unless a job says otherwise it uses the fixed holdout (``sample_id mod 5 =
0`` is test), group ``base_v1``, standard scaling fitted on the training
rows and the learner defaults of :mod:`petalwise.operators.learners`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalwise.operators import metrics as M
from petalwise.operators.samples import KEY, LABEL
from petalwise.plans.training import (
    TrainConfig,
    assign_folds,
    count_predictions,
    cross_validate,
    cv_summary,
    evaluate_model,
    fit_model,
    importances,
    load_inputs,
    predict_prepared,
    prepare,
    train_holdout_model,
    train_job,
)
from petalwise.session import scratch_path


def holdout_predictions(spark: SparkSession, tables_dir: str, learner: str) -> DataFrame:
    """Fit ``learner``, save its artifact, and score the holdout rows."""
    prepared, fit, _ = train_holdout_model(spark, load_inputs(spark, tables_dir), learner)
    return predict_prepared(fit.artifact, prepared.test()).select(KEY, LABEL, "prediction", "probability")


def random_forest_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced random forest: holdout predictions and probabilities."""
    return holdout_predictions(spark, tables_dir, "random_forest")


def logistic_regression_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced multinomial logistic regression: holdout predictions and probabilities."""
    return holdout_predictions(spark, tables_dir, "logistic_regression")


def gradient_boosting_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest boosted trees over all classes: holdout predictions and probabilities."""
    return holdout_predictions(spark, tables_dir, "gradient_boosting")


def _cv(spark: SparkSession, tables_dir: str, learner: str = "random_forest", k: int = 5) -> list[dict]:
    cfg = TrainConfig(learner=learner, split="holdout", cv_folds=k)
    prepared = prepare(spark, load_inputs(spark, tables_dir), cfg)
    return cross_validate(spark, prepared, cfg)


def cross_validation(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Mean and population deviation of fold accuracy (no row when ``k = 0``)."""
    folds = _cv(spark, tables_dir, k=k)
    schema = "n_folds long, cv_mean_accuracy double, cv_std_accuracy double"
    if not folds:
        return spark.createDataFrame([], schema)
    mean, std = cv_summary(folds)
    return spark.createDataFrame([(len(folds), mean, std)], schema)


def cv_folds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Sizes, accuracy and macro F1 of every cross-validation fold."""
    folds = _cv(spark, tables_dir, k=k)
    return spark.createDataFrame(
        [(r["fold"], r["n_train"], r["n_val"], r["accuracy"], r["macro_f1"]) for r in folds],
        "fold long, n_train long, n_val long, accuracy double, macro_f1 double",
    )


def _importances(spark: SparkSession, tables_dir: str, learner: str) -> DataFrame:
    prepared, fit, _ = train_holdout_model(spark, load_inputs(spark, tables_dir), learner, save=False)
    return spark.createDataFrame(importances(fit, prepared.features), "feature string, importance double")


def tree_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each feature in the fitted forest (sums to 1)."""
    return _importances(spark, tables_dir, "random_forest")


def linear_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute coefficient of each feature in the fitted logistic regression."""
    return _importances(spark, tables_dir, "logistic_regression")


def metrics_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation metrics of the fitted forest, as a run logs them."""
    prepared, fit, _ = train_holdout_model(spark, load_inputs(spark, tables_dir), save=False)
    return M.split_count_metrics(count_predictions(fit.artifact, prepared.data, ["split"]), prepared.classes)


def learner_comparison(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Holdout and cross-validated quality of the three learners on one split."""
    inputs = load_inputs(spark, tables_dir)
    base = TrainConfig(split="holdout", cv_folds=k)
    prepared = prepare(spark, inputs, base)
    folded = assign_folds(spark, prepared, k, base.seed) if k else None

    def run(learner: str):
        cfg = TrainConfig(learner=learner, split="holdout", cv_folds=k)
        fit = fit_model(prepared, cfg)
        val = evaluate_model(fit.artifact, prepared.test()).first()
        mean, std = cv_summary(cross_validate(spark, prepared, cfg, folded))
        acc, f1 = float(val["accuracy"]), float(val["macro_f1"])
        return (learner, acc, f1, mean, std, acc >= 0.85 and f1 >= 0.85)

    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(run, ("random_forest", "logistic_regression", "gradient_boosting")))
    return spark.createDataFrame(
        rows,
        "learner string, val_accuracy double, val_macro_f1 double, cv_mean_accuracy double, "
        "cv_std_accuracy double, passed boolean",
    )


def feature_group_comparison(spark: SparkSession, tables_dir: str, groups=("base_v1", "shape_v1", "all_v1")) -> DataFrame:
    """Holdout quality of the default forest on each feature group, same rows."""
    inputs = load_inputs(spark, tables_dir)

    def run(group: str):
        cfg = TrainConfig(group=group, split="holdout", require_all_measurements=True)
        prepared = prepare(spark, inputs, cfg)
        fit = fit_model(prepared, cfg)
        counts = {r["split"]: int(r["count"]) for r in prepared.data.groupBy("split").count().collect()}
        val = evaluate_model(fit.artifact, prepared.test()).first()
        return (
            group,
            len(prepared.features),
            counts.get("train", 0),
            counts.get("test", 0),
            float(val["accuracy"]),
            float(val["macro_f1"]),
        )

    with ThreadPoolExecutor(max_workers=len(groups)) as pool:
        rows = list(pool.map(run, groups))
    return spark.createDataFrame(
        rows,
        "group_name string, n_features long, rows_train long, rows_test long, val_accuracy double, val_macro_f1 double",
    )


TRAIN_JOB_COLUMNS = [
    "status",
    "rows_read",
    "rows_clean",
    "rows_train",
    "rows_test",
    "n_features",
    "cv_mean_accuracy",
    "cv_std_accuracy",
    "val_accuracy",
    "val_macro_f1",
    "passed",
]


def train_job_on_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end training job with its default parameters."""
    out = scratch_path(spark, "train_job")
    return train_job(spark, load_inputs(spark, tables_dir), TrainConfig(), out).select(*TRAIN_JOB_COLUMNS)


def train_from_snapshot(spark: SparkSession, tables_dir: str, version: int = 12) -> DataFrame:
    """The training job on the sample table pinned at a commit version."""
    out = scratch_path(spark, "train_job")
    cfg = TrainConfig(version=version)
    return train_job(spark, load_inputs(spark, tables_dir), cfg, out).select(
        F.col("version"),
        "status",
        "rows_read",
        "rows_clean",
        "rows_train",
        "rows_test",
        "n_features",
        "val_accuracy",
        "val_macro_f1",
        "passed",
    )


def _train_job_outputs(spark: SparkSession, tables_dir: str) -> str:
    """Run the training job (cross-validation does not change the model or its
    test-split reports, so it is off) and return its output folder."""
    out = scratch_path(spark, "train_job")
    train_job(spark, load_inputs(spark, tables_dir), TrainConfig(cv_folds=0), out).collect()
    return out


def training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification report of the model the training job fits, on its test split."""
    return spark.read.parquet(f"{_train_job_outputs(spark, tables_dir)}/classification_report")


def training_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of the model the training job fits, on its test split."""
    return spark.read.parquet(f"{_train_job_outputs(spark, tables_dir)}/confusion_matrix")
