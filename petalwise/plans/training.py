"""Training jobs: clean samples to a gated, saved model artifact.

The chain is scan -> snapshot -> clean -> features -> split -> (write the
prepared table) -> scaling statistics -> fit -> score -> one count table ->
metrics -> gate -> save. The prepared table is written once to the shared
work folder and read back, which cuts the lineage before the iterative
learners and lets a lost executor recompute from files instead of from the
raw scan. Only counts, statistics and fitted models reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from petalwise.functions.classes import ClassMap, argmax_lowest, load_class_map
from petalwise.functions.features import CompiledGroup, compile_group
from petalwise.operators import metrics as M
from petalwise.operators.artifact import (
    SCALED_PREFIX,
    ModelArtifact,
    assemble_features,
    build_artifact,
    save_artifact,
)
from petalwise.operators.learners import CONCURRENT_FITS, PROBA, BinnedRows, fit_learner, linear_importances, tree_importances
from petalwise.operators.samples import KEY, LABEL, CleaningCounts, clean_samples, holdout_split, judged_samples
from petalwise.operators.scaling import ScaleStat, fit_statistics
from petalwise.operators.split import kfold_stratified, split_stratified
from petalwise.session import scratch_folder, scratch_path
from petalwise.sources.tables import MEASUREMENTS, check_version, read_table


@dataclass
class TrainingInputs:
    samples: DataFrame
    catalog: DataFrame
    groups: DataFrame
    class_labels: DataFrame


def load_inputs(spark: SparkSession, tables_dir: str) -> TrainingInputs:
    """The sample table, feature catalog, feature groups and target map."""
    return TrainingInputs(
        read_table(spark, tables_dir, "flower_samples"),
        read_table(spark, tables_dir, "feature_catalog"),
        read_table(spark, tables_dir, "feature_groups"),
        read_table(spark, tables_dir, "class_labels"),
    )


@dataclass
class TrainConfig:
    group: str = "base_v1"
    scaling: str = "standard"
    learner: str = "random_forest"
    params: dict | None = None
    split: str = "stratified"  # or "holdout": test when sample_id is a multiple of 5
    test_size: float = 0.2
    seed: int = 42
    cv_folds: int = 5
    min_accuracy: float = 0.85
    min_macro_f1: float = 0.85
    version: int | None = None
    require_all_measurements: bool = False
    group_version: int | None = None  # newest if None
    record: dict | None = None  # more facts to store with the model


@dataclass
class Prepared:
    """Clean, featurised, split samples, written to the work folder.

    ``folder`` takes further tables made from them; a fresh one each if None.
    """

    data: DataFrame
    group: CompiledGroup
    classes: ClassMap
    folder: str | None = None

    @property
    def features(self) -> list[str]:
        return list(self.group.names)

    def train(self) -> DataFrame:
        return self.data.filter(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.data.filter(F.col("split") == "test")


def materialize(spark: SparkSession, df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder (of ``folder``, or of the work folder) and read it back."""
    path = f"{folder}/{name}" if folder else scratch_path(spark, "tables", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare(spark: SparkSession, inputs: TrainingInputs, cfg: TrainConfig) -> Prepared:
    """Clean samples with the group's features and a train/test split."""
    classes = load_class_map(inputs.class_labels)
    group = compile_group(inputs.catalog, inputs.groups, cfg.group, inputs.samples.columns, cfg.group_version)
    clean = clean_samples(inputs.samples, classes, required_columns(group, cfg), cfg.version, group)
    return split_samples(spark, clean, group, classes, cfg)


def required_columns(group: CompiledGroup, cfg: TrainConfig) -> tuple[str, ...]:
    """Measurements that every training row must have."""
    return tuple(MEASUREMENTS if cfg.require_all_measurements else group.source_columns)


def split_samples(
    spark: SparkSession, clean: DataFrame, group: CompiledGroup, classes: ClassMap, cfg: TrainConfig, folder: str | None = None
) -> Prepared:
    """Split clean samples that carry the group's features, and write them."""
    keep = dict.fromkeys([KEY, LABEL, *(c for c in (*MEASUREMENTS, *group.source_columns) if c in clean.columns), *group.names])
    clean = clean.select(*[F.col(f"`{c}`") for c in keep])
    if cfg.split == "holdout":
        split = holdout_split(clean)
    elif cfg.split == "stratified":
        clean = materialize(spark, clean, "clean", folder)
        split = split_stratified(clean, cfg.test_size, cfg.seed)
    else:
        raise ValueError(f"unknown split {cfg.split!r}")
    return Prepared(materialize(spark, split, "prepared", folder), group, classes, folder)


@dataclass
class Fit:
    artifact: ModelArtifact
    stats: list[ScaleStat]
    fitted: object


def scaled_columns(prepared: Prepared) -> list[str]:
    return [SCALED_PREFIX + f for f in prepared.features]


def fit_model(
    prepared: Prepared,
    cfg: TrainConfig,
    train: DataFrame | None = None,
    stats: list[ScaleStat] | None = None,
    binned: BinnedRows | None = None,
) -> Fit:
    """Scaling statistics on training rows (unless given), then the learner on scaled rows.

    Several tree fits on the same rows can share what :func:`bin_rows` made of them.
    """
    rows = prepared.train() if train is None else train
    if stats is None:
        stats = fit_statistics(rows, prepared.features, cfg.scaling)
    vectors = assemble_features(rows, prepared.group, stats)
    columns = scaled_columns(prepared)
    fitted = fit_learner(cfg.learner, vectors, prepared.classes.codes, cfg.params, columns=columns, binned=binned)
    artifact = build_artifact(prepared.group, stats, fitted, prepared.classes, cfg.scaling, cfg.version, cfg.record)
    return Fit(artifact, stats, fitted)


def predict_prepared(artifact: ModelArtifact, rows: DataFrame) -> DataFrame:
    """Score rows that already carry the feature columns (skips the formulas)."""
    out = PipelineModel(artifact.pipeline.stages[1:]).transform(rows)
    keep = [c for c in rows.columns]
    return out.select(*keep, argmax_lowest(F.col(PROBA)).alias("prediction"), F.col(PROBA).alias("probability"))


def count_predictions(artifact: ModelArtifact, rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(keys..., label, prediction, n)`` of rows that carry the feature columns.

    Trees see a row only through its bins. Rows equal in class and bins are
    therefore counted first and scored once, so the time spent in the trees
    follows the number of different rows.
    """
    keys = keys or []
    stages = artifact.pipeline.stages[1:]
    binning = next((i for i, stage in enumerate(stages) if isinstance(stage, Bucketizer)), None)
    if binning is None:
        return M.count_table(predict_prepared(artifact, rows), keys)
    binned = PipelineModel(stages[: binning + 1]).transform(rows)
    different = binned.groupBy(*keys, LABEL, *stages[binning].getOutputCols()).agg(F.count("*").alias("n"))
    scored = PipelineModel(stages[binning + 1 :]).transform(different)
    return scored.groupBy(*keys, LABEL, argmax_lowest(F.col(PROBA)).alias("prediction")).agg(F.sum("n").alias("n"))


def evaluate_model(artifact: ModelArtifact, rows: DataFrame) -> DataFrame:
    """Summary metrics of a model on rows that carry the feature columns."""
    return M.summary(M.per_class(count_predictions(artifact, rows), []), [])


def evaluate(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Summary metrics (accuracy, macro and weighted scores) per key group."""
    keys = keys or []
    return M.summary(M.per_class(M.count_table(scored, keys), keys), keys)


def _fold_scores(prepared: Prepared, folded: DataFrame, cfg: TrainConfig, fold: int) -> dict:
    fit_rows = folded.filter(F.col("fold") != fold)
    val_rows = folded.filter(F.col("fold") == fold)
    fit = fit_model(prepared, cfg, fit_rows)
    row = evaluate_model(fit.artifact, val_rows).first()
    return {
        "fold": fold,
        "accuracy": float(row["accuracy"]),
        "macro_f1": float(row["macro_f1"]),
        "n_val": int(row["n_rows"]),
        "stats": fit.stats,
    }


def assign_folds(spark: SparkSession, prepared: Prepared, k: int, seed: int) -> DataFrame:
    """Training rows with their stratified ``fold``, written once."""
    return materialize(spark, kfold_stratified(prepared.train().drop("split"), k, seed), "folds", prepared.folder)


def cross_validate(
    spark: SparkSession, prepared: Prepared, cfg: TrainConfig, folded: DataFrame | None = None
) -> list[dict]:
    """Stratified k-fold over the training rows, scaling refitted per fold.

    The fold fits are independent Spark jobs and run from a small thread
    pool. ``cv_folds = 0`` disables cross-validation. ``folded`` lets several
    learners share one fold assignment.
    """
    k = int(cfg.cv_folds)
    if k == 0:
        return []
    if folded is None:
        folded = assign_folds(spark, prepared, k, cfg.seed)
    n_train = folded.count()
    with ThreadPoolExecutor(max_workers=min(k, CONCURRENT_FITS)) as pool:
        results = list(pool.map(lambda f: _fold_scores(prepared, folded, cfg, f), range(k)))
    for r in results:
        r["n_train"] = n_train - r["n_val"]
    return sorted(results, key=lambda r: r["fold"])


def cv_summary(results: list[dict]) -> tuple[float | None, float | None]:
    """Mean and population standard deviation of fold accuracy."""
    if not results:
        return None, None
    accs = [r["accuracy"] for r in results]
    mean = sum(accs) / len(accs)
    return mean, math.sqrt(sum((a - mean) ** 2 for a in accs) / len(accs))


def importances(fit: Fit, features: list[str]) -> list[tuple[str, float]]:
    if fit.fitted.learner == "logistic_regression":
        return linear_importances(fit.fitted, features)
    return tree_importances(fit.fitted, features)


def input_example(prepared: Prepared, n: int = 5) -> DataFrame:
    """First ``n`` holdout rows by key, under their feature names, unscaled."""
    return (
        prepared.test()
        .orderBy(KEY)
        .limit(n)
        .select(*[F.col(f"`{c}`").cast("double").alias(c) for c in prepared.features], F.col(KEY))
    )


TRAIN_RESULT_SCHEMA = StructType(
    [
        StructField("version", LongType()),
        StructField("status", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_clean", LongType()),
        StructField("rows_train", LongType()),
        StructField("rows_test", LongType()),
        StructField("n_features", LongType()),
        StructField("cv_mean_accuracy", DoubleType()),
        StructField("cv_std_accuracy", DoubleType()),
        StructField("val_accuracy", DoubleType()),
        StructField("val_macro_f1", DoubleType()),
        StructField("passed", BooleanType()),
        StructField("model_path", StringType()),
    ]
)


def train_job(spark: SparkSession, inputs: TrainingInputs, cfg: TrainConfig, output_dir: str) -> DataFrame:
    """Train, evaluate, gate and save; returns one result row.

    Written under ``output_dir``: ``model/`` (the artifact with its input
    example and signature), ``cleaning/``, ``metrics_by_split/``,
    ``confusion_matrix/``, ``classification_report/``, ``importances/`` and
    ``cv_folds/``. Status is ``success`` when the gate passes, else
    ``validation_failed``; any other failure raises.
    """
    classes = load_class_map(inputs.class_labels)
    group = compile_group(inputs.catalog, inputs.groups, cfg.group, inputs.samples.columns, cfg.group_version)
    stored = inputs.samples
    if cfg.version is not None:
        check_version(stored, cfg.version)
        stored = stored.where(F.col("table_version") <= cfg.version)
    with scratch_folder(spark, "training") as folder:
        judged = judged_samples(inputs.samples, classes, group, required_columns(group, cfg), cfg.version)
        judged = materialize(spark, judged, "judged", folder)
        counted = judged.agg(F.count("*"), F.count_if(~F.col("known")), F.count_if(F.expr("known and not clean")), F.count_if("clean")).first()
        prepared = split_samples(spark, judged.where("clean"), group, classes, cfg, folder)
        return train_prepared(spark, prepared, CleaningCounts(stored.count(), *counted), cfg, output_dir)


def train_prepared(
    spark: SparkSession, prepared: Prepared, cleaning: CleaningCounts, cfg: TrainConfig, output_dir: str
) -> DataFrame:
    """The part of :func:`train_job` that follows cleaning and splitting."""
    classes = prepared.classes
    spark.createDataFrame(
        [
            (
                cleaning.rows_read,
                cleaning.rows_current,
                cleaning.dropped_unknown_label,
                cleaning.dropped_missing_value,
                cleaning.rows_clean,
            )
        ],
        "rows_read long, rows_current long, dropped_unknown_label long, dropped_missing_value long, rows_clean long",
    ).write.mode("overwrite").parquet(f"{output_dir}/cleaning")

    split_counts = {r["split"]: int(r["count"]) for r in prepared.data.groupBy("split").count().collect()}
    rows_train, rows_test = split_counts.get("train", 0), split_counts.get("test", 0)

    # The final fit and the folds are independent Spark jobs, submitted together so the cluster stays busy.
    with ThreadPoolExecutor(max_workers=2) as pool:
        fitting = pool.submit(fit_model, prepared, cfg)
        folds = cross_validate(spark, prepared, cfg)
        fit = fitting.result()
    cv_mean, cv_std = cv_summary(folds)

    counts = count_predictions(fit.artifact, prepared.data, ["split"])
    counts = materialize(spark, counts, "counts", prepared.folder)
    M.split_count_metrics(counts, classes).write.mode("overwrite").parquet(f"{output_dir}/metrics_by_split")
    test_counts = counts.where("split = 'test'").drop("split")
    M.confusion_matrix(test_counts, []).write.mode("overwrite").parquet(f"{output_dir}/confusion_matrix")
    M.classification_report(M.per_class(test_counts, []), [], classes).write.mode("overwrite").parquet(
        f"{output_dir}/classification_report"
    )
    spark.createDataFrame(importances(fit, prepared.features), "feature string, importance double").write.mode(
        "overwrite"
    ).parquet(f"{output_dir}/importances")
    if folds:
        spark.createDataFrame(
            [(r["fold"], r["n_train"], r["n_val"], r["accuracy"], r["macro_f1"]) for r in folds],
            "fold long, n_train long, n_val long, accuracy double, macro_f1 double",
        ).write.mode("overwrite").parquet(f"{output_dir}/cv_folds")

    summ = M.summary(M.per_class(test_counts, []), [])
    verdict = M.gate(summ, [], cfg.min_accuracy, cfg.min_macro_f1).first()
    val_acc = verdict["accuracy"] if verdict else None
    val_f1 = verdict["macro_f1"] if verdict else None
    passed = bool(verdict["passed"]) if verdict else False

    model_path = f"{output_dir}/model"
    save_artifact(spark, fit.artifact, model_path, input_example(prepared))
    row = (
        cfg.version,
        "success" if passed else "validation_failed",
        cleaning.rows_read,
        rows_train + rows_test,
        rows_train,
        rows_test,
        len(prepared.features),
        cv_mean,
        cv_std,
        val_acc,
        val_f1,
        passed,
        model_path,
    )
    return spark.createDataFrame([row], TRAIN_RESULT_SCHEMA)


def train_holdout_model(
    spark: SparkSession, inputs: TrainingInputs, learner: str = "random_forest", group: str = "base_v1", save: bool = True
) -> tuple[Prepared, Fit, str | None]:
    """Fit a learner on the fixed holdout split and save its artifact."""
    cfg = TrainConfig(group=group, learner=learner, split="holdout")
    prepared = prepare(spark, inputs, cfg)
    fit = fit_model(prepared, cfg)
    path = None
    if save:
        path = scratch_path(spark, "models", learner)
        save_artifact(spark, fit.artifact, path, input_example(prepared))
    return prepared, fit, path
