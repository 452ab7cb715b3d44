"""Scoring jobs: saved artifacts applied to batches of records.

Scoring is a narrow pipeline: scan, filter rows whose model inputs are
missing, the saved feature formulas and statistics, the model, the score
columns, sink. The plan has no shuffle, so it scales with the number of
input files and needs no tuning beyond the scan's split size.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from petalwise.functions.classes import ClassMap, argmax_lowest
from petalwise.functions.features import CompiledGroup, _quote, double_literal
from petalwise.operators import metrics as M
from petalwise.operators.artifact import ModelArtifact, load_artifact
from petalwise.operators.learners import PROBA
from petalwise.operators.samples import KEY
from petalwise.operators.scaling import ScaleStat, fit_statistics
from petalwise.operators.scoring import predictions, score, stamp
from petalwise.plans.training import (
    TrainConfig,
    load_inputs,
    prepare,
    train_holdout_model,
    train_job,
)
from petalwise.session import scratch_path
from petalwise.sources.files import REQUEST_SCHEMA, csv_schema, read_csv, read_records, write_records
from petalwise.sources.tables import MEASUREMENTS, read_table

# --------------------------------------------------------- feature state


def save_feature_state(
    spark: SparkSession, group: CompiledGroup, stats: list[ScaleStat], classes: ClassMap, path: str | None = None
) -> str:
    """Save feature formulas and scaling statistics as a ``PipelineModel``.

    The single stage replaces nothing: it appends each feature, scaled, under
    its own name. The metadata line lists the features in order.
    """
    path = path or scratch_path(spark, "feature_state")
    by_name = {s.feature: s for s in stats}
    exprs = ", ".join(
        f"(({sql}) - {_lit(by_name[n].center)}) / {_lit(by_name[n].scale)} AS {_quote(n)}"
        for n, sql in zip(group.names, group.sql)
    )
    stage = SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")
    PipelineModel([stage]).write().overwrite().save(f"{path}/pipeline")
    meta = {"features": list(group.names), "source_columns": list(group.source_columns), "group_name": group.group_name}
    spark.createDataFrame([(json.dumps(meta),)], "value string").write.mode("overwrite").text(f"{path}/metadata")
    return path


def _lit(x: float) -> str:
    return double_literal(x)


def load_feature_state(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Load saved feature state; raises when none exists at ``path``."""
    meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
    return PipelineModel.load(f"{path}/pipeline"), meta


def apply_feature_state(spark: SparkSession, path: str, df: DataFrame, keep: list[str]) -> DataFrame:
    """Saved features, scaled with saved statistics, next to ``keep`` columns."""
    pipeline, meta = load_feature_state(spark, path)
    out = pipeline.transform(df)
    return out.select(*keep, *[F.col(_quote(n)) for n in meta["features"]])


def transform_requests(spark: SparkSession, tables_dir: str, group: str = "all_v1") -> DataFrame:
    """Fit, save and reload the feature state, then apply it to every request."""
    inputs = load_inputs(spark, tables_dir)
    prepared = prepare(spark, inputs, TrainConfig(group=group, split="holdout"))
    stats = fit_statistics(prepared.train(), prepared.features, "standard")
    path = save_feature_state(spark, prepared.group, stats, prepared.classes)
    requests = read_table(spark, tables_dir, "score_requests")
    return apply_feature_state(spark, path, requests, ["request_id"])


# ------------------------------------------------------------ predictions


def saved_forest(spark: SparkSession, tables_dir: str) -> ModelArtifact:
    """Forest of the fixed holdout split, saved and loaded back."""
    _, _, path = train_holdout_model(spark, load_inputs(spark, tables_dir))
    return load_artifact(spark, path)


def predict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class code for every request with complete measurements."""
    artifact = saved_forest(spark, tables_dir)
    requests = read_table(spark, tables_dir, "score_requests")
    return predictions(artifact, requests, ["request_id"]).select("request_id", "prediction")


def predict_request_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities (code order) for every request with complete measurements."""
    artifact = saved_forest(spark, tables_dir)
    requests = read_table(spark, tables_dir, "score_requests")
    return predictions(artifact, requests, ["request_id"]).select("request_id", "probability")


def score_arrays(artifact: ModelArtifact, df: DataFrame, array_col: str = "features", keep: list[str] | None = None) -> DataFrame:
    """Score rows whose features arrive packed in one array column.

    The array is taken as the model's features by position and scaled with
    the saved statistics; an array of the wrong length fails the query.
    """
    keep = keep or [c for c in df.columns if c != array_col]
    out = artifact.probabilities_from_array(df, array_col)
    return out.select(*keep, argmax_lowest(F.col(PROBA)).alias("prediction"), F.col(PROBA).alias("probability"))


def score_request_table(spark: SparkSession, tables_dir: str, add_columns: bool = True) -> DataFrame:
    """Every request with complete measurements, scored in one batch."""
    artifact = saved_forest(spark, tables_dir)
    return score(artifact, read_table(spark, tables_dir, "score_requests"), add_columns)


def stamp_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests stamped with a fixed job time and the model identity."""
    requests = read_table(spark, tables_dir, "score_requests")
    return stamp(requests, datetime(2026, 7, 1, 9, 30, tzinfo=timezone.utc), "bloom_classifier")


# ------------------------------------------------------------------- jobs


def inference_job(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    model_name: str,
    model_version: str | None = None,
    model_alias: str | None = None,
    job_time: datetime | None = None,
    schema: StructType = REQUEST_SCHEMA,
) -> DataFrame:
    """File to scored file: format chosen by suffix on both sides.

    The model is loaded once; the output replaces any earlier output at
    ``output_path``. Returns the written rows read back.
    """
    artifact = load_artifact(spark, model_path)
    records = read_records(spark, input_path, schema)
    scored = stamp(score(artifact, records), job_time or datetime.now(timezone.utc), model_name, model_version, model_alias)
    write_records(scored, output_path)
    if output_path.endswith(".parquet"):
        return spark.read.parquet(output_path)
    return read_csv(spark, output_path, csv_schema(scored.schema))


def trained_model(spark: SparkSession, tables_dir: str) -> str:
    """Run the training job (cross-validation off: it does not change the
    saved model) and return its artifact path."""
    out = scratch_path(spark, "train_job")
    row = train_job(spark, load_inputs(spark, tables_dir), TrainConfig(cv_folds=0), out).first()
    return row["model_path"]


def inference_on_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, then score the request file to Parquet with the saved model."""
    model = trained_model(spark, tables_dir)
    out = scratch_path(spark, "inference") + "/scored.parquet"
    return inference_job(
        spark,
        model,
        f"{tables_dir.rstrip('/')}/score_requests.parquet",
        out,
        "bloom_classifier",
        job_time=datetime(2026, 7, 1, 9, 30, tzinfo=timezone.utc),
    )


REVALIDATION_SCHEMA = StructType(
    [
        StructField("passed", BooleanType()),
        StructField("load_ok", BooleanType()),
        StructField("has_signature", BooleanType()),
        StructField("n_rows", LongType()),
        StructField("accuracy", DoubleType()),
        StructField("macro_f1", DoubleType()),
        StructField("errors", ArrayType(StringType())),
        StructField("warnings", ArrayType(StringType())),
    ]
)


def revalidate(
    spark: SparkSession,
    model_path: str,
    holdout: DataFrame,
    min_accuracy: float = 0.85,
    min_macro_f1: float = 0.85,
) -> DataFrame:
    """Re-check a saved model on a labelled holdout without refitting.

    A load failure stops at once (``load_ok`` false, metrics null). Missing
    signature is an error, a missing input example a warning.
    """
    try:
        artifact = load_artifact(spark, model_path)
    except Exception as exc:  # any failure to read the artifact is a failed check
        row = (False, False, False, None, None, None, [f"model could not be loaded: {type(exc).__name__}"], [])
        return spark.createDataFrame([row], REVALIDATION_SCHEMA)
    errors, warnings = [], []
    if not artifact.has_signature:
        errors.append("model has no input/output signature")
    if not artifact.meta.get("has_input_example"):
        warnings.append("model has no input example")
    scored = predictions(artifact, holdout, ["label"])
    summ = M.summary(M.per_class(M.count_table(scored, []), []), []).first()
    n = int(summ["n_rows"] or 0) if summ else 0
    acc = float(summ["accuracy"]) if n else None
    f1 = float(summ["macro_f1"]) if n else None
    if n == 0:
        errors.append("holdout has no rows")

    def ok(v, t):
        return v is not None and v == v and v >= t

    if not ok(acc, min_accuracy):
        errors.append(f"accuracy {acc} is below {min_accuracy}")
    if not ok(f1, min_macro_f1):
        errors.append(f"macro F1 {f1} is below {min_macro_f1}")
    passed = artifact.has_signature and n > 0 and ok(acc, min_accuracy) and ok(f1, min_macro_f1)
    row = (bool(passed), True, artifact.has_signature, n, acc, f1, errors, warnings)
    return spark.createDataFrame([row], REVALIDATION_SCHEMA)


def revalidate_on_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, then re-check the saved model on the fixed holdout."""
    model = trained_model(spark, tables_dir)
    inputs = load_inputs(spark, tables_dir)
    prepared = prepare(spark, inputs, TrainConfig(split="holdout"))
    holdout = prepared.test().select(KEY, "label", *MEASUREMENTS)
    return revalidate(spark, model, holdout)


# ------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables (registered as views under their names).

SCORE_METADATA_SQL = """
SELECT *, '2026-07-01T09:30:00.000000' AS inference_timestamp, 'bloom_classifier' AS model_name,
       'latest' AS model_version, '' AS model_alias
FROM score_requests
"""
