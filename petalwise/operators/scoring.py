"""Scoring output: predictions, class names, confidence and job stamps.

Everything here is a narrow projection, so scoring a table is one stage from
scan to sink with no shuffle. Probability arrays put class code ``i`` at
entry ``i``; a row whose array is null, holds NaN or has the wrong length
gets null scores instead of a guess.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalwise.functions.classes import ClassMap, argmax_lowest, usable_probability
from petalwise.operators.artifact import ModelArtifact
from petalwise.operators.learners import PROBA
from petalwise.sources.tables import not_missing

SCORE_COLUMNS = ("prediction", "predicted_label", "confidence")


def score_columns(p: Column, classes: ClassMap) -> list[Column]:
    """prediction, predicted_label, confidence and ``prob_<name>`` per class."""
    classes.require_contiguous()
    ok = usable_probability(p, classes.k)
    pred = F.when(ok, argmax_lowest(p))
    return [
        pred.alias("prediction"),
        classes.name_of(pred).alias("predicted_label"),
        F.when(ok, F.array_max(p)).alias("confidence"),
        *[F.when(ok, p[i]).alias(f"prob_{n}") for i, n in enumerate(classes.names)],
    ]


def append_scores(df: DataFrame, proba_col: str, classes: ClassMap, add_columns: bool = True) -> DataFrame:
    """Keep every input column and append the score columns.

    With ``add_columns=False`` the input comes back unchanged.
    """
    if not add_columns:
        return df
    return df.select("*", *score_columns(F.col(proba_col), classes))


def predicted(df: DataFrame, proba_col: str, classes: ClassMap) -> DataFrame:
    """Prediction and class name only (null for unusable arrays)."""
    p = F.col(proba_col)
    pred = F.when(usable_probability(p, classes.k), argmax_lowest(p))
    return df.withColumn("prediction", pred).withColumn("predicted_label", classes.name_of(F.col("prediction")))


def nested_result(
    p: Column, classes: ClassMap, model_name: Column, model_version: Column, return_proba: bool = True
) -> Column:
    """One response struct per row; probabilities as a class-name map."""
    ok = usable_probability(p, classes.k)
    pred = F.when(ok, argmax_lowest(p))
    fields = [
        pred.alias("prediction"),
        classes.name_of(pred).alias("predicted_label"),
        model_name.alias("model_name"),
        model_version.alias("model_version"),
    ]
    if return_proba:
        names = F.array(*[F.lit(n) for n in classes.names])
        fields += [
            F.when(ok, F.array_max(p)).alias("confidence"),
            F.when(ok, F.map_from_arrays(names, p)).alias("probabilities"),
        ]
    return F.struct(*fields)


def iso_timestamp(ts: datetime) -> str:
    """ISO-8601 text with six decimals, in UTC (naive datetimes are UTC)."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%f")


def stamp(
    df: DataFrame,
    job_time: datetime,
    model_name: str,
    model_version: str | None = None,
    model_alias: str | None = None,
) -> DataFrame:
    """Append one job timestamp and the model identity to every row."""
    return df.withColumns(
        {
            "inference_timestamp": F.lit(iso_timestamp(job_time)),
            "model_name": F.lit(model_name),
            "model_version": F.lit("latest" if model_version is None else str(model_version)),
            "model_alias": F.lit("" if model_alias is None else str(model_alias)),
        }
    )


def eligible(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose model inputs are all present (neither null nor NaN)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & not_missing(F.col(c))
    return df.filter(cond)


def score(artifact: ModelArtifact, df: DataFrame, add_columns: bool = True) -> DataFrame:
    """Score raw records with a saved artifact, keeping every input column.

    Rows with a missing model input are left out. With ``add_columns=False``
    the eligible input rows come back unchanged.
    """
    rows = eligible(df, artifact.source_columns)
    if not add_columns:
        return rows
    inputs = rows.columns
    out = artifact.probabilities(rows)
    return out.select(*[F.col(f"`{c}`") for c in inputs], *score_columns(F.col(PROBA), artifact.classes))


def predictions(artifact: ModelArtifact, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus prediction and probability array."""
    rows = eligible(df, artifact.source_columns)
    out = artifact.probabilities(rows)
    return out.select(*keep, argmax_lowest(F.col(PROBA)).alias("prediction"), F.col(PROBA).alias("probability"))
