"""The saved model artifact: features, scaling and classifier in one folder.

Layout under the artifact path:

* ``pipeline/``: a ``PipelineModel`` whose stages are the feature formulas
  (``SQLTransformer``), the scaling statistics as double literals
  (``SQLTransformer``), the ``VectorAssembler``, the fitted MLlib model(s)
  and :class:`ClassProbabilities`. Loading it gives back exactly the
  formulas and statistics it was trained with; nothing is refitted.
* ``metadata/``: one JSON line with the feature group, class map, learner,
  scaling method and statistics, the table version trained on and the
  input/output signature.
* ``input_example/``: five holdout rows under their feature names.

All three are written with Spark writers, so the artifact lives on any file
system the cluster can reach.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalwise.functions.classes import ClassMap
from petalwise.functions.features import CompiledGroup
from petalwise.operators.learners import FEATURES_VEC, FittedLearner
from petalwise.operators.scaling import ScaleStat, scale_statement

SCALED_PREFIX = "_z_"


def preprocessing_stages(group: CompiledGroup, stats: list[ScaleStat]) -> list:
    """Feature formulas, scaling and vector assembly as pipeline stages."""
    return [
        SQLTransformer(statement=group.select_statement()),
        SQLTransformer(statement=scale_statement(stats, SCALED_PREFIX)),
        VectorAssembler(
            inputCols=[SCALED_PREFIX + n for n in group.names], outputCol=FEATURES_VEC, handleInvalid="error"
        ),
    ]


def assemble_features(df: DataFrame, group: CompiledGroup, stats: list[ScaleStat]) -> DataFrame:
    """Scaled feature vector for rows that already carry the feature columns."""
    return PipelineModel(preprocessing_stages(group, stats)[1:]).transform(df)


def signature(group: CompiledGroup) -> dict:
    return {
        "inputs": [{"name": n, "type": "double"} for n in group.names],
        "outputs": [{"name": "prediction", "type": "long"}],
    }


@dataclass
class ModelArtifact:
    pipeline: PipelineModel
    meta: dict
    path: str | None = None

    @property
    def classes(self) -> ClassMap:
        return ClassMap(tuple(self.meta["class_codes"]), tuple(self.meta["class_names"]))

    @property
    def features(self) -> list[str]:
        return list(self.meta["features"])

    @property
    def source_columns(self) -> list[str]:
        return list(self.meta["source_columns"])

    @property
    def has_signature(self) -> bool:
        sig = self.meta.get("signature") or {}
        return bool(sig.get("inputs")) and bool(sig.get("outputs"))

    def probabilities(self, df: DataFrame) -> DataFrame:
        """All stages: raw input columns to ``_proba`` (array, code order)."""
        return self.pipeline.transform(df)

    def probabilities_from_array(self, df: DataFrame, array_col: str) -> DataFrame:
        """Skip the feature formulas: take ``array_col`` as the features by position.

        The saved scaling still applies. An array of the wrong length fails
        the query instead of scoring shifted values.
        """
        k = len(self.features)
        wrong = F.raise_error(F.lit(f"feature array must have {k} entries"))
        values = F.when(F.size(array_col) == k, F.col(array_col)).otherwise(wrong.cast(df.schema[array_col].dataType))
        spread = df.select("*", *[values[i].cast("double").alias(n) for i, n in enumerate(self.features)])
        return PipelineModel(self.pipeline.stages[1:]).transform(spread)


def build_artifact(
    group: CompiledGroup,
    stats: list[ScaleStat],
    fitted: FittedLearner,
    classes: ClassMap,
    scaling_method: str,
    table_version: int | None = None,
    extra: dict | None = None,
) -> ModelArtifact:
    stages = [*preprocessing_stages(group, stats), *fitted.stages, fitted.proba]
    meta = {
        "group_name": group.group_name,
        "group_version": group.group_version,
        "features": list(group.names),
        "feature_sql": list(group.sql),
        "source_columns": list(group.source_columns),
        "class_codes": list(classes.codes),
        "class_names": list(classes.names),
        "learner": fitted.learner,
        "scaling_method": scaling_method,
        "statistics": [{"feature": s.feature, "center": s.center, "scale": s.scale} for s in stats],
        "table_version": table_version,
        "signature": signature(group),
        **(extra or {}),
    }
    return ModelArtifact(PipelineModel(stages), meta)


def save_artifact(spark: SparkSession, artifact: ModelArtifact, path: str, input_example: DataFrame | None = None) -> str:
    """Write the artifact folder (replacing an earlier one at ``path``)."""
    artifact.pipeline.write().overwrite().save(f"{path}/pipeline")
    meta = dict(artifact.meta, has_input_example=input_example is not None)
    spark.createDataFrame([(json.dumps(meta),)], "value string").write.mode("overwrite").text(f"{path}/metadata")
    if input_example is not None:
        input_example.write.mode("overwrite").parquet(f"{path}/input_example")
    artifact.path = path
    artifact.meta = meta
    return path


def load_artifact(spark: SparkSession, path: str) -> ModelArtifact:
    """Load a saved artifact; raises when the folder is missing or broken."""
    meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
    pipeline = PipelineModel.load(f"{path}/pipeline")
    return ModelArtifact(pipeline, meta, path)


def load_input_example(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/input_example")
