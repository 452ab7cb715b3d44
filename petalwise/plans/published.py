"""Feature values of samples as they were known at a version or a moment.

A feature table is published as of one version of the sample table and then
kept up to date by bringing in later commits only: a later commit always
outranks earlier ones, so the rows it touches can be replaced without looking
at the samples again. Every refresh writes a new generation of the table and
then records its version; until that record exists, readers see the previous
generation, so a job that stops half-way leaves a whole table behind.

The row that counts for a sample has the greatest commit version, then the
latest arrival, then the least values in a fixed order. It is found by one
aggregate, which shrinks repeated samples before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalwise.functions.features import CompiledGroup, compile_group
from petalwise.operators.samples import KEY
from petalwise.plans.training import load_inputs
from petalwise.session import scratch_path
from petalwise.sources.tables import MEASUREMENTS, newest_version, read_table

LAST = 2**63 - 1  # in place of a missing species or event time


def _rank(group: CompiledGroup) -> Column:
    """Struct that is smallest for the row that counts and from which its values can be read back."""
    values = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in dict.fromkeys([*MEASUREMENTS, *group.source_columns])]
    return F.struct(
        (-F.col("table_version")).alias("version"),
        (-F.unix_micros("ingested_at")).alias("arrival"),
        F.coalesce("species_encoded", F.lit(LAST)).alias("species"),
        *values,
        F.coalesce(-F.unix_micros("event_timestamp"), F.lit(LAST)).alias("event"),
    )


def _known_features(ranked: DataFrame, keys: list[str], group: CompiledGroup) -> DataFrame:
    """Event time, version and features from the ``best`` row of each key; nulls where there is none."""
    sources = [F.col(f"best.{c}").alias(c) for c in group.source_columns]
    event = F.when(F.col("best.event") != LAST, F.timestamp_micros(-F.col("best.event")))
    rows = ranked.select(*keys, event.alias("event_timestamp"), (-F.col("best.version")).alias("table_version"), F.col("best").isNotNull().alias("known"), *sources)
    features = [F.when(F.col("known"), f).alias(n) for f, n in zip(group.columns(), group.names)]
    return rows.select(*keys, "event_timestamp", "table_version", *features)


def sample_features(samples: DataFrame, group: CompiledGroup) -> DataFrame:
    """One row per sample: key, event time, commit version and unscaled features."""
    return _known_features(samples.groupBy(KEY).agg(F.min(_rank(group)).alias("best")), [KEY], group)


def _current(spark: SparkSession, path: str) -> tuple[int, str]:
    """Version and folder of the newest generation."""
    row = spark.read.parquet(f"{path}/versions").orderBy(F.desc("version"), F.desc("written")).first()
    return row["version"], f"{path}/{row['generation']}"


def _publish(spark: SparkSession, table: DataFrame, version: int, path: str) -> None:
    generation = f"generations/{version}-{uuid.uuid4().hex}"
    table.write.parquet(f"{path}/{generation}")
    record = spark.createDataFrame([(version, generation)], "version long, generation string")
    record.withColumn("written", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def publish_features(spark: SparkSession, samples: DataFrame, group: CompiledGroup, version: int, path: str) -> None:
    """Write the feature table as of a version to a new folder."""
    _publish(spark, sample_features(samples.where(F.col("table_version") <= version), group), version, path)


def refresh_features(spark: SparkSession, samples: DataFrame, group: CompiledGroup, path: str, version: int | None = None) -> int:
    """Bring commits up to ``version`` (the newest if None) into the table; returns the version it stands at."""
    stands_at, folder = _current(spark, path)
    version = newest_version(samples) if version is None else version
    if version is None or version <= stands_at:
        return stands_at
    later = sample_features(samples.where(F.col("table_version").between(stands_at + 1, version)), group)
    kept = spark.read.parquet(folder).join(later.select(KEY), KEY, "left_anti")
    _publish(spark, kept.unionByName(later), version, path)
    return version


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The feature table at the version that it stands at."""
    return spark.read.parquet(_current(spark, path)[1])


def refreshed_feature_table(spark: SparkSession, tables_dir: str, group: str = "all_v1", version: int = 12) -> DataFrame:
    """Publish the feature table as of ``version`` and refresh it to the newest one."""
    inputs = load_inputs(spark, tables_dir)
    compiled = compile_group(inputs.catalog, inputs.groups, group, inputs.samples.columns)
    path = scratch_path(spark, "feature_tables", group)
    publish_features(spark, inputs.samples, compiled, version, path)
    refresh_features(spark, inputs.samples, compiled, path)
    return read_features(spark, path)


def features_when_scored(scores: DataFrame, samples: DataFrame, group: CompiledGroup) -> DataFrame:
    """The features of every scored sample from the rows that had arrived by ``scored_at``.

    Samples and scores are laid on one time line per sample, along which the row
    that counts is carried forward; no score is joined with every sample row.
    """
    keys = ["model_name", "model_version", KEY, "scored_at"]
    scored = scores.select(*keys).distinct()
    rank = _rank(group)
    arrived = samples.groupBy(KEY, "ingested_at").agg(F.min(rank).alias("rank"))
    line = scored.withColumn("moment", F.col("scored_at")).unionByName(
        arrived.withColumnRenamed("ingested_at", "moment"), allowMissingColumns=True
    )
    so_far = Window.partitionBy(KEY).orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = line.withColumn("best", F.min("rank").over(so_far)).where("scored_at is not null")
    return _known_features(known, keys, group)


def point_in_time_features(spark: SparkSession, tables_dir: str, group: str = "all_v1") -> DataFrame:
    """Features of the holdout scores' samples as known when each was scored."""
    inputs = load_inputs(spark, tables_dir)
    compiled = compile_group(inputs.catalog, inputs.groups, group, inputs.samples.columns)
    return features_when_scored(read_table(spark, tables_dir, "holdout_scores"), inputs.samples, compiled)


# ------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables (registered as views under their names).


def _number(column: str) -> str:
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END"


_LENGTHS = {c: _number(c) for c in MEASUREMENTS}
_FEATURES = ", ".join(
    [
        f"{_LENGTHS['sepal_length']} AS bloom_sepal_len_cm_v1",
        f"{_LENGTHS['sepal_width']} AS bloom_sepal_wid_cm_v1",
        f"{_LENGTHS['petal_length']} AS bloom_petal_len_cm_v1",
        f"{_LENGTHS['petal_width']} AS bloom_petal_wid_cm_v1",
        f"({_LENGTHS['petal_length']}) / nullif(({_LENGTHS['petal_width']}) + 1e-8, 0) AS bloom_petal_shape_v1",
        f"({_LENGTHS['sepal_length']}) / nullif(({_LENGTHS['sepal_width']}) + 1e-8, 0) AS bloom_sepal_shape_v1",
        f"({_LENGTHS['petal_length']}) * ({_LENGTHS['petal_width']}) AS bloom_petal_area_v1",
        f"({_LENGTHS['sepal_length']}) * ({_LENGTHS['sepal_width']}) AS bloom_sepal_area_v1",
    ]
)
_RANKING = ", ".join(
    ["table_version DESC NULLS LAST", "ingested_at DESC", "species_encoded ASC NULLS LAST"]
    + [f"coalesce({c}, 'NaN'::DOUBLE) ASC" for c in MEASUREMENTS]
    + ["event_timestamp DESC NULLS LAST"]
)

FEATURE_TABLE_SQL = f"""
SELECT sample_id, event_timestamp, table_version, {_FEATURES}
FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY {_RANKING}) AS place FROM flower_samples)
WHERE place = 1
"""

POINT_IN_TIME_SQL = f"""
WITH scored AS (SELECT DISTINCT model_name, model_version, sample_id, scored_at FROM holdout_scores),
known AS (
  SELECT h.*, s.* EXCLUDE (sample_id),
         row_number() OVER (PARTITION BY h.model_name, h.model_version, h.sample_id, h.scored_at ORDER BY {_RANKING}) AS place
  FROM scored h LEFT JOIN flower_samples s ON s.sample_id = h.sample_id AND s.ingested_at <= h.scored_at
)
SELECT model_name, model_version, sample_id, scored_at, event_timestamp, table_version, {_FEATURES}
FROM known WHERE place = 1
"""
