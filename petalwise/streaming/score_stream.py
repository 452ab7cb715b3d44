"""Scoring records continuously as files arrive.

A Structured Streaming query reads new files of a folder with an explicit
schema, scores each row by itself with one fixed saved artifact and appends
the scored rows to a Parquet folder. The file sink and the checkpoint make
the output exactly-once: a restarted query resumes after the last committed
micro-batch, neither rescoring nor skipping rows. Scoring keeps no state, so
repeats, redeliveries and late rows are all scored; there is no watermark.

``inference_timestamp`` is the micro-batch time: ``current_timestamp()`` in
a streaming query is fixed per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from petalwise.operators.artifact import ModelArtifact, load_artifact
from petalwise.operators.scoring import score
from petalwise.sources.files import REQUEST_SCHEMA

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def batch_timestamp_text():
    """ISO-8601 UTC text of the micro-batch time."""
    return F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), ISO_MICROS)


def scored_stream(
    spark: SparkSession,
    artifact: ModelArtifact,
    input_dir: str,
    model_name: str,
    model_version: str | None = None,
    model_alias: str | None = None,
    schema: StructType = REQUEST_SCHEMA,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming ``DataFrame`` of scored records from Parquet files in ``input_dir``."""
    reader = spark.readStream.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    records = reader.parquet(input_dir)
    return score(artifact, records).withColumns(
        {
            "inference_timestamp": batch_timestamp_text(),
            "model_name": F.lit(model_name),
            "model_version": F.lit("latest" if model_version is None else str(model_version)),
            "model_alias": F.lit("" if model_alias is None else str(model_alias)),
        }
    )


def start_scoring(
    spark: SparkSession,
    model_path: str,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    model_name: str,
    model_version: str | None = None,
    model_alias: str | None = None,
    available_now: bool = True,
    path_glob: str | None = None,
    processing_time: str = "30 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the scoring stream into a Parquet folder with a checkpoint.

    With ``available_now`` the query processes what is there and stops;
    otherwise it polls every ``processing_time``. ``max_files_per_trigger``
    caps each micro-batch so a large backlog is worked off in steps (all of
    it is still scored).
    """
    artifact = load_artifact(spark, model_path)
    stream = scored_stream(
        spark,
        artifact,
        input_dir,
        model_name,
        model_version,
        model_alias,
        path_glob=path_glob,
        max_files_per_trigger=max_files_per_trigger,
    )
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def score_available(
    spark: SparkSession,
    model_path: str,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    model_name: str,
    model_version: str | None = None,
    model_alias: str | None = None,
    path_glob: str | None = None,
) -> DataFrame:
    """Process all files available now, then return the whole output folder."""
    q = start_scoring(
        spark, model_path, input_dir, output_dir, checkpoint_dir, model_name, model_version, model_alias, True, path_glob
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.parquet(output_dir)
