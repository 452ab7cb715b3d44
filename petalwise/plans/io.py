"""Reading and writing scoring requests, and the streaming scoring job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalwise.plans.inference import trained_model
from petalwise.session import scratch_path
from petalwise.sources.files import (
    REQUEST_SCHEMA,
    csv_schema,
    read_csv,
    read_records,
    write_csv,
    write_parquet,
)
from petalwise.sources.tables import read_table, table_path
from petalwise.streaming.score_stream import score_available


def requests_from_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request table read from its ``.parquet`` path, nested columns included."""
    return read_records(spark, table_path(tables_dir, "score_requests"), REQUEST_SCHEMA)


def requests_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Requests delivered as CSV with a header, read with declared types.

    Nested values arrive as JSON text in ``device_json`` and ``tags_json``
    and are kept as that text.
    """
    return read_csv(spark, path, csv_schema(REQUEST_SCHEMA))


def requests_round_trip_parquet(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the requests to a Parquet folder and return what reads back."""
    out = path or scratch_path(spark, "sinks") + "/requests.parquet"
    write_parquet(read_table(spark, tables_dir, "score_requests"), out)
    return spark.read.schema(REQUEST_SCHEMA).parquet(out)


def requests_round_trip_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the requests as CSV (nested columns as JSON) and read it back."""
    out = path or scratch_path(spark, "sinks") + "/requests.csv"
    write_csv(read_table(spark, tables_dir, "score_requests"), out)
    return read_csv(spark, out, csv_schema(REQUEST_SCHEMA))


def stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, then score the request files as a stream until all are processed."""
    model = trained_model(spark, tables_dir)
    run = scratch_path(spark, "streams")
    return score_available(
        spark,
        model,
        f"{tables_dir.rstrip('/')}/score_requests.parque[t]",  # a pattern takes a single file as well as a folder of them
        f"{run}/output",
        f"{run}/checkpoint",
        "bloom_classifier",
    )


# DuckDB SQL over the same tables (registered as views under their names).
SCAN_REQUESTS_SQL = "SELECT * FROM score_requests"
