"""File sources and sinks for scoring input and output.

Paths ending exactly in ``.parquet`` are Parquet; every other path is CSV
with a header. CSV cannot hold nested values, so struct, array and map
columns are written as JSON text in a ``<name>_json`` column. Writers replace
earlier output at the path and create missing parent folders (both handled by
Spark's ``overwrite`` mode on any Hadoop file system).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("event_time", TimestampType()),
        StructField("client_id", StringType()),
        StructField("channel", StringType()),
        StructField("sepal_length", DoubleType()),
        StructField("sepal_width", DoubleType()),
        StructField("petal_length", DoubleType()),
        StructField("petal_width", DoubleType()),
        StructField(
            "device",
            StructType([StructField("vendor", StringType()), StructField("firmware", StringType())]),
        ),
        StructField("tags", ArrayType(StringType())),
        StructField("payload_note", StringType()),
    ]
)

# CSV dialect shared by the reader and the writer: RFC 4180 quoting with
# doubled inner quotes, ISO-8601 timestamps with microseconds and a UTC
# offset, empty unquoted field for null, text kept byte for byte.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "nanValue": "NaN",
}
_CSV_WRITE = {**_CSV_COMMON, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Reading: an unquoted empty field is null and a quoted one ("") the empty
# string; a null marker that never occurs in text keeps the two apart.
_CSV_READ = {
    **_CSV_COMMON,
    "nullValue": "\u0000",
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_parquet_path(path: str) -> bool:
    """Parquet exactly when the path ends in ``.parquet``."""
    return path.endswith(".parquet")


def _is_nested(dt: DataType) -> bool:
    return isinstance(dt, (StructType, ArrayType, MapType))


def csv_schema(schema: StructType) -> StructType:
    """Flat schema of a table once nested columns become JSON text."""
    return StructType(
        [
            StructField(f"{f.name}_json", StringType()) if _is_nested(f.dataType) else f
            for f in schema.fields
        ]
    )


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Replace each nested column by ``<name>_json`` holding its JSON text.

    Null fields inside a struct are written as JSON ``null`` rather than
    left out; a null value as a whole stays an empty field.
    """
    cols = []
    for f in df.schema.fields:
        if _is_nested(f.dataType):
            cols.append(F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f"{f.name}_json"))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet with its stored schema, or bound to ``schema`` by name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV with a header, read with declared column types.

    Quoted fields may hold commas, doubled quotes and line breaks; an empty
    field is null and ``NaN`` is NaN.
    """
    return spark.read.options(**_CSV_READ).schema(schema).csv(path)


def read_records(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a file of records, choosing the format by the path suffix.

    With a schema, nested columns of ``schema`` are read as JSON text and
    parsed back into their declared types. Without one, CSV column types are
    inferred (one extra pass over the files).
    """
    if is_parquet_path(path):
        return read_parquet(spark, path, schema)
    if schema is None:
        return spark.read.options(**_CSV_READ, inferSchema="true").csv(path)
    flat = read_csv(spark, path, csv_schema(schema))
    cols = []
    for f in schema.fields:
        if _is_nested(f.dataType):
            cols.append(F.from_json(F.col(f"{f.name}_json"), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return flat.select(*cols)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet folder, replacing any earlier output at the path."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with headers, replacing earlier output.

    Nested columns are written as ``<name>_json`` text; every part file
    carries the header row so each one reads on its own.
    """
    flatten_for_csv(df).write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def write_records(df: DataFrame, path: str) -> None:
    """Write Parquet or CSV, choosing the format by the path suffix."""
    if is_parquet_path(path):
        write_parquet(df, path)
    else:
        write_csv(df, path)
