"""Reading the labelled sample table, whole or as of a commit version.

The sample table is append-only: every commit adds rows stamped with its
``table_version``. A sample can be restated by a later commit, and ingestion
can deliver exact copies. ``snapshot`` rebuilds the current row of every
sample as the table stood at a version, using only rows of that version or
earlier, so a result never changes when newer commits land.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SAMPLE_SCHEMA = StructType(
    [
        StructField("sample_id", LongType()),
        StructField("table_version", LongType()),
        StructField("event_timestamp", TimestampType()),
        StructField("ingested_at", TimestampType()),
        StructField("site_code", StringType()),
        StructField("sepal_length", DoubleType()),
        StructField("sepal_width", DoubleType()),
        StructField("petal_length", DoubleType()),
        StructField("petal_width", DoubleType()),
        StructField("species_encoded", LongType()),
        StructField("species", StringType()),
        StructField("notes", StringType()),
    ]
)

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_catalog_table(spark: SparkSession, name: str, version: int | None = None) -> DataFrame:
    """A catalog table (``catalog.schema.table``), whole or as of a version.

    With a version the read asks the catalog for time travel
    (``versionAsOf``); a catalog without it raises, and the read never falls
    back to the latest data. For plain Parquet tables use :func:`snapshot`,
    which rebuilds a version from the ``table_version`` column.
    """
    if version is None:
        return spark.table(name)
    return spark.read.option("versionAsOf", int(version)).table(name)


def scan_table(samples: DataFrame) -> DataFrame:
    """The stored sample table with its declared columns and types, in order.

    Every stored row is kept as it is; this is a projection that Catalyst
    folds into the Parquet scan.
    """
    return samples.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SAMPLE_SCHEMA.fields]
    )


def newest_version(samples: DataFrame, version_col: str = "table_version") -> int | None:
    """Greatest commit version present (one small aggregate over one column)."""
    row = samples.agg(F.max(version_col).alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def check_version(samples: DataFrame, version: int, version_col: str = "table_version") -> None:
    """Reject a version outside ``1 .. newest``; 0 is a value, never 'latest'."""
    if version is None:
        raise ValueError("a snapshot needs an explicit table version")
    newest = newest_version(samples, version_col)
    if newest is None:
        raise ValueError("the table holds no versions")
    if int(version) < 1 or int(version) > newest:
        raise ValueError(f"table version {version} does not exist (versions run from 1 to {newest})")


def latest_rows(
    samples: DataFrame,
    key: str = "sample_id",
    version_col: str = "table_version",
    arrival_col: str = "ingested_at",
) -> DataFrame:
    """Current row(s) of every key: greatest version, then latest arrival.

    Exact copies count once; differing rows still tied on both orderings are
    all kept. Copies are removed first: the de-duplication aggregates
    partially in every map task, so even a group of copies holding a large
    share of the table shrinks to one row per task before its shuffle. The
    window that follows is partitioned by the near-unique key and keeps only
    rank-1 rows per key before its own shuffle (map-side top-1), so no task
    ever receives a hot key's full history.
    """
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc_nulls_last(), F.col(arrival_col).desc_nulls_last())
    ranked = samples.dropDuplicates().withColumn("_current_rank", F.rank().over(w))
    return ranked.filter(F.col("_current_rank") == 1).drop("_current_rank")


def as_of(samples: DataFrame, version: int, version_col: str = "table_version") -> DataFrame:
    """Stored rows committed at or before ``version`` (pushed to the scan)."""
    return samples.filter(F.col(version_col) <= F.lit(int(version)))


def snapshot(samples: DataFrame, version: int | None = None, check: bool = True) -> DataFrame:
    """One current row per sample as of ``version`` (newest when ``None``).

    An explicit version outside the stored range raises instead of silently
    reading the latest data.
    """
    if version is None:
        return latest_rows(scan_table(samples))
    if check:
        check_version(samples, version)
    return latest_rows(scan_table(as_of(samples, version)))


def not_missing(c: Column) -> Column:
    """True when a numeric value is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)
