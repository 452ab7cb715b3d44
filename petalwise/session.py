"""Session helpers: where jobs keep their durable intermediate output."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for artifacts, checkpoints and written intermediates.

    The cluster names it in ``spark.checkpoint.dir``. Where that is unset, a
    folder under the session's warehouse (``spark.sql.warehouse.dir``) serves,
    as executors reach the warehouse too.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/petalwise-work"


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unused path under :func:`work_dir` for one run's output."""
    return "/".join([work_dir(spark), *parts, uuid.uuid4().hex])


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for tables that a job needs only while it runs; it is deleted afterwards."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
