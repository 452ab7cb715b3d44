from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["flower_samples", "score_requests", "holdout_scores", "class_labels", "feature_catalog", "feature_groups", "model_versions"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="petalwise-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("petalwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(DATA_DIR, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def assert_same_rows(df, sql: str, tables_dir: str):
    rel = duck(tables_dir).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
