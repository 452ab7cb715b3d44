"""Trees are grown on counted bins, whatever the number of rows behind them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from petalwise.operators.learners import BINNED_VEC, BINS, BLOCKS, WEIGHT, bin_rows, fit_learner


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up measurements: 4,000 different pairs of values in two classes.
    x, y = F.col("id") % 61 + F.col("id") / 4000, F.col("id") % 7 + F.col("id") / 9000
    return spark.range(4000).select(x.alias("x"), y.alias("y"), (x + 3 * y > 40).cast("long").alias("label"))


def test_every_row_counts_with_its_weight(rows):
    binned = bin_rows(rows, ["x", "y"])
    assert binned.counts() == {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    assert binned.rows.count() <= 2 * BINS**2 < rows.count()
    weighted = binned.weighted(2, {0: 1.0, 1: 2.0}, BLOCKS, (100, 500))
    sums = {r[0]: r[1] for r in weighted.groupBy("label").agg(F.sum(WEIGHT)).collect()}
    assert sums == pytest.approx({c: n * (1.0, 2.0)[c] for c, n in binned.counts().items()})
    assert max(len(part) for part in weighted.select(BINNED_VEC).rdd.glom().collect()) < 1000
    binned.release()


def test_repeated_rows_do_not_enlarge_what_trees_are_grown_on(rows):
    once, often = bin_rows(rows, ["x", "y"]), bin_rows(rows.crossJoin(rows.sparkSession.range(20).select()), ["x", "y"])
    assert often.rows.count() <= 2 * BINS**2
    assert sum(often.counts().values()) == 20 * sum(once.counts().values())
    once.release()
    often.release()


def test_fits_are_repeatable_and_respect_the_leaf_size(rows):
    params = {"n_estimators": 5, "max_depth": 6, "min_samples_leaf": 300, "class_weight": None}
    binned = bin_rows(rows, ["x", "y"])
    first, second = [fit_learner("random_forest", rows, (0, 1), params, binned=binned) for _ in range(2)]
    binned.release()
    assert first.stages[-1].toDebugString.split("\n")[1:] == second.stages[-1].toDebugString.split("\n")[1:]
    assert max(t.numNodes for t in first.stages[-1].trees) <= 2 * 4000 * 1.1 / 300
