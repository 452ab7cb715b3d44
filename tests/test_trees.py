"""Trees are grown from sums over bins, a few passes for a whole forest or for the boosted trees of all classes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from petalwise.operators.learners import bin_rows, fit_learner


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up measurements: the class follows from x, while y tells nothing.
    x, y = F.col("id") % 30, (F.col("id") * 7919) % 31
    return spark.range(3000).select(x.cast("double").alias("x"), y.cast("double").alias("y"), F.expr("id % 30 div 10").alias("label"))


def _jobs(spark, group, work):
    spark.sparkContext.setJobGroup(group, group)
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("learner, passes", [("random_forest", 3), ("gradient_boosting", 4 * 3)])
def test_passes_do_not_grow_with_trees_or_classes(spark, rows, learner, passes):
    binned = bin_rows(rows, ["x", "y"])
    params = {"n_estimators": 4 if learner == "gradient_boosting" else 40, "max_depth": 3}
    fitted, jobs = _jobs(spark, f"grow {learner}", lambda: fit_learner(learner, rows, (0, 1, 2), params, binned=binned))
    binned.release()
    assert 0 < jobs <= passes + 8
    assert len(fitted.stages[-1].trees) == (12 if learner == "gradient_boosting" else 40)


def test_boosted_trees_match_a_direct_computation(rows):
    """The first tree of each class, found by trying every cut on the rows themselves."""
    params = {"n_estimators": 1, "max_depth": 1}
    fitted = fit_learner("gradient_boosting", rows, (0, 1, 2), params, columns=["x", "y"])
    binned = fitted.stages[0].transform(rows).select("label", "_bin_0", "_bin_1").toPandas().to_numpy()
    for tree in fitted.stages[-1].trees:
        sign = np.where(binned[:, 0] == tree.of, 1.0, -1.0)
        errors = {}
        for feature in (0, 1):
            for cut in range(31):
                left = binned[:, feature + 1] <= cut
                if 0 < left.sum() < len(left):
                    errors[feature, cut] = sum(sign[side].var() * side.sum() for side in (left, ~left))
        assert errors[tree.feature[0], tree.cut[0]] == pytest.approx(min(errors.values()))
        left = binned[:, tree.feature[0] + 1] <= tree.cut[0]
        assert [v[0] for v in tree.value[1:]] == pytest.approx([sign[left].mean(), sign[~left].mean()])


def test_a_forest_learns_the_telling_feature(rows):
    fitted = fit_learner("random_forest", rows, (0, 1, 2), {"n_estimators": 20}, columns=["x", "y"])
    x, y = fitted.stages[-1].importances()
    assert x > 0.9 and x + y == pytest.approx(1.0)
