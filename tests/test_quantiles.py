"""Exact quartiles against numpy, with the search forced to take several steps."""

import math

import numpy as np
import pytest

from petalwise.operators import scaling
from petalwise.operators.scaling import fit_methods, quantiles

RNG = np.random.default_rng(5)
COLUMNS = {
    "even": RNG.random(997),
    "tied": RNG.integers(0, 4, 997).astype(float),
    "skewed": np.exp(40 * RNG.standard_normal(997)),
    "constant": np.full(997, 2.5),
    "mostly_one": np.where(RNG.random(997) < 0.9, 1.0, RNG.random(997)),
}


@pytest.fixture(scope="module")
def rows(spark):
    table = [tuple(float(v) for v in row) + (None,) for row in zip(*COLUMNS.values())]
    table += [(None,) * (len(COLUMNS) + 1)] * 3
    return spark.createDataFrame(table, ", ".join(f"{c} double" for c in [*COLUMNS, "empty"])).repartition(4)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_quartiles(rows, monkeypatch, accuracy):
    monkeypatch.setattr(scaling, "ACCURACY", accuracy)
    found = quantiles(rows, [*COLUMNS, "empty"])
    for name, values in COLUMNS.items():
        assert found[name] == pytest.approx(tuple(np.percentile(values, [25, 50, 75])), rel=1e-12)
    assert found["empty"] == (None, None, None)


def test_infinite_values_count_as_extremes(spark):
    values = [-math.inf, 1.0, 2.0, 3.0, math.inf]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    assert quantiles(rows, ["x"])["x"] == (1.0, 2.0, 3.0)


def test_methods_share_their_passes(rows):
    fitted = fit_methods(rows, ["even", "constant", "empty"], ("standard", "minmax", "robust", "none"))
    even = COLUMNS["even"]
    q1, median, q3 = np.percentile(even, [25, 50, 75])
    expected = {
        "standard": (even.mean(), even.std()),
        "minmax": (even.min(), even.max() - even.min()),
        "robust": (median, q3 - q1),
        "none": (0.0, 1.0),
    }
    for method, stats in fitted.items():
        assert (stats[0].center, stats[0].scale) == pytest.approx(expected[method])
        assert stats[1].scale == 1.0
        assert (stats[2].center, stats[2].scale) == (0.0, 1.0)
