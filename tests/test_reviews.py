"""Feature tables, drift and reviews against reference SQL and the laws they must keep."""

from __future__ import annotations

import pytest

from petalwise.functions.features import compile_group
from petalwise.plans import monitoring, published, review, review_sql
from petalwise.plans.training import load_inputs
from petalwise.sources.tables import newest_version
from tests.conftest import assert_same_rows, norm

QUERIES = {
    "feature table": (published.refreshed_feature_table, published.FEATURE_TABLE_SQL),
    "point in time": (published.point_in_time_features, published.POINT_IN_TIME_SQL),
    "drift": (monitoring.request_drift, review_sql.REQUEST_DRIFT_SQL),
    "promotion": (review.promotion_review, review_sql.PROMOTION_REVIEW_SQL),
    "challenger": (review.challenger_comparison, review_sql.CHALLENGER_COMPARISON_SQL),
    "labels": (review.label_review, review_sql.LABEL_REVIEW_SQL),
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_equals_reference_sql(spark, request, name, tables):
    query, sql = QUERIES[name]
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, tables_dir), sql, tables_dir)


def test_refreshing_by_commit_or_twice_equals_building_afresh(spark, odd_dir, tmp_path):
    inputs = load_inputs(spark, odd_dir)
    group = compile_group(inputs.catalog, inputs.groups, "all_v1", inputs.samples.columns)
    newest, path = newest_version(inputs.samples), str(tmp_path / "table")
    published.publish_features(spark, inputs.samples, group, newest - 5, path)
    for version in range(newest - 4, newest + 1):
        assert published.refresh_features(spark, inputs.samples, group, path, version) == version
    assert published.refresh_features(spark, inputs.samples, group, path) == newest
    refreshed = [norm(tuple(r)) for r in published.read_features(spark, path).collect()]
    assert len(refreshed) > 100
    afresh = published.sample_features(inputs.samples, group).collect()
    assert {r[0]: r for r in refreshed} == {r[0]: norm(tuple(r)) for r in afresh}


def test_distance_of_a_shifted_distribution_over_many_ranges(spark):
    rows = [(None, "x", float(v), 1) for v in range(1000)] + [("a", "x", float(v), 3) for v in range(250, 1250)]
    rows += [("b", "x", float(v), 2) for v in range(1000)] + [("c", "x", 5.0, 10**9)]
    counts = spark.createDataFrame(rows, "month string, feature string, value double, n long").repartition(3)
    found = {r["month"]: r["ks"] for r in monitoring.largest_distances(counts, ["month"]).collect()}
    assert found == pytest.approx({"a": 0.25, "b": 0.0, "c": 0.994})
