"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from petalwise.functions.classes import load_class_map
from petalwise.operators.samples import clean_samples
from petalwise.plans import preparation as P
from petalwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_shuffles_twice_with_map_side_reduction(spark, tiny_dir):
    samples = read_table(spark, tiny_dir, "flower_samples")
    classes = load_class_map(read_table(spark, tiny_dir, "class_labels"))
    plan = _plan(clean_samples(samples, classes))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Partial" in plan and "WindowGroupLimit" in plan
    assert "notes" not in plan.split("FileScan")[1].split("\n")[0]


def test_column_pruning_reaches_the_scan(spark, tiny_dir):
    plan = _plan(P.decode_labels(spark, tiny_dir))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    for col in ("notes", "species,", "site_code", "sepal_length"):
        assert col not in scan
    assert "Exchange" not in plan


def test_version_filter_is_pushed_to_the_scan(spark, tiny_dir):
    plan = _plan(P.sample_snapshot(spark, tiny_dir, 3))
    assert "PushedFilters: [IsNotNull(table_version), LessThanOrEqual(table_version,3)]" in plan


def test_scoring_is_one_narrow_stage(spark, tiny_dir):
    from petalwise.operators.scoring import score
    from petalwise.plans.inference import saved_forest

    artifact = saved_forest(spark, tiny_dir)
    plan = _plan(score(artifact, read_table(spark, tiny_dir, "score_requests")))
    assert "Exchange" not in plan and "Sort" not in plan
    assert "PushedFilters: [IsNotNull(" in plan
