"""Training on declared tables, retraining, tuning, and what a training run leaves behind."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

from petalwise.functions.classes import ClassMap
from petalwise.operators import metrics
from petalwise.operators.artifact import load_artifact, load_input_example
from petalwise.operators.samples import clean_samples
from petalwise.plans import training
from petalwise.plans.catalog import TableSpec, train_on_catalog_table
from petalwise.plans.training import TrainConfig, load_inputs, train_job
from petalwise.session import work_dir

QUICK = {"n_estimators": 5}


def test_a_run_cleans_once_and_leaves_no_table_behind(spark, tiny_dir, tmp_path, monkeypatch):
    passes = []
    judged = training.judged_samples
    monkeypatch.setattr(training, "judged_samples", lambda *a, **k: passes.append(1) or judged(*a, **k))
    monkeypatch.setattr(training, "clean_samples", lambda *a, **k: pytest.fail("samples were cleaned again"))
    inputs, out = load_inputs(spark, tiny_dir), str(tmp_path / "run")
    row = train_job(spark, inputs, TrainConfig(params=QUICK, cv_folds=2), out).first()
    assert passes == [1]
    folder = os.path.join(urlparse(work_dir(spark)).path, "training")
    assert os.listdir(folder) == []

    classes = ClassMap(tuple(load_artifact(spark, row["model_path"]).meta["class_codes"]), ("a", "b", "c", "d"))
    clean = clean_samples(inputs.samples, classes)
    assert row["rows_clean"] == clean.count() == row["rows_train"] + row["rows_test"]
    example = load_input_example(spark, row["model_path"]).collect()
    held = {r["sample_id"]: r for r in clean.collect()}
    assert len(example) == 5 and all(r["bloom_sepal_len_cm_v1"] == held[r["sample_id"]]["sepal_length"] for r in example)


def test_metrics_by_split_by_hand(spark):
    rows = [("train", 0, 0)] * 3 + [("train", 1, 0)] + [("test", 1, 1), ("test", 0, 1)]
    scored = spark.createDataFrame(rows, "split string, label long, prediction long")
    found = {r["metric"]: r["value"] for r in metrics.split_metrics(scored, ClassMap((0, 1), ("x", "y"))).collect()}
    expected = {"train_accuracy": 0.75, "val_accuracy": 0.5, "train_f1_x": 6 / 7, "train_f1_y": 0.0, "val_f1_x": 0.0, "val_f1_y": 2 / 3}
    assert {k: found[k] for k in expected} == pytest.approx(expected)


def test_catalog_table_may_use_any_names(spark, tmp_path):
    rows = [(i, i % 2, float(i % 2) + i / 1000, None if i % 50 == 0 else float(i)) for i in range(300)]
    results = []
    for name, columns in (("first_names", ["id", "target", "x", "y"]), ("other_names", ["sample_id", "split", "label", "fold"])):
        table = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(columns, ("long", "long", "double", "double"))))
        table.write.option("path", str(tmp_path / name)).saveAsTable(name)
        spec = TableSpec(f"spark_catalog.default.{name}", columns[0], columns[1], ClassMap((0, 1), ("even", "odd")), tuple(columns[2:]))
        out = str(tmp_path / f"{name}_run")
        results.append(train_on_catalog_table(spark, spec, TrainConfig(params=QUICK, cv_folds=0), out).first())
        assert load_artifact(spark, f"{out}/model").meta["table"]["target"] == columns[1]
    assert results[0][1:] == results[1][1:] and results[0]["rows_clean"] == 294 and results[0]["passed"]
    with pytest.raises(ValueError, match="no column"):
        train_on_catalog_table(spark, TableSpec(spec.name, "missing", "split", spec.classes, ("label",)), TrainConfig(), out)
