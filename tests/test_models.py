"""Fitting, saving, reloading and scoring on a small learnable table."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from petalwise.operators.artifact import load_artifact, save_artifact
from petalwise.operators.learners import balanced_weights
from petalwise.operators.metrics import count_table
from petalwise.operators.scoring import predictions, score
from petalwise.plans.inference import revalidate
from petalwise.plans.training import (
    TrainConfig,
    TrainingInputs,
    count_predictions,
    cross_validate,
    evaluate,
    fit_model,
    importances,
    predict_prepared,
    prepare,
    train_job,
)
from petalwise.sources.tables import SAMPLE_SCHEMA

CENTRES = {0: (5.0, 3.4, 1.5, 0.2), 1: (6.0, 2.8, 4.3, 1.3), 2: (6.6, 3.0, 5.6, 2.1)}


def _samples(n_per_class=60, seed=3):
    # Made-up measurements around three well separated class centres.
    rng = random.Random(seed)
    t0 = datetime(2026, 1, 1)
    rows, sid = [], 1
    for code, centre in CENTRES.items():
        for _ in range(n_per_class):
            m = [round(c + rng.gauss(0, 0.15), 2) for c in centre]
            rows.append((sid, 1, t0, t0 + timedelta(hours=sid), "PLOT-1", *m, code, f"c{code}", None))
            sid += 1
    rows.append((sid, 1, t0, t0, "PLOT-1", None, 3.0, 1.0, 0.2, 0, "c0", None))  # missing value
    rows.append((sid + 1, 1, t0, t0, "PLOT-1", 5.0, 3.0, 1.0, 0.2, 9, "odd", None))  # unknown class
    return rows


@pytest.fixture(scope="module")
def inputs(spark):
    samples = spark.createDataFrame(_samples(), SAMPLE_SCHEMA)
    catalog = spark.createDataFrame(
        [
            ("f_sl", "sepal_length", None, None),
            ("f_sw", "sepal_width", None, None),
            ("f_pl", "petal_length", None, None),
            ("f_pw", "petal_width", None, None),
            ("f_ratio", None, "ratio", ["f_pl", "f_pw"]),
        ],
        "feature_name string, source_column string, derivation_type string, operands array<string>",
    )
    groups = spark.createDataFrame(
        [("base", 1, i + 1, n) for i, n in enumerate(["f_sl", "f_sw", "f_pl", "f_pw"])] + [("ratio", 1, 1, "f_ratio")],
        "group_name string, group_version long, position long, feature_name string",
    )
    classes = spark.createDataFrame([(0, "alpha"), (1, "beta"), (2, "gamma")], "class_code long, class_name string")
    return TrainingInputs(samples, catalog, groups, classes)


FAST = {
    "random_forest": {"n_estimators": 10, "max_depth": 3},
    "logistic_regression": {"max_iter": 200},
    "gradient_boosting": {"n_estimators": 10, "max_depth": 2},
}


@pytest.mark.parametrize("learner", ["random_forest", "logistic_regression"])
def test_counted_predictions_match_scored_rows(spark, inputs, learner):
    cfg = TrainConfig(group="base", learner=learner, params=FAST[learner])
    prepared = prepare(spark, inputs, cfg)
    artifact = fit_model(prepared, cfg).artifact
    repeated = prepared.data.crossJoin(spark.range(3).select())
    counted = count_predictions(artifact, repeated, ["split"])
    expected = count_table(predict_prepared(artifact, repeated), ["split"])
    assert counted.columns == expected.columns
    assert sorted(counted.collect()) == sorted(expected.collect())
    if learner == "random_forest":
        # The trees score different rows: rows are counted by their bins before that.
        plan = counted._jdf.queryExecution().optimizedPlan().toString()
        assert any("Aggregate [" in line and "_bin_0" in line for line in plan.splitlines())


@pytest.mark.parametrize("learner", ["random_forest", "logistic_regression", "gradient_boosting"])
def test_learners_fit_and_reload(spark, inputs, tmp_path, learner):
    cfg = TrainConfig(group="base", learner=learner, params=FAST[learner])
    prepared = prepare(spark, inputs, cfg)
    fit = fit_model(prepared, cfg)
    scored = predict_prepared(fit.artifact, prepared.test()).collect()
    for r in scored:
        assert abs(sum(r["probability"]) - 1.0) < 1e-9 and len(r["probability"]) == 3
        assert r["prediction"] == max(range(3), key=lambda i: (r["probability"][i], -i))
    acc = evaluate(predict_prepared(fit.artifact, prepared.test())).first()["accuracy"]
    assert acc >= 0.85

    path = str(tmp_path / learner)
    save_artifact(spark, fit.artifact, path)
    loaded = load_artifact(spark, path)
    raw = prepared.test().select("sample_id", "label", "sepal_length", "sepal_width", "petal_length", "petal_width")
    before = {r["sample_id"]: (r["prediction"], tuple(r["probability"])) for r in predictions(fit.artifact, raw, ["sample_id"]).collect()}
    after = {r["sample_id"]: (r["prediction"], tuple(r["probability"])) for r in predictions(loaded, raw, ["sample_id"]).collect()}
    assert before == after
    # Raw rows scored through the saved formulas and scaling give exactly what
    # the training-side rows give: inference applies the saved statistics.
    prepared_side = {r["sample_id"]: (r["prediction"], tuple(r["probability"])) for r in scored}
    assert prepared_side == before
    imp = importances(fit, prepared.features)
    assert len(imp) == 4 and all(v >= 0 for _, v in imp)
    if learner != "logistic_regression":
        assert abs(sum(v for _, v in imp) - 1.0) < 1e-9


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 3 + [(2,)], "label long")
    _, w = balanced_weights(df)
    assert {c: round(v, 6) for c, v in w.items()} == {0: 0.555556, 1: 1.111111, 2: 3.333333}


def test_scaling_ignores_test_rows(spark, inputs):
    cfg = TrainConfig(group="base", params=FAST["random_forest"])
    prepared = prepare(spark, inputs, cfg)
    a = fit_model(prepared, cfg).stats
    shifted = prepared.data.withColumn(
        "f_sl", F.when(F.col("split") == "test", F.col("f_sl") * 100).otherwise(F.col("f_sl"))
    )
    prepared.data = shifted
    b = fit_model(prepared, cfg).stats
    assert a == b


def test_cross_validation_refits_per_fold(spark, inputs):
    cfg = TrainConfig(group="base", params=FAST["random_forest"], cv_folds=3)
    prepared = prepare(spark, inputs, cfg)
    folds = cross_validate(spark, prepared, cfg)
    n_train = prepared.train().count()
    assert [f["fold"] for f in folds] == [0, 1, 2]
    assert sum(f["n_val"] for f in folds) == n_train and all(f["n_train"] + f["n_val"] == n_train for f in folds)
    assert cross_validate(spark, prepared, TrainConfig(group="base", cv_folds=0)) == []
    # Scaling is refitted on each fold's own training rows.
    full = fit_model(prepared, cfg).stats
    assert all(f["stats"] != full for f in folds)
    assert len({tuple(f["stats"]) for f in folds}) == 3


def test_logistic_regression_reaches_the_stated_optimum(spark, inputs):
    """Brute-force gradient of C * sum(w * log-loss) + 0.5 * ||B||^2 at the fitted point."""
    import numpy as np

    from petalwise.operators.artifact import assemble_features

    cfg = TrainConfig(group="base", learner="logistic_regression")
    prepared = prepare(spark, inputs, cfg)
    fit = fit_model(prepared, cfg)
    model = fit.fitted.stages[0]
    rows = assemble_features(prepared.train(), prepared.group, fit.stats).select("_features", "label").collect()
    x = np.array([r[0].toArray() for r in rows])
    y = np.array([r[1] for r in rows])
    k = 3
    counts = np.bincount(y, minlength=k)
    w = len(y) / (k * counts[y])
    coef, icpt = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    z = x @ coef.T + icpt
    p = np.exp(z - z.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    resid = (p - np.eye(k)[y]) * w[:, None]
    assert np.abs(resid.T @ x + coef).max() < 1e-3
    assert np.abs(resid.sum(0)).max() < 1e-3


@pytest.mark.parametrize("version", [0, -3, 2])
def test_training_pinned_to_a_missing_version_fails(spark, inputs, tmp_path, version):
    with pytest.raises(ValueError):
        train_job(spark, inputs, TrainConfig(group="base", version=version, cv_folds=0), str(tmp_path / "run"))


def test_stream_resumes_without_rescoring_or_skipping(spark, inputs, tmp_path):
    from petalwise.streaming import score_stream as S

    cfg = TrainConfig(group="base", params=FAST["random_forest"], cv_folds=0)
    model = train_job(spark, inputs, cfg, str(tmp_path / "run")).first()["model_path"]
    records = inputs.samples.select(
        F.col("sample_id").alias("request_id"), "sepal_length", "sepal_width", "petal_length", "petal_width"
    )
    incoming, out, chk = tmp_path / "incoming", str(tmp_path / "out"), str(tmp_path / "chk")
    records.filter("sample_id <= 90").write.mode("append").parquet(str(incoming))
    first = S.start_scoring(spark, model, str(incoming), out, chk, "m", path_glob="*.parquet")
    first.awaitTermination()
    n_first = spark.read.parquet(out).count()
    # A second delivery arrives while the query is stopped; the restart scores only it.
    records.filter("sample_id > 90").write.mode("append").parquet(str(incoming))
    second = S.start_scoring(
        spark, model, str(incoming), out, chk, "m", path_glob="*.parquet", max_files_per_trigger=1
    )
    second.awaitTermination()
    got = spark.read.parquet(out)
    batch = score(load_artifact(spark, model), records)
    assert n_first == 90 and got.count() == batch.count()
    assert got.select(*batch.columns).exceptAll(batch).count() == 0
    assert got.groupBy("request_id").count().filter("count > 1").count() == 0
