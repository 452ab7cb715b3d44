"""Exact small cases for features, snapshots, splits, scaling, metrics and scoring."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from petalwise.functions.classes import ClassMap
from petalwise.functions.features import FeatureSpecError, compile_group, resolve_all
from petalwise.operators import metrics as M
from petalwise.operators.samples import clean_samples
from petalwise.operators.scaling import apply_scaling, fit_statistics
from petalwise.operators.scoring import append_scores, iso_timestamp, nested_result, stamp
from petalwise.operators.split import (
    HASH,
    kfold_stratified,
    seeded_hash,
    select_lowest,
    split_random,
    split_stratified,
    stratified_quotas,
)
from petalwise.sources.files import read_records, write_records
from petalwise.sources.tables import SAMPLE_SCHEMA, check_version, snapshot

CLASSES3 = ClassMap((0, 1, 2), ("a", "b", "c"))

CATALOG_SCHEMA = "feature_name string, source_column string, derivation_type string, operands array<string>"
GROUPS_SCHEMA = "group_name string, group_version long, position long, feature_name string"


def _catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def _groups(spark, rows):
    return spark.createDataFrame(rows, GROUPS_SCHEMA)


# ----------------------------------------------------------------- features


def test_ratio_adds_epsilon_and_nulls(spark):
    cat = _catalog(spark, [("a", "x", None, None), ("b", "y", None, None), ("r", None, "ratio", ["a", "b"])])
    grp = _groups(spark, [("g", 1, 1, "r")])
    df = spark.createDataFrame(
        [(1.4, 0.2), (1.0, 0.0), (1.0, -1e-8), (None, 1.0), (float("nan"), 1.0), (-2.0, 4.0)], "x double, y double"
    )
    g = compile_group(cat, grp, "g", df.columns)
    got = [r[0] for r in df.select(*g.columns()).collect()]
    assert got[0] == pytest.approx(6.99999965, abs=1e-8)
    assert got[1] == pytest.approx(1e8)
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == pytest.approx(-0.5, abs=1e-8)


def test_product_folds_from_one_and_chains(spark):
    cat = _catalog(
        spark,
        [
            ("a", "x", None, None),
            ("p", None, "product", ["a", "y"]),
            ("unit", None, "product", []),
            ("pp", None, "product", ["p", "p"]),
        ],
    )
    grp = _groups(spark, [("g", 1, 2, "unit"), ("g", 1, 1, "p"), ("g", 1, 3, "pp"), ("g", 1, 3, "pp")])
    df = spark.createDataFrame([(2.0, 3.0), (None, 1.0)], "x double, y double")
    g = compile_group(cat, grp, "g", df.columns)
    assert g.names == ("p", "unit", "pp")
    rows = df.select(*g.columns()).collect()
    assert tuple(rows[0]) == (6.0, 1.0, 36.0)
    assert tuple(rows[1]) == (None, 1.0, None)


def test_spec_errors(spark):
    cat = _catalog(
        spark,
        [
            ("a", "x", None, None),
            ("gone", "missing_col", None, None),
            ("lg", None, "log", ["a"]),
            ("c1", None, "ratio", ["c2", "a"]),
            ("c2", None, "product", ["c1"]),
            ("r3", None, "ratio", ["a", "a", "a"]),
        ],
    )
    grp = _groups(
        spark,
        [("bad_src", 1, 1, "gone"), ("bad_type", 1, 1, "lg"), ("cyc", 1, 1, "c1"), ("unk", 1, 1, "nope"), ("arity", 1, 1, "r3")],
    )
    for group in ("bad_src", "bad_type", "cyc", "unk", "arity", "no_such_group"):
        with pytest.raises(FeatureSpecError):
            compile_group(cat, grp, group, ["x"])
    res = {r["group_name"]: r for r in resolve_all(cat, grp, ["x"])}
    assert res["cyc"]["valid"] is False and "cycle" in res["cyc"]["error"]
    assert res["bad_type"]["kind"] is None and res["unk"]["kind"] is None
    assert res["bad_src"]["kind"] == "raw" and res["bad_src"]["source_columns"] is None


# ---------------------------------------------------------------- snapshots


def _sample(sid, version, ingested, code=0, length=5.0, notes=None):
    t0 = datetime(2026, 1, 1)
    return (sid, version, t0, t0 + timedelta(hours=ingested), "PLOT-1", length, 3.0, 1.5, 0.2, code, "x", notes)


def test_snapshot_rules(spark):
    rows = [
        _sample(1, 1, 1),
        _sample(1, 1, 1),  # exact copy: counts once
        _sample(1, 3, 2, length=5.5),  # restatement wins
        _sample(2, 2, 1),
        _sample(2, 2, 5, length=6.0),  # same version, later arrival wins
        _sample(3, 2, 1, notes="a"),
        _sample(3, 2, 1, notes="b"),  # still tied: both kept
        _sample(4, 5, 1),  # committed after version 3
    ]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    at3 = sorted((r["sample_id"], r["sepal_length"], r["notes"]) for r in snapshot(df, 3).collect())
    assert at3 == [(1, 5.5, None), (2, 6.0, None), (3, 5.0, "a"), (3, 5.0, "b")]
    only = df.filter(F.col("table_version") <= 3)
    assert sorted(snapshot(only, 3).collect()) == sorted(snapshot(df, 3).collect())
    for bad in (0, -1, 6):
        with pytest.raises(ValueError):
            check_version(df, bad)
    check_version(df, 5)
    clean = clean_samples(df, ClassMap((0,), ("a",)), version=3)
    assert clean.count() == 3 and clean.select("sample_id").distinct().count() == 3


# ------------------------------------------------------------------ splits


def test_quotas_largest_remainder():
    assert stratified_quotas({0: 50, 1: 50, 2: 50}, 0.2) == {0: 10, 1: 10, 2: 10}
    q = stratified_quotas({0: 7, 1: 5, 2: 3}, 0.2)
    assert sum(q.values()) == 3 and q == {0: 1, 1: 1, 2: 1}
    # ceil is taken in doubles: 0.07 * 100 is slightly above 7.
    assert sum(stratified_quotas({0: 100}, 0.07).values()) == 8


def _keyed(spark, n, classes=3, parts=4):
    return spark.range(n, numPartitions=parts).select(
        F.col("id").alias("sample_id"), (F.col("id") % classes).cast("long").alias("label")
    )


def test_split_is_exact_and_partition_independent(spark):
    df = _keyed(spark, 150)
    a = {r["sample_id"]: r["split"] for r in split_stratified(df).collect()}
    b = {r["sample_id"]: r["split"] for r in split_stratified(df.repartition(7, "label")).collect()}
    assert a == b
    tests = [k for k, s in a.items() if s == "test"]
    assert len(tests) == 30 and all(sum(1 for k in tests if k % 3 == c) == 10 for c in range(3))
    c = {r["sample_id"]: r["split"] for r in split_stratified(df, seed=7).collect()}
    assert c != a
    rnd = split_random(df.select("sample_id"))
    assert rnd.filter("split = 'test'").count() == 30 and rnd.count() == 150


def test_radix_select_matches_full_ranking(spark):
    df = _keyed(spark, 3000).withColumn(HASH, seeded_hash(F.col("sample_id"), 42))
    counts = {0: 1000, 1: 1000, 2: 1000}
    quotas = {0: 0, 1: 377, 2: 1000}
    picked = select_lowest(df, "label", quotas, counts, "sample_id", "in")
    got = {r["sample_id"] for r in picked.filter("in").collect()}
    want = set()
    for c, q in quotas.items():
        rows = sorted((r[HASH], r["sample_id"]) for r in df.filter(F.col("label") == c).collect())
        want |= {k for _, k in rows[:q]}
    assert got == want and picked.count() == 3000


def test_split_rejects_tiny_class(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "sample_id long, label long")
    with pytest.raises(ValueError):
        split_stratified(df)


def test_kfold_balance(spark):
    df = _keyed(spark, 1003, classes=4)
    folds = kfold_stratified(df, 5).collect()
    assert len(folds) == 1003
    total = [sum(1 for r in folds if r["fold"] == f) for f in range(5)]
    assert max(total) - min(total) <= 1
    for c in range(4):
        per = [sum(1 for r in folds if r["fold"] == f and r["label"] == c) for f in range(5)]
        assert max(per) - min(per) <= 1
    with pytest.raises(ValueError):
        kfold_stratified(_keyed(spark, 8, classes=2), 5)


# ----------------------------------------------------------------- scaling


@pytest.mark.parametrize(
    "method,expected",
    [
        ("standard", [-0.848528, -0.565685, -0.282843, 1.697056]),
        ("minmax", [0.0, 0.111111, 0.222222, 1.0]),
        ("robust", [-0.5, -0.166667, 0.166667, 2.5]),
    ],
)
def test_scaling_methods(spark, method, expected):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (10.0, 7.0)], "x double, k double")
    stats = fit_statistics(df, ["x", "k"], method)
    out = apply_scaling(df, stats).collect()
    assert [round(r["x"], 6) for r in out] == expected
    assert all(r["k"] == 0.0 for r in out)


def test_unknown_scaling_method(spark):
    with pytest.raises(ValueError):
        fit_statistics(spark.createDataFrame([(1.0,)], "x double"), ["x"], "quantile")


# ----------------------------------------------------------------- metrics


def _scores(spark, labels, preds):
    return spark.createDataFrame(list(zip(labels, preds)), "label long, prediction long")


@pytest.mark.parametrize(
    "labels,preds,acc,macro,wf1,f1s",
    [
        ([0, 0, 0, 0, 1, 1, 1, 2, 2, 2], [0, 0, 0, 1, 1, 1, 2, 2, 2, 0], 0.7, (0.694444,) * 3, 0.7, {0: 0.75, 1: 0.666667, 2: 0.666667}),
        ([0, 0, 2, 2], [0, 0, 2, 0], 0.75, (0.833333, 0.75, 0.733333), 0.733333, {0: 0.8, 2: 0.666667}),
        ([0, 0, 1, 1], [0, 2, 1, 1], 0.75, (0.666667, 0.5, 0.555556), 0.833333, {0: 0.666667, 1: 1.0, 2: 0.0}),
    ],
)
def test_metric_cases(spark, labels, preds, acc, macro, wf1, f1s):
    counts = M.count_table(_scores(spark, labels, preds), [])
    per = M.per_class(counts, [])
    s = M.summary(per, []).first()
    assert round(s["accuracy"], 6) == acc
    assert (round(s["macro_precision"], 6), round(s["macro_recall"], 6), round(s["macro_f1"], 6)) == macro
    assert round(s["weighted_f1"], 6) == wf1
    assert {r["label"]: round(r["f1"], 6) for r in per.collect()} == f1s
    cm = M.confusion_matrix(counts, []).collect()
    assert len(cm) == len(f1s) ** 2 and sum(r["n"] for r in cm) == len(labels)
    report = {r["row_label"]: r for r in M.classification_report(per, [], CLASSES3).collect()}
    assert report["accuracy"]["precision"] is None and report["macro avg"]["support"] == len(labels)


def test_gate_boundaries(spark):
    schema = "n_rows long, accuracy double, macro_f1 double"
    rows = [(10, 0.85, 0.85), (10, 0.0, 0.0), (10, float("nan"), 0.9), (0, None, None), (10, 0.84, 0.9)]
    out = M.gate(spark.createDataFrame(rows, schema), [], 0.85, 0.85).collect()
    assert [r["passed"] for r in out] == [True, False, False, False, False]
    assert out[4]["errors"] and not out[0]["errors"]
    zero = M.gate(spark.createDataFrame([(10, 0.0, 0.0)], schema), [], 0.0, 0.0).first()
    assert zero["passed"] is True


# ----------------------------------------------------------------- scoring


def test_scores_ties_and_bad_arrays(spark):
    df = spark.createDataFrame(
        [([0.4, 0.4, 0.2],), ([0.1, 0.2, 0.7],), (None,), ([0.5, float("nan"), 0.5],), ([0.5, 0.5],)],
        "p array<double>",
    )
    out = append_scores(df, "p", CLASSES3).collect()
    assert (out[0]["prediction"], out[0]["predicted_label"], out[0]["confidence"]) == (0, "a", 0.4)
    assert (out[1]["prediction"], out[1]["prob_c"]) == (2, 0.7)
    assert all(r["prediction"] is None and r["prob_a"] is None for r in out[2:])
    assert append_scores(df, "p", CLASSES3, add_columns=False).columns == ["p"]


def test_nested_result_round_trips_json(spark):
    df = spark.createDataFrame([([0.2, 0.5, 0.3], "m", "1"), (None, "m", "2")], "p array<double>, n string, v string")
    res = df.select(nested_result(F.col("p"), CLASSES3, F.col("n"), F.col("v")).alias("r")).withColumn(
        "j", F.to_json("r")
    ).collect()
    first = json.loads(res[0]["j"])
    assert first["prediction"] == 1 and first["probabilities"] == {"a": 0.2, "b": 0.5, "c": 0.3}
    assert res[1]["r"]["prediction"] is None and res[1]["r"]["model_version"] == "2"


def test_stamp(spark):
    df = spark.createDataFrame([(1,), (2,)], "id long")
    out = stamp(df, datetime(2026, 7, 1, 9, 30, tzinfo=timezone.utc), "m").collect()
    assert {r["inference_timestamp"] for r in out} == {"2026-07-01T09:30:00.000000"}
    assert (out[0]["model_version"], out[0]["model_alias"]) == ("latest", "")
    assert iso_timestamp(datetime(2026, 7, 1, 11, 30, tzinfo=timezone(timedelta(hours=2)))) == "2026-07-01T09:30:00.000000"


# ------------------------------------------------------------------- files


def test_csv_round_trip_keeps_text(spark, tmp_path):
    schema = "id long, t timestamp, x double, note string, dev struct<vendor:string,firmware:string>, tags array<string>"
    # Made-up text with quotes, commas, line breaks, padding and non-ASCII.
    rows = [
        (1, datetime(2026, 1, 1, 0, 0, 0, 123456), float("nan"), ' a, "quoted"\nline two  ', ("V", None), ["x", ""]),
        (2, None, 1.5, "", None, None),
        (3, datetime(2026, 2, 1), None, None, (None, "1.0"), []),
        (4, datetime(2026, 3, 1), -0.0, "été —  nbsp ", ("W", "2"), ["ü"]),
    ]
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "sub" / "requests.csv")
    write_records(df, out)
    write_records(df, out)  # replaces, never appends
    back = read_records(spark, out, df.schema).collect()
    assert len(back) == 4
    by_id = {r["id"]: r for r in back}
    assert by_id[1]["note"] == rows[0][3] and math.isnan(by_id[1]["x"])
    assert by_id[1]["t"] == rows[0][1] and by_id[1]["tags"] == ["x", ""]
    assert by_id[2]["note"] == "" and by_id[2]["dev"] is None and by_id[2]["tags"] is None
    assert by_id[3]["note"] is None and by_id[3]["dev"]["firmware"] == "1.0" and by_id[3]["tags"] == []
    assert by_id[4]["note"] == rows[3][3]
    pq = str(tmp_path / "p" / "requests.parquet")
    write_records(df, pq)
    write_records(df, pq)
    assert spark.read.parquet(pq).count() == 4


def test_report_names_classes_by_code_when_one_is_absent(spark):
    counts = M.count_table(_scores(spark, [0, 0, 2, 2], [0, 0, 2, 0]), [])
    report = {r["row_label"]: r for r in M.classification_report(M.per_class(counts, []), [], CLASSES3).collect()}
    assert set(report) == {"a", "c", "accuracy", "macro avg", "weighted avg"}
    assert round(report["c"]["recall"], 6) == 0.5 and report["c"]["support"] == 2


def test_feature_state_round_trip_and_missing_state(spark, tmp_path):
    from petalwise.operators.scaling import ScaleStat
    from petalwise.plans.inference import apply_feature_state, save_feature_state

    cat = _catalog(spark, [("a", "x", None, None), ("r", None, "ratio", ["a", "y"])])
    grp = _groups(spark, [("g", 1, 1, "a"), ("g", 1, 2, "r")])
    df = spark.createDataFrame([(1, 2.0, 4.0), (2, None, 1.0)], "id long, x double, y double")
    g = compile_group(cat, grp, "g", df.columns)
    stats = [ScaleStat("a", 1.0, 2.0), ScaleStat("r", 0.5, 0.25)]
    path = save_feature_state(spark, g, stats, CLASSES3, str(tmp_path / "state"))
    out = {r["id"]: r for r in apply_feature_state(spark, path, df, ["id"]).collect()}
    assert out[1]["a"] == 0.5 and out[1]["r"] == pytest.approx((2.0 / (4.0 + 1e-8) - 0.5) / 0.25)
    assert out[2]["a"] is None and out[2]["r"] is None
    with pytest.raises(Exception):
        apply_feature_state(spark, str(tmp_path / "no_state"), df, ["id"])


def test_nested_json_keeps_null_fields(spark):
    df = spark.createDataFrame([(None, "m", "2")], "p array<double>, n string, v string")
    j = df.select(F.to_json(nested_result(F.col("p"), CLASSES3, F.col("n"), F.col("v")), {"ignoreNullFields": "false"})).first()[0]
    assert set(json.loads(j)) == {"prediction", "predicted_label", "model_name", "model_version", "confidence", "probabilities"}


def test_unknown_hyperparameters_are_dropped_with_a_warning():
    from petalwise.operators.learners import _params

    with pytest.warns(UserWarning):
        p = _params("random_forest", {"n_estimators": 7, "bogus": 1})
    assert p["n_estimators"] == 7 and "bogus" not in p
    with pytest.warns(UserWarning):
        _params("random_forest", {"min_samples_split": 4})
    with pytest.raises(ValueError):
        _params("svm", None)


def test_csv_without_schema_infers_types(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.5, "a"), (2, None, "b")], "id long, x double, s string")
    path = str(tmp_path / "plain.csv")
    write_records(df, path)
    back = read_records(spark, path)
    assert dict(back.dtypes) == {"id": "int", "x": "double", "s": "string"} and back.count() == 2


def test_snapshot_with_one_hot_group_of_copies(spark):
    # One sample's exact copies make up a third of the table; the rest are distinct samples.
    hot = [_sample(7, 2, 1)] * 3000
    rest = [_sample(100 + i, 1 + i % 3, i) for i in range(6000)]
    df = spark.createDataFrame(hot + rest, SAMPLE_SCHEMA).repartition(16)
    cur = snapshot(df, 3)
    assert cur.count() == 6001
    assert cur.filter("sample_id = 7").count() == 1


def test_folds_equal_a_brute_force_assignment(spark):
    import hashlib

    df = _keyed(spark, 517, classes=3)
    got = {r["sample_id"]: r["fold"] for r in kfold_stratified(df, 5, seed=42).collect()}
    rows = [(r["sample_id"], r["label"]) for r in df.collect()]
    want, offset = {}, 0
    for c in sorted({lab for _, lab in rows}):
        members = sorted(
            (hashlib.md5(f"42:{k}".encode()).hexdigest(), k) for k, lab in rows if lab == c
        )
        for rank, (_, k) in enumerate(members, start=1):
            want[k] = (offset + rank - 1) % 5
        offset += len(members)
    assert got == want
