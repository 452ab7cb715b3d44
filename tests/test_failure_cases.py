"""Cases in which a job must report or refuse, and exact quotas on real counts."""

from __future__ import annotations

import glob

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from petalwise.functions.classes import load_class_map
from petalwise.operators.artifact import load_artifact
from petalwise.operators.learners import fit_learner
from petalwise.operators.metrics import gate
from petalwise.operators.split import HASH, seeded_hash, select_lowest, stratified_quotas
from petalwise.plans import inference, preparation
from petalwise.plans.training import load_inputs, train_holdout_model
from petalwise.session import scratch_path
from petalwise.sources.files import write_csv
from petalwise.sources.tables import read_table
from petalwise.streaming.score_stream import score_available


def test_quotas_with_equal_remainders_go_to_the_lower_code(spark, tiny_dir):
    assert stratified_quotas({0: 7, 1: 2, 2: 6}, 0.2) == {0: 2, 1: 0, 2: 1}
    rows = preparation.stratified_split(spark, tiny_dir).filter("split = 'test'").groupBy("label").count().collect()
    assert [n for _, n in sorted(map(tuple, rows))] == [97, 111, 91, 14]


def test_lowest_hashes_are_selected_exactly(spark):
    df = spark.range(5000).selectExpr("id as k", "id % 3 as g").withColumn(HASH, seeded_hash(F.col("k"), 7))
    counts = {0: 1667, 1: 1667, 2: 1666}
    quotas = {0: 1, 1: 1667, 2: 700}
    got = {r["k"] for r in select_lowest(df, "g", quotas, counts, "k", "low").filter("low").collect()}
    rows = sorted((r["g"], r[HASH], r["k"]) for r in df.collect())
    want = {k for g, q in quotas.items() for _, _, k in [r for r in rows if r[0] == g][:q]}
    assert got == want


def test_missing_and_text_columns_are_reported(spark, tiny_dir):
    samples = read_table(spark, tiny_dir, "flower_samples").drop("petal_width").withColumn("sepal_width", F.lit("wide"))
    checks = preparation.check_samples(samples, load_class_map(read_table(spark, tiny_dir, "class_labels")))
    found = {r["check"]: (r["observed"], r["passed"]) for r in checks.collect()}
    assert found["missing_columns"] == (1, False) and found["non_numeric_features"] == (1, False)
    assert found["null_petal_width"] == (None, False) and found["null_sepal_length"][0] is not None


@pytest.fixture(scope="module")
def forest_path(spark, tiny_dir):
    return train_holdout_model(spark, load_inputs(spark, tiny_dir))[2]


def test_wrong_vector_length_fails(spark, forest_path):
    model = load_artifact(spark, forest_path)
    short = spark.createDataFrame([(1, [1.0, 2.0])], "request_id long, features array<double>")
    with pytest.raises(PySparkException, match="must have 4 entries"):
        inference.score_arrays(model, short, "features", ["request_id"]).collect()


def test_empty_holdout_is_a_failed_check(spark, tiny_dir, forest_path):
    empty = read_table(spark, tiny_dir, "flower_samples").withColumn("label", F.col("species_encoded")).limit(0)
    row = inference.revalidate(spark, forest_path, empty).first()
    assert row["load_ok"] and not row["passed"] and row["n_rows"] == 0 and row["accuracy"] is None


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_table_stored_as_a_folder(spark, tiny_dir, forest_path, parts):
    run = scratch_path(spark, "t")
    requests = read_table(spark, tiny_dir, "score_requests")
    requests.repartition(parts).write.parquet(f"{run}/score_requests.parquet")
    scored = score_available(spark, forest_path, f"{run}/score_requests.parque[t]", f"{run}/o", f"{run}/c", "m")
    assert scored.count() == inference.predictions(load_artifact(spark, forest_path), requests, ["request_id"]).count()


def test_group_without_rows_gets_one_message_per_failed_check(spark):
    row = spark.createDataFrame([("m", 0, None, None)], "name string, n_rows long, accuracy double, macro_f1 double")
    result = gate(row, ["name"]).first()
    assert not result["passed"] and len(result["errors"]) == 2


def test_depth_beyond_the_limit_is_refused(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "label long, x array<double>")
    from pyspark.ml.functions import array_to_vector

    with pytest.raises(ValueError, match="max_depth"):
        fit_learner("random_forest", df.select("label", array_to_vector("x").alias("_features")), (0, 1), {"max_depth": 31})


def test_csv_timestamps_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        out = scratch_path(spark, "t") + "/times.csv"
        write_csv(spark.sql("select timestamp'2026-07-01 12:00:00' as at"), out)
        text = "".join(open(f).read() for f in glob.glob(out + "/part-*"))
        assert "2026-07-01T10:00:00.000000Z" in text
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
