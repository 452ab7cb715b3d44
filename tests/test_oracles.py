"""Table-level jobs compared with their DuckDB reference SQL."""

from __future__ import annotations

import pytest
from petalwise.plans import inference as I
from petalwise.plans import io as IO
from petalwise.plans import preparation as P


def test_csv_sink_round_trip_equals_source(spark, tiny_dir):
    from pyspark.sql import functions as F

    from petalwise.sources.files import REQUEST_SCHEMA

    back = IO.requests_round_trip_csv(spark, tiny_dir)
    parsed = back.select(
        *[
            F.from_json(F.col(f"{f.name}_json"), f.dataType).alias(f.name)
            if f.name in ("device", "tags")
            else F.col(f.name)
            for f in REQUEST_SCHEMA.fields
        ]
    )
    source = IO.requests_from_parquet(spark, tiny_dir)
    assert parsed.exceptAll(source).count() == 0 and source.exceptAll(parsed).count() == 0


def test_scoring_laws(spark, tiny_dir):
    """Array input equals raw input; the stream equals the inference job."""
    import os

    from pyspark.sql import functions as F

    from petalwise.operators.artifact import load_artifact
    from petalwise.operators.scoring import predictions
    from petalwise.session import scratch_path
    from petalwise.sources.tables import MEASUREMENTS, read_table
    from petalwise.streaming.score_stream import score_available

    model = I.trained_model(spark, tiny_dir)
    artifact = load_artifact(spark, model)
    requests = read_table(spark, tiny_dir, "score_requests")
    raw = predictions(artifact, requests, ["request_id"])
    packed = requests.filter(
        F.forall(F.array(*MEASUREMENTS), lambda x: x.isNotNull() & ~F.isnan(x))
    ).select("request_id", F.array(*MEASUREMENTS).alias("features"))
    arrays = I.score_arrays(artifact, packed, "features", ["request_id"])
    assert raw.exceptAll(arrays).count() == 0 and arrays.exceptAll(raw).count() == 0
    for r in raw.collect():
        assert abs(sum(r["probability"]) - 1.0) < 1e-9

    out = scratch_path(spark, "t") + "/scored.parquet"
    batch = I.inference_job(spark, model, os.path.join(tiny_dir, "score_requests.parquet"), out, "m")
    run = scratch_path(spark, "s")
    stream = score_available(
        spark, model, tiny_dir, f"{run}/o", f"{run}/c", "m", path_glob="score_requests.parquet"
    )
    cols = [c for c in batch.columns if c != "inference_timestamp"]
    assert batch.select(*cols).exceptAll(stream.select(*cols)).count() == 0
    assert stream.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    again = score_available(spark, model, tiny_dir, f"{run}/o", f"{run}/c", "m", path_glob="score_requests.parquet")
    assert again.count() == stream.count()

    from petalwise.plans.revalidate import run as revalidate_run

    assert revalidate_run(spark, model, tiny_dir) == 0
    assert revalidate_run(spark, model, tiny_dir, min_accuracy=1.01) == 1
    assert revalidate_run(spark, scratch_path(spark, "none"), tiny_dir) == 1

    # CSV in and CSV out give the same rows as Parquet in and out.
    from petalwise.sources.files import read_records, write_records

    csv_in = scratch_path(spark, "t") + "/requests.csv"
    write_records(requests, csv_in)
    csv_out = scratch_path(spark, "t") + "/scored.csv"
    flat = I.inference_job(spark, model, csv_in, csv_out, "m")
    assert "device_json" in flat.columns and "tags_json" in flat.columns and flat.count() == batch.count()
    parsed = read_records(spark, csv_out, batch.schema).select(*cols)
    assert parsed.exceptAll(batch.select(*cols)).count() == 0


def test_training_reports(spark, tiny_dir):
    from petalwise.plans import modeling as MO

    report = {r["row_label"]: r for r in MO.training_report(spark, tiny_dir).collect()}
    cm = MO.training_confusion_matrix(spark, tiny_dir).collect()
    assert {"accuracy", "macro avg", "weighted avg"} <= set(report)
    n_test = report["accuracy"]["support"]
    assert sum(r["n"] for r in cm) == n_test
    classes = {r["true_label"] for r in cm}
    assert len(cm) == len(classes) ** 2
    assert sum(r["support"] for k, r in report.items() if k not in ("accuracy", "macro avg", "weighted avg")) == n_test


def test_approximate_robust_statistics_respect_the_rank_bound(spark, tiny_dir):
    import bisect

    approx = {r["feature"]: r for r in P.robust_statistics_approx(spark, tiny_dir).collect()}
    data, names = P._measured_with_names(spark, tiny_dir)
    train = data.filter("split = 'train'")
    for name in names:
        values = sorted(r[0] for r in train.select(name).collect())
        m = len(values)
        for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = approx[name][col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
            exact = q * (m - 1)
            assert lo <= hi, "the value is one of the training values"
            assert lo - 0.001 * m - 1 <= exact <= hi + 0.001 * m + 1
        assert approx[name]["center"] == approx[name]["median"]
