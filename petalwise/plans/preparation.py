"""Table-level jobs that prepare training input.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
that folder and returns a ``DataFrame``: the sample table as stored or as of
a version, declared features, target decoding, data checks, exact splits and
folds, and scaling statistics fitted on training rows.

Clean samples are the current row of each sample with a known class code and
the required values present (see :mod:`petalwise.operators.samples`). The
fixed holdout used by several jobs is ``sample_id mod 5 = 0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from petalwise.functions.classes import ClassMap, load_class_map
from petalwise.functions.features import (
    compile_features,
    compile_group,
    resolve_all,
)
from petalwise.operators.artifact import load_input_example
from petalwise.operators.samples import KEY, LABEL, clean_samples, holdout_split
from petalwise.operators.scaling import apply_scaling, fit_methods, fit_statistics, quantiles
from petalwise.operators.split import kfold_stratified, split_random, split_stratified
from petalwise.plans.training import TrainConfig, load_inputs, materialize, train_holdout_model
from petalwise.sources.tables import MEASUREMENTS, SAMPLE_SCHEMA, latest_rows, not_missing, read_table, scan_table, snapshot

BASE_GROUP = "base_v1"
ALL_GROUP = "all_v1"


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flower_samples")


def _classes(spark: SparkSession, tables_dir: str):
    return load_class_map(read_table(spark, tables_dir, "class_labels"))


def _base_names(spark: SparkSession, tables_dir: str) -> list[str]:
    inputs = load_inputs(spark, tables_dir)
    return list(compile_group(inputs.catalog, inputs.groups, BASE_GROUP, inputs.samples.columns).names)


def _clean_measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean samples with all four measurements present."""
    return clean_samples(_samples(spark, tables_dir), _classes(spark, tables_dir), MEASUREMENTS)


# ------------------------------------------------------------------ scans


def sample_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored sample row with its declared columns and types."""
    return scan_table(_samples(spark, tables_dir))


def sample_snapshot(spark: SparkSession, tables_dir: str, version: int = 12) -> DataFrame:
    """Current row of every sample as the table stood at ``version``."""
    return snapshot(_samples(spark, tables_dir), version)


def dataset_profile(spark: SparkSession, tables_dir: str, source: str = "flower_samples") -> DataFrame:
    """Source name, stored row count and column count of the sample table."""
    samples = _samples(spark, tables_dir)
    return samples.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(source).alias("source"), F.col("n_rows").cast("long"), F.lit(len(samples.columns)).cast("long").alias("n_columns")
    )


CHECKS_SCHEMA = StructType(
    [StructField("check", StringType()), StructField("observed", LongType()), StructField("passed", BooleanType())]
)


def dataset_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-fit checks on the newest snapshot, each with pass or fail.

    Schema checks are decided from the table schema; value checks come from
    one aggregate over the snapshot with ``count_if`` per check.
    """
    return check_samples(_samples(spark, tables_dir), _classes(spark, tables_dir))


def check_samples(samples: DataFrame, classes: ClassMap) -> DataFrame:
    """The checks of :func:`dataset_checks` on any sample table.

    A check whose column is missing or not numeric has no count and fails.
    """
    dtypes = dict(samples.dtypes)
    missing = [c for c in (*MEASUREMENTS, "species_encoded") if c not in dtypes]
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    non_numeric = [c for c in MEASUREMENTS if c in dtypes and not (dtypes[c] in numeric or dtypes[c].startswith("decimal"))]
    cur = latest_rows(samples)
    unknown = F.max(F.lit(None).cast("long"))
    usable = [c for c in MEASUREMENTS if c in dtypes and c not in non_numeric]
    aggs = [(F.count_if(~not_missing(F.col(c))) if c in usable else unknown).alias(f"null_{c}") for c in MEASUREMENTS]
    code = F.col("species_encoded")
    label_checks = {
        "null_label": code.isNull(),
        "label_out_of_domain": code.isNotNull() & ~classes.is_code(code),
        **{f"rows_class_{c}": code == F.lit(c) for c in classes.codes},
    }
    aggs += [(F.count_if(v) if "species_encoded" in dtypes else unknown).alias(n) for n, v in label_checks.items()]
    stats = cur.agg(*aggs)
    schema_checks = [("missing_columns", len(missing)), ("non_numeric_features", len(non_numeric))]
    rows = [F.struct(F.lit(n).alias("check"), F.lit(v).cast("long").alias("observed"), F.lit(v == 0).alias("passed")) for n, v in schema_checks]
    for c in stats.columns:
        ok = F.col(c) >= 2 if c.startswith("rows_class_") else F.col(c) == 0
        rows.append(F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("observed"), F.coalesce(ok, F.lit(False)).alias("passed")))
    return stats.select(F.explode(F.array(*rows)).alias("x")).select("x.check", "x.observed", "x.passed")


# --------------------------------------------------------------- features


def _feature_frame(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    inputs = load_inputs(spark, tables_dir)
    compiled = compile_features(inputs.catalog, names, inputs.samples.columns)
    return inputs.samples.select(KEY, "table_version", *compiled.columns())


def raw_features(spark: SparkSession, tables_dir: str, group: str = BASE_GROUP) -> DataFrame:
    """Raw measurements under their versioned feature names, every stored row.

    Fails when a source column named by the group is missing.
    """
    inputs = load_inputs(spark, tables_dir)
    compiled = compile_group(inputs.catalog, inputs.groups, group, inputs.samples.columns)
    return inputs.samples.select(KEY, "table_version", *compiled.columns())


def ratio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratio features of the catalog (``a / (b + 1e-8)``) for every stored row."""
    return _feature_frame(spark, tables_dir, RATIO_FEATURES)


RATIO_FEATURES = ["bloom_petal_shape_v1", "bloom_sepal_shape_v1"]
PRODUCT_FEATURES = ["bloom_petal_area_v1", "bloom_sepal_area_v1", "bloom_unit_v1", "bloom_petal_len_cm_v2"]


def product_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product features of the catalog (1.0 times each factor) for every stored row."""
    return _feature_frame(spark, tables_dir, PRODUCT_FEATURES)


def group_features(spark: SparkSession, tables_dir: str, group: str = ALL_GROUP) -> DataFrame:
    """All features of a group in position order, for every stored row."""
    return raw_features(spark, tables_dir, group)


RESOLVE_SCHEMA = StructType(
    [
        StructField("group_name", StringType()),
        StructField("group_version", LongType()),
        StructField("position", LongType()),
        StructField("feature_name", StringType()),
        StructField("kind", StringType()),
        StructField("source_columns", ArrayType(StringType())),
        StructField("valid", BooleanType()),
        StructField("group_valid", BooleanType()),
        StructField("error", StringType()),
    ]
)


def feature_spec_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which groups can be computed, and which raw columns each feature reads."""
    inputs = load_inputs(spark, tables_dir)
    rows = resolve_all(inputs.catalog, inputs.groups, inputs.samples.columns)
    return spark.createDataFrame(
        [tuple(r[f.name] for f in RESOLVE_SCHEMA.fields) for r in rows], RESOLVE_SCHEMA
    )


def feature_vectors(spark: SparkSession, tables_dir: str, group: str = ALL_GROUP) -> DataFrame:
    """One ordered feature array per clean sample with a complete group."""
    inputs = load_inputs(spark, tables_dir)
    compiled = compile_group(inputs.catalog, inputs.groups, group, inputs.samples.columns)
    clean = clean_samples(inputs.samples, load_class_map(inputs.class_labels), (), None, compiled)
    return clean.select(KEY, LABEL, F.array(*[F.col(f"`{n}`") for n in compiled.names]).alias("features"))


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class name of every stored row's code, attached by code."""
    classes = _classes(spark, tables_dir)
    s = _samples(spark, tables_dir)
    return s.select(
        KEY, "table_version", F.col("species_encoded").alias("label"), classes.name_of(F.col("species_encoded")).alias("label_name")
    )


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean samples per class code (zero for empty classes) and their share."""
    classes = _classes(spark, tables_dir)
    counts = _clean_measured(spark, tables_dir).groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    by_code = {int(r[LABEL]): int(r["n"]) for r in counts.collect()}
    total = sum(by_code.values())
    rows = [
        (c, n, by_code.get(c, 0), (by_code.get(c, 0) / total) if total else 0.0)
        for c, n in zip(classes.codes, classes.names)
    ]
    return spark.createDataFrame(rows, "label long, label_name string, n_rows long, share double")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weight ``n / (K * n_class)`` of each class among training rows."""
    train = holdout_split(_clean_measured(spark, tables_dir)).filter(F.col("split") == "train")
    counts = {int(r[LABEL]): int(r["n"]) for r in train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(counts.values()), len(counts)
    rows = [(c, m, n / (k * m)) for c, m in sorted(counts.items())]
    return spark.createDataFrame(rows, "label long, n_rows long, weight double")


def stored_input_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-row input example stored with a trained model, read back."""
    _, _, path = train_holdout_model(spark, load_inputs(spark, tables_dir))
    example = load_input_example(spark, path)
    names = [c for c in example.columns if c != KEY]
    rows = sorted(example.collect(), key=lambda r: r[KEY])
    schema = "row_pos long, sample_id long, " + ", ".join(f"`{n}` double" for n in names)
    return spark.createDataFrame([(i + 1, r[KEY], *[r[n] for n in names]) for i, r in enumerate(rows)], schema)


def cleaning_report(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """Rows read, current samples and samples dropped by each cleaning rule.

    The same counts the training job records before fitting: a current sample
    is dropped for an unknown (or null) class code, else for a null or NaN
    measurement. A sample whose tied current rows differ counts as clean when
    any of them is.
    """
    from petalwise.operators.samples import cleaning_counts

    c = cleaning_counts(_samples(spark, tables_dir), _classes(spark, tables_dir), MEASUREMENTS, version)
    return spark.createDataFrame(
        [(c.rows_read, c.rows_current, c.dropped_unknown_label, c.dropped_missing_value, c.rows_clean)],
        "rows_read long, rows_current long, dropped_unknown_label long, dropped_missing_value long, rows_clean long",
    )


# ------------------------------------------------------- splits and folds


def random_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact seeded train/test split of clean samples (no stratification)."""
    clean = materialize(spark, _clean_measured(spark, tables_dir).select(KEY), "clean_keys")
    return split_random(clean, test_size, seed).select(KEY, "split")


def stratified_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact seeded split with per-class test quotas."""
    clean = materialize(spark, _clean_measured(spark, tables_dir).select(KEY, LABEL), "clean_keys")
    return split_stratified(clean, test_size, seed).select(KEY, LABEL, "split")


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """k stratified folds of the training rows (``sample_id mod 5 != 0``)."""
    train = holdout_split(_clean_measured(spark, tables_dir)).filter(F.col("split") == "train").select(KEY, LABEL)
    return kfold_stratified(materialize(spark, train, "train_keys"), k, seed).select(KEY, LABEL, "fold")


# ---------------------------------------------------------------- scaling


def _measured_with_names(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Clean samples under base feature names with the holdout split, written
    once so that fitting and applying statistics do not re-run the cleaning."""
    names = _base_names(spark, tables_dir)
    clean = holdout_split(_clean_measured(spark, tables_dir))
    renamed = clean.select(KEY, "split", *[F.col(m).alias(n) for m, n in zip(MEASUREMENTS, names)])
    return materialize(spark, renamed, "measured"), names


def scaler_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre and scale per feature for the standard, min-max and robust methods."""
    data, names = _measured_with_names(spark, tables_dir)
    train = data.filter(F.col("split") == "train")
    fitted = fit_methods(train, names, ("standard", "minmax", "robust"))
    rows = [(method, s.feature, s.center, s.scale) for method, stats in fitted.items() for s in stats]
    return spark.createDataFrame(rows, "method string, feature string, center double, scale double")


def scaled_samples(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    """All clean samples scaled with statistics of the training rows only."""
    data, names = _measured_with_names(spark, tables_dir)
    stats = fit_statistics(data.filter(F.col("split") == "train"), names, method)
    return apply_scaling(data, stats)


def scaled_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised features (mean, population deviation of training rows)."""
    return scaled_samples(spark, tables_dir, "standard")


def scaled_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scaled features (minimum and range of training rows)."""
    return scaled_samples(spark, tables_dir, "minmax")


def scaled_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust-scaled features (median and interquartile range of training rows)."""
    return scaled_samples(spark, tables_dir, "robust")


def robust_statistics_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Robust statistics from ``percentile_approx`` (rank error about 1/accuracy)."""
    data, names = _measured_with_names(spark, tables_dir)
    qs = quantiles(data.filter(F.col("split") == "train"), names, accuracy)
    rows = []
    for n in names:
        q1, med, q3 = qs[n]
        scale = q3 - q1 if q1 is not None else None
        rows.append((n, q1, med, q3, med, 1.0 if not scale else scale))
    return spark.createDataFrame(rows, "feature string, q1 double, median double, q3 double, center double, scale double")


def fit_transform_features(
    spark: SparkSession, tables_dir: str, group: str = ALL_GROUP, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Group features, stratified split and standard scaling fitted on train rows.

    The fitted state (feature formulas and statistics) is saved so scoring
    can apply it later without refitting.
    """
    from petalwise.plans.inference import save_feature_state

    inputs = load_inputs(spark, tables_dir)
    cfg = TrainConfig(group=group, split="stratified", test_size=test_size, seed=seed)
    from petalwise.plans.training import prepare

    prepared = prepare(spark, inputs, cfg)
    stats = fit_statistics(prepared.train(), prepared.features, "standard")
    save_feature_state(spark, prepared.group, stats, prepared.classes)
    return apply_scaling(prepared.data.select(KEY, LABEL, "split", *[F.col(f"`{n}`") for n in prepared.features]), stats)


# ------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables (registered as views under their names).

CURRENT_SAMPLES_SQL = """
WITH d AS (SELECT DISTINCT * FROM flower_samples),
r AS (
  SELECT *, rank() OVER (PARTITION BY sample_id ORDER BY table_version DESC, ingested_at DESC) AS rk FROM d
),
cur AS (SELECT * EXCLUDE (rk) FROM r WHERE rk = 1),
clean0 AS (
  SELECT * FROM cur
  WHERE species_encoded IN (SELECT class_code FROM class_labels)
    AND sepal_length IS NOT NULL AND NOT isnan(sepal_length)
    AND sepal_width IS NOT NULL AND NOT isnan(sepal_width)
    AND petal_length IS NOT NULL AND NOT isnan(petal_length)
    AND petal_width IS NOT NULL AND NOT isnan(petal_width)
),
clean AS (
  SELECT * EXCLUDE (tie), species_encoded AS label FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sample_id ORDER BY species_encoded ASC NULLS LAST, sepal_length ASC NULLS LAST,
      sepal_width ASC NULLS LAST, petal_length ASC NULLS LAST, petal_width ASC NULLS LAST,
      event_timestamp ASC NULLS LAST, site_code ASC NULLS LAST, species ASC NULLS LAST, notes ASC NULLS LAST
    ) AS tie FROM clean0
  ) WHERE tie = 1
),
holdout AS (
  SELECT *, CASE WHEN sample_id % 5 = 0 THEN 'test' ELSE 'train' END AS split FROM clean
)
"""

SCAN_TABLE_SQL = """
SELECT sample_id, table_version, event_timestamp, ingested_at, site_code, sepal_length, sepal_width,
       petal_length, petal_width, species_encoded, species, notes
FROM flower_samples
"""

SCAN_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT * FROM flower_samples WHERE table_version <= 12),
r AS (SELECT *, rank() OVER (PARTITION BY sample_id ORDER BY table_version DESC, ingested_at DESC) AS rk FROM d)
SELECT sample_id, table_version, event_timestamp, ingested_at, site_code, sepal_length, sepal_width,
       petal_length, petal_width, species_encoded, species, notes
FROM r WHERE rk = 1
"""

DATASET_PROFILE_SQL = """
SELECT 'flower_samples' AS source, CAST(count(*) AS BIGINT) AS n_rows, CAST(12 AS BIGINT) AS n_columns
FROM flower_samples
"""

_NUM = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
_SL, _SW, _PL, _PW = (_NUM.format(c=c) for c in MEASUREMENTS)


def _ratio(a: str, b: str) -> str:
    return f"({a}) / nullif(({b}) + 1e-8, 0)"


FEATURE_RAW_SQL = f"""
SELECT sample_id, table_version, {_SL} AS bloom_sepal_len_cm_v1, {_SW} AS bloom_sepal_wid_cm_v1,
       {_PL} AS bloom_petal_len_cm_v1, {_PW} AS bloom_petal_wid_cm_v1
FROM flower_samples
"""

FEATURE_RATIO_SQL = f"""
SELECT sample_id, table_version, {_ratio(_PL, _PW)} AS bloom_petal_shape_v1, {_ratio(_SL, _SW)} AS bloom_sepal_shape_v1
FROM flower_samples
"""

FEATURE_PRODUCT_SQL = f"""
SELECT sample_id, table_version,
       CAST(1.0 AS DOUBLE) * ({_PL}) * ({_PW}) AS bloom_petal_area_v1,
       CAST(1.0 AS DOUBLE) * ({_SL}) * ({_SW}) AS bloom_sepal_area_v1,
       CAST(1.0 AS DOUBLE) AS bloom_unit_v1,
       CAST(1.0 AS DOUBLE) * ({_PL}) AS bloom_petal_len_cm_v2
FROM flower_samples
"""

_ALL_V1 = f"""{_SL} AS bloom_sepal_len_cm_v1, {_SW} AS bloom_sepal_wid_cm_v1,
       {_PL} AS bloom_petal_len_cm_v1, {_PW} AS bloom_petal_wid_cm_v1,
       {_ratio(_PL, _PW)} AS bloom_petal_shape_v1, {_ratio(_SL, _SW)} AS bloom_sepal_shape_v1,
       CAST(1.0 AS DOUBLE) * ({_PL}) * ({_PW}) AS bloom_petal_area_v1,
       CAST(1.0 AS DOUBLE) * ({_SL}) * ({_SW}) AS bloom_sepal_area_v1"""

FEATURE_GROUP_SQL = f"SELECT sample_id, table_version, {_ALL_V1} FROM flower_samples"

_ALL_V1_NAMES = (
    "bloom_sepal_len_cm_v1, bloom_sepal_wid_cm_v1, bloom_petal_len_cm_v1, bloom_petal_wid_cm_v1, "
    "bloom_petal_shape_v1, bloom_sepal_shape_v1, bloom_petal_area_v1, bloom_sepal_area_v1"
)

# Clean samples whose all_v1 features are all non-null (the measurements may
# be missing only where no feature reads them, which here means never).
_CLEAN_ALL_V1 = CURRENT_SAMPLES_SQL + f""",
feat AS (SELECT sample_id, label, {_ALL_V1} FROM clean),
featok AS (
  SELECT * FROM feat WHERE bloom_petal_shape_v1 IS NOT NULL AND bloom_sepal_shape_v1 IS NOT NULL
    AND bloom_petal_area_v1 IS NOT NULL AND bloom_sepal_area_v1 IS NOT NULL
)
"""

FEATURE_VECTOR_SQL = _CLEAN_ALL_V1 + f"SELECT sample_id, label, [{_ALL_V1_NAMES}] AS features FROM featok"

LABEL_DECODE_SQL = """
SELECT f.sample_id, f.table_version, f.species_encoded AS label, l.class_name AS label_name
FROM flower_samples f LEFT JOIN class_labels l ON l.class_code = f.species_encoded
"""

CLASS_DISTRIBUTION_SQL = CURRENT_SAMPLES_SQL + """
SELECT l.class_code AS label, l.class_name AS label_name, CAST(count(c.sample_id) AS BIGINT) AS n_rows,
       CASE WHEN (SELECT count(*) FROM clean) = 0 THEN 0.0
            ELSE count(c.sample_id) / (SELECT count(*) FROM clean) END AS share
FROM class_labels l LEFT JOIN clean c ON c.label = l.class_code
GROUP BY l.class_code, l.class_name
"""

CLASS_WEIGHTS_SQL = CURRENT_SAMPLES_SQL + """,
t AS (SELECT label, count(*) AS n_rows FROM holdout WHERE split = 'train' GROUP BY label)
SELECT label, CAST(n_rows AS BIGINT) AS n_rows,
       (SELECT sum(n_rows) FROM t) / ((SELECT count(*) FROM t) * n_rows) AS weight
FROM t
"""

DATASET_CHECKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM flower_samples),
r AS (SELECT *, rank() OVER (PARTITION BY sample_id ORDER BY table_version DESC, ingested_at DESC) AS rk FROM d),
cur AS (SELECT * FROM r WHERE rk = 1),
v AS (
  SELECT 'null_sepal_length' AS "check", count(*) FILTER (WHERE sepal_length IS NULL OR isnan(sepal_length)) AS observed FROM cur
  UNION ALL SELECT 'null_sepal_width', count(*) FILTER (WHERE sepal_width IS NULL OR isnan(sepal_width)) FROM cur
  UNION ALL SELECT 'null_petal_length', count(*) FILTER (WHERE petal_length IS NULL OR isnan(petal_length)) FROM cur
  UNION ALL SELECT 'null_petal_width', count(*) FILTER (WHERE petal_width IS NULL OR isnan(petal_width)) FROM cur
  UNION ALL SELECT 'null_label', count(*) FILTER (WHERE species_encoded IS NULL) FROM cur
  UNION ALL SELECT 'label_out_of_domain', count(*) FILTER (
    WHERE species_encoded IS NOT NULL AND species_encoded NOT IN (SELECT class_code FROM class_labels)) FROM cur
),
k AS (
  SELECT 'rows_class_' || l.class_code AS "check", count(c.sample_id) AS observed
  FROM class_labels l LEFT JOIN cur c ON c.species_encoded = l.class_code GROUP BY l.class_code
)
SELECT 'missing_columns' AS "check", CAST(0 AS BIGINT) AS observed, true AS passed
UNION ALL SELECT 'non_numeric_features', CAST(0 AS BIGINT), true
UNION ALL SELECT "check", CAST(observed AS BIGINT), observed = 0 FROM v
UNION ALL SELECT "check", CAST(observed AS BIGINT), observed >= 2 FROM k
"""

CLEANING_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM flower_samples),
r AS (SELECT *, rank() OVER (PARTITION BY sample_id ORDER BY table_version DESC, ingested_at DESC) AS rk FROM d),
cur AS (SELECT * FROM r WHERE rk = 1),
f AS (
  SELECT sample_id,
    coalesce(species_encoded IN (SELECT class_code FROM class_labels), false) AS code_ok,
    coalesce(species_encoded IN (SELECT class_code FROM class_labels), false)
      AND sepal_length IS NOT NULL AND NOT isnan(sepal_length)
      AND sepal_width IS NOT NULL AND NOT isnan(sepal_width)
      AND petal_length IS NOT NULL AND NOT isnan(petal_length)
      AND petal_width IS NOT NULL AND NOT isnan(petal_width) AS clean
  FROM cur
),
s AS (SELECT sample_id, max(CAST(code_ok AS INT)) AS code_ok, max(CAST(clean AS INT)) AS clean FROM f GROUP BY sample_id)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM flower_samples) AS rows_read,
       CAST(count(*) AS BIGINT) AS rows_current,
       CAST(sum(1 - code_ok) AS BIGINT) AS dropped_unknown_label,
       CAST(sum(code_ok - clean) AS BIGINT) AS dropped_missing_value,
       CAST(sum(clean) AS BIGINT) AS rows_clean
FROM s
"""

INPUT_EXAMPLE_SQL = CURRENT_SAMPLES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY sample_id) AS BIGINT) AS row_pos, sample_id,
       sepal_length AS bloom_sepal_len_cm_v1, sepal_width AS bloom_sepal_wid_cm_v1,
       petal_length AS bloom_petal_len_cm_v1, petal_width AS bloom_petal_wid_cm_v1
FROM holdout WHERE split = 'test' ORDER BY sample_id LIMIT 5
"""

_HASHED = """,
hashed AS (SELECT *, md5('42:' || CAST(sample_id AS VARCHAR)) AS h FROM clean)
"""

SPLIT_RANDOM_SQL = CURRENT_SAMPLES_SQL + _HASHED + """
SELECT sample_id,
  CASE WHEN row_number() OVER (ORDER BY h, sample_id)
            <= ceil(CAST(0.2 AS DOUBLE) * (SELECT count(*) FROM hashed)) THEN 'test' ELSE 'train' END AS split
FROM hashed
"""

_QUOTAS = """,
n AS (SELECT count(*) AS n, CAST(ceil(CAST(0.2 AS DOUBLE) * count(*)) AS BIGINT) AS t FROM hashed),
cc AS (SELECT label, count(*) AS nc FROM hashed GROUP BY label),
q0 AS (
  SELECT label, (nc * (SELECT t FROM n)) % (SELECT n FROM n) AS remainder,
         (nc * (SELECT t FROM n)) // (SELECT n FROM n) AS base, (SELECT t FROM n) AS t
  FROM cc
),
q AS (
  SELECT label, base + CASE WHEN row_number() OVER (ORDER BY remainder DESC, label)
                              <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM q0
)
"""

SPLIT_STRATIFIED_SQL = CURRENT_SAMPLES_SQL + _HASHED + _QUOTAS + """
SELECT h.sample_id, h.label,
  CASE WHEN row_number() OVER (PARTITION BY h.label ORDER BY h.h, h.sample_id) <= q.quota
       THEN 'test' ELSE 'train' END AS split
FROM hashed h JOIN q ON q.label = h.label
"""

KFOLD_STRATIFIED_SQL = CURRENT_SAMPLES_SQL + """,
hashed AS (SELECT *, md5('42:' || CAST(sample_id AS VARCHAR)) AS h FROM holdout WHERE split = 'train'),
cc AS (SELECT label, count(*) AS nc FROM hashed GROUP BY label),
off AS (SELECT label, coalesce(sum(nc) OVER (ORDER BY label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM cc)
SELECT h.sample_id, h.label,
  CAST((off.o + row_number() OVER (PARTITION BY h.label ORDER BY h.h, h.sample_id) - 1) % 5 AS BIGINT) AS fold
FROM hashed h JOIN off ON off.label = h.label
"""

_STATS = CURRENT_SAMPLES_SQL + """,
tr AS (SELECT * FROM holdout WHERE split = 'train'),
long AS (
  SELECT 'bloom_sepal_len_cm_v1' AS feature, sepal_length AS x FROM tr
  UNION ALL SELECT 'bloom_sepal_wid_cm_v1', sepal_width FROM tr
  UNION ALL SELECT 'bloom_petal_len_cm_v1', petal_length FROM tr
  UNION ALL SELECT 'bloom_petal_wid_cm_v1', petal_width FROM tr
),
st AS (
  SELECT feature,
    avg(x) AS mean, CASE WHEN min(x) = max(x) OR stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS sd,
    min(x) AS mn, CASE WHEN max(x) - min(x) = 0 THEN 1.0 ELSE max(x) - min(x) END AS rng,
    quantile_cont(x, 0.5) AS med,
    CASE WHEN quantile_cont(x, 0.75) - quantile_cont(x, 0.25) = 0 OR min(x) = max(x) THEN 1.0
         ELSE quantile_cont(x, 0.75) - quantile_cont(x, 0.25) END AS iqr
  FROM long GROUP BY feature
)
"""

SCALER_STATISTICS_SQL = _STATS + """
SELECT 'standard' AS method, feature, mean AS center, sd AS scale FROM st
UNION ALL SELECT 'minmax', feature, mn, rng FROM st
UNION ALL SELECT 'robust', feature, med, iqr FROM st
"""


def _scaled_sql(center: str, scale: str) -> str:
    def one(col: str, feat: str) -> str:
        return (
            f"({col} - (SELECT {center} FROM st WHERE feature = '{feat}')) / "
            f"(SELECT {scale} FROM st WHERE feature = '{feat}') AS {feat}"
        )

    cols = ", ".join(
        one(c, f)
        for c, f in zip(
            MEASUREMENTS,
            ("bloom_sepal_len_cm_v1", "bloom_sepal_wid_cm_v1", "bloom_petal_len_cm_v1", "bloom_petal_wid_cm_v1"),
        )
    )
    return _STATS + f"SELECT sample_id, split, {cols} FROM holdout"


SCALE_STANDARD_SQL = _scaled_sql("mean", "sd")
SCALE_MINMAX_SQL = _scaled_sql("mn", "rng")
SCALE_ROBUST_SQL = _scaled_sql("med", "iqr")

FEATURES_FIT_TRANSFORM_SQL = _CLEAN_ALL_V1 + """,
hashed AS (SELECT *, md5('42:' || CAST(sample_id AS VARCHAR)) AS h FROM featok)
""" + _QUOTAS + """,
sp AS (
  SELECT h.*, CASE WHEN row_number() OVER (PARTITION BY h.label ORDER BY h.h, h.sample_id) <= q.quota
                   THEN 'test' ELSE 'train' END AS split
  FROM hashed h JOIN q ON q.label = h.label
),
tr AS (SELECT * FROM sp WHERE split = 'train'),
st AS (SELECT
""" + ",\n".join(
    f"avg({f}) AS m_{i}, CASE WHEN min({f}) = max({f}) OR stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS s_{i}"
    for i, f in enumerate(_ALL_V1_NAMES.split(", "))
) + """
FROM tr)
SELECT sp.sample_id, sp.label, sp.split,
""" + ",\n".join(
    f"(sp.{f} - (SELECT m_{i} FROM st)) / (SELECT s_{i} FROM st) AS {f}" for i, f in enumerate(_ALL_V1_NAMES.split(", "))
) + """
FROM sp
"""


SAMPLE_COLUMNS = [f.name for f in SAMPLE_SCHEMA.fields]
