"""Clean training samples: current rows with a known class and usable values.

Cleaning is: current row of every sample (greatest commit version, exact
copies once, then latest arrival), kept only when its class code is in the
target map and every required value is neither null nor NaN. Rows that are
still tied after that are resolved by a fixed order over their values, so
every sample contributes exactly one row and reruns pick the same one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalwise.functions.classes import ClassMap
from petalwise.functions.features import CompiledGroup
from petalwise.sources.tables import MEASUREMENTS, not_missing, snapshot

LABEL = "label"
KEY = "sample_id"

# Order that settles rows still tied on version and arrival time.
_TIE_ORDER = (
    "species_encoded",
    "sepal_length",
    "sepal_width",
    "petal_length",
    "petal_width",
    "event_timestamp",
    "site_code",
    "species",
    "notes",
)


def one_per_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keep one row per key using a fixed order over the row's values.

    Runs after :func:`latest_rows`, whose output is already partitioned by the
    key, so this window adds no shuffle.
    """
    order = [F.col(c).asc_nulls_last() for c in _TIE_ORDER if c in df.columns]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_tie", F.row_number().over(w)).filter(F.col("_tie") == 1).drop("_tie")


def clean_samples(
    samples: DataFrame,
    classes: ClassMap,
    required: tuple[str, ...] = MEASUREMENTS,
    version: int | None = None,
    group: CompiledGroup | None = None,
    check_version: bool = True,
    keep_all_columns: bool = False,
) -> DataFrame:
    """Clean samples with ``label`` (the class code).

    ``required`` raw columns must be present (neither null nor NaN). With a
    compiled ``group`` its features are appended as columns and every one of
    them must be non-null as well.

    Only the key, version, arrival time, class code and the measurement and
    feature source columns are kept (before the shuffle on the key, so free
    text never crosses the network); ``keep_all_columns`` keeps every stored
    column instead. Rows that differ only in dropped columns give identical
    output, so pruning never changes a result.
    """
    if not keep_all_columns:
        needed = [KEY, "table_version", "ingested_at", "species_encoded", *MEASUREMENTS, *required]
        if group is not None:
            needed += list(group.source_columns)
        cols = list(dict.fromkeys(c for c in needed if c in samples.columns))
        samples = samples.select(*[F.col(f"`{c}`") for c in cols])
    current = snapshot(samples, version, check=check_version) if keep_all_columns else _latest(samples, version, check_version)
    keep: Column = classes.is_code(F.col("species_encoded"))
    for c in required:
        keep = keep & not_missing(F.col(c))
    out = current.filter(keep)
    if group is not None:
        out = out.select("*", *group.columns())
        for n in group.names:
            out = out.filter(F.col(n).isNotNull())
    out = one_per_key(out)
    return out.withColumn(LABEL, F.col("species_encoded").cast("long"))


def _latest(samples: DataFrame, version: int | None, check: bool) -> DataFrame:
    from petalwise.sources.tables import as_of, check_version as _check, latest_rows

    if version is None:
        return latest_rows(samples)
    if check:
        _check(samples, version)
    return latest_rows(as_of(samples, version))


def holdout_split(df: DataFrame, key: str = KEY, modulus: int = 5) -> DataFrame:
    """Fixed holdout: ``test`` when the key is a multiple of ``modulus``."""
    return df.withColumn(
        "split", F.when(F.pmod(F.col(key), F.lit(modulus)) == 0, F.lit("test")).otherwise(F.lit("train"))
    )


def judged_samples(
    samples: DataFrame,
    classes: ClassMap,
    group: CompiledGroup,
    required: tuple[str, ...],
    version: int | None = None,
) -> DataFrame:
    """The current row of every sample with the group's features, ``known`` (class) and ``clean``.

    Among tied current rows a clean one is preferred, so ``clean`` rows are
    those of :func:`clean_samples`. Everything a report on cleaning and a
    training table need comes from this one pass.
    """
    cols = dict.fromkeys([KEY, "table_version", "ingested_at", "species_encoded", *MEASUREMENTS, *required, *group.source_columns])
    current = _latest(samples.select(*[F.col(f"`{c}`") for c in cols if c in samples.columns]), version, False)
    known = F.coalesce(classes.is_code(F.col("species_encoded")), F.lit(False))
    usable = known
    for c in required:
        usable = usable & not_missing(F.col(c))
    for feature in group.columns():
        usable = usable & feature.isNotNull()
    rows = current.withColumn("known", known).withColumn("clean", usable)
    same = Window.partitionBy(KEY)
    order = [F.desc("clean"), *[F.col(c).asc_nulls_last() for c in _TIE_ORDER if c in cols]]
    return (
        rows.withColumn("known", F.max("known").over(same))
        .withColumn("_tie", F.row_number().over(same.orderBy(*order)))
        .where("_tie = 1")
        .select("*", *group.columns(), F.col("species_encoded").cast("long").alias(LABEL))
        .drop("_tie")
    )


@dataclass(frozen=True)
class CleaningCounts:
    rows_read: int
    rows_current: int
    dropped_unknown_label: int
    dropped_missing_value: int
    rows_clean: int


def cleaning_counts(
    samples: DataFrame,
    classes: ClassMap,
    required: tuple[str, ...] = MEASUREMENTS,
    version: int | None = None,
) -> CleaningCounts:
    """Rows read and samples dropped by each cleaning rule.

    Flags are aggregated per sample on the snapshot's own partitioning (no
    extra shuffle), then summed in one small global aggregate. A sample whose
    tied current rows differ counts as clean when any of them is.
    """
    stored = samples if version is None else samples.filter(F.col("table_version") <= int(version))
    rows_read = stored.count()
    cols = list(dict.fromkeys([KEY, "table_version", "ingested_at", "species_encoded", *required]))
    current = _latest(samples.select(*cols), version, False)
    code_ok = F.coalesce(classes.is_code(F.col("species_encoded")), F.lit(False))
    values_ok = F.lit(True)
    for c in required:
        values_ok = values_ok & not_missing(F.col(c))
    per_sample = current.groupBy(KEY).agg(
        F.max((code_ok & values_ok).cast("int")).alias("clean"),
        F.max(code_ok.cast("int")).alias("code_ok"),
    )
    r = per_sample.agg(
        F.count(F.lit(1)).alias("current"),
        F.sum(1 - F.col("code_ok")).alias("bad_code"),
        F.sum(F.col("code_ok") - F.col("clean")).alias("missing"),
        F.sum("clean").alias("clean"),
    ).first()
    return CleaningCounts(
        int(rows_read), int(r["current"]), int(r["bad_code"] or 0), int(r["missing"] or 0), int(r["clean"] or 0)
    )
