"""Training on any catalog table whose columns are declared instead of built in."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalwise.functions.classes import ClassMap
from petalwise.functions.features import CompiledGroup, raw_sql
from petalwise.operators.samples import KEY, LABEL, CleaningCounts
from petalwise.plans.training import TrainConfig, split_samples, train_prepared
from petalwise.session import scratch_folder
from petalwise.sources.tables import read_catalog_table

RESERVED = {KEY, LABEL, "split", "fold"}


@dataclass(frozen=True)
class TableSpec:
    """What a catalog table holds: its key, target, classes and numeric features.

    With a ``version`` or ``arrival`` column only the latest row of each key is
    used; without, every row is and the key must be unique.
    """

    name: str
    key: str
    target: str
    classes: ClassMap
    features: tuple[str, ...]
    version: str | None = None
    arrival: str | None = None

    def columns(self) -> list[str]:
        return [c for c in (self.key, self.target, *self.features, self.version, self.arrival) if c is not None]

    def group(self) -> CompiledGroup:
        names = tuple(f"{c}_value" if c in RESERVED else c for c in self.features)
        return CompiledGroup(self.name, 1, names, tuple(raw_sql(c) for c in self.features), self.features)


def current_rows(table: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows to train on, under the names that training uses."""
    order = [F.col(f"`{c}`").desc_nulls_last() for c in (spec.version, spec.arrival) if c is not None]
    if order:
        # Copies are removed first, and differing rows of equal rank are settled by their values.
        table = table.select(*[F.col(f"`{c}`") for c in spec.columns()]).dropDuplicates()
        settled = [F.col(f"`{c}`").asc_nulls_last() for c in (spec.target, *spec.features)]
        latest = Window.partitionBy(f"`{spec.key}`").orderBy(*order, *settled)
        table = table.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1")
    return table.select(
        F.col(f"`{spec.key}`").alias(KEY), F.col(f"`{spec.target}`").cast("long").alias(LABEL), *spec.group().columns()
    )


def train_on_catalog_table(spark: SparkSession, spec: TableSpec, cfg: TrainConfig, output_dir: str) -> DataFrame:
    """Train, evaluate, gate and save as the training job does; one result row.

    An unknown table or column fails the job. The declared columns and classes
    are recorded with the saved model.
    """
    table = read_catalog_table(spark, spec.name)
    missing = [c for c in spec.columns() if c not in table.columns]
    if missing:
        raise ValueError(f"{spec.name} has no column {', '.join(missing)}")
    cfg.record = {"table": asdict(spec), **(cfg.record or {})}
    with scratch_folder(spark, "training") as folder:
        rows = current_rows(table, spec)
        known = F.coalesce(spec.classes.is_code(F.col(LABEL)), F.lit(False))
        usable = known
        for name in spec.group().names:
            usable = usable & F.col(f"`{name}`").isNotNull()
        counted = rows.agg(F.count("*"), F.count_if(~known), F.count_if(known & ~usable), F.count_if(usable)).first()
        prepared = split_samples(spark, rows.where(usable), spec.group(), spec.classes, cfg, folder)
        result = train_prepared(spark, prepared, CleaningCounts(table.count(), *counted), cfg, output_dir)
    return result.select(
        F.lit(spec.name).alias("source"), "status", "rows_read", "rows_clean", "rows_train", "rows_test", "n_features",
        "val_accuracy", "val_macro_f1", "passed",
    )
