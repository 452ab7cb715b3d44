"""Command-line re-check of a saved model; the exit status is the verdict.

    python -m petalwise.plans.revalidate MODEL_PATH TABLES_DIR [MIN_ACCURACY] [MIN_MACRO_F1]

Scores the fixed holdout of the clean samples in ``TABLES_DIR`` with the saved
artifact (no refitting), prints the result row and exits 0 when the model
passes, 1 otherwise.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from petalwise.plans.inference import revalidate
from petalwise.plans.training import TrainConfig, load_inputs, prepare
from petalwise.operators.samples import KEY
from petalwise.sources.tables import MEASUREMENTS


def run(spark: SparkSession, model_path: str, tables_dir: str, min_accuracy: float = 0.85, min_macro_f1: float = 0.85) -> int:
    """Re-check and return the process exit status (0 passed, 1 failed)."""
    prepared = prepare(spark, load_inputs(spark, tables_dir), TrainConfig(split="holdout"))
    holdout = prepared.test().select(KEY, "label", *MEASUREMENTS)
    row = revalidate(spark, model_path, holdout, min_accuracy, min_macro_f1).first()
    print(row.asDict())
    return 0 if row["passed"] else 1


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName("petalwise-revalidate").getOrCreate()
    thresholds = [float(x) for x in argv[2:4]]
    return run(spark, argv[0], argv[1], *thresholds)


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
