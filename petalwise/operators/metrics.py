"""Classification metrics, all derived from one count table.

``count_table`` groups labelled predictions by ``(keys..., label,
prediction)``; with partial aggregation on every partition the shuffle
carries at most ``groups x K^2`` rows whatever the input size, and every
other metric is computed from that small table:

* per class (over the union of true and predicted codes of a group):
  support, predicted count, true positives, precision ``tp / predicted``,
  recall ``tp / support`` and ``F1 = 2 tp / (support + predicted)``, with a
  zero denominator giving 0;
* per group: accuracy, macro precision/recall/F1 (plain means of the class
  values, so macro F1 is the mean of F1s), support-weighted F1;
* the dense confusion matrix, zero cells included, and the classification
  report with its accuracy / macro / weighted summary rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalwise.functions.classes import ClassMap


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def count_table(df: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(keys..., label, prediction, n)``: the only pass over the rows."""
    return df.groupBy(*keys, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def per_class(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per-class support, predicted count, tp, precision, recall and F1.

    Each count row contributes to its true class and to its predicted class;
    one aggregate over those contributions yields the union of both class
    sets, with no join.
    """
    contrib = counts.select(
        *keys,
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("cls"),
                    F.col("n").alias("s"),
                    F.lit(0).cast("long").alias("p"),
                    F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("t"),
                ),
                F.struct(
                    F.col("prediction").alias("cls"),
                    F.lit(0).cast("long").alias("s"),
                    F.col("n").alias("p"),
                    F.lit(0).cast("long").alias("t"),
                ),
            )
        ).alias("c"),
    )
    agg = contrib.groupBy(*keys, F.col("c.cls").alias("label")).agg(
        F.sum("c.s").cast("long").alias("support"),
        F.sum("c.p").cast("long").alias("n_predicted"),
        F.sum("c.t").cast("long").alias("tp"),
    )
    return agg.select(
        *keys,
        "label",
        "support",
        "n_predicted",
        "tp",
        _ratio(F.col("tp"), F.col("n_predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("support") + F.col("n_predicted")).alias("f1"),
    )


def summary(per: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy, macro and weighted scores per group from per-class rows."""
    return per.groupBy(*keys).agg(
        F.sum("support").cast("long").alias("n_rows"),
        F.sum("tp").cast("long").alias("n_correct"),
        F.count(F.lit(1)).cast("long").alias("n_classes"),
        _ratio(F.sum("tp"), F.sum("support")).alias("accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"),
        _ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("weighted_precision"),
        _ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("weighted_recall"),
    )


def confusion_matrix(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Dense matrix per group over its class set, zero cells included.

    The class set of a group is at most the number of class codes, so the
    grid per group is bounded by the target map, not by the data.
    """
    classes = per_class(counts, keys).groupBy(*keys).agg(F.collect_set("label").alias("_cls"))
    grid = classes.select(*keys, F.explode("_cls").alias("true_label"), "_cls").select(
        *keys, "true_label", F.explode("_cls").alias("predicted_label")
    )
    cells = counts.select(
        *keys, F.col("label").alias("true_label"), F.col("prediction").alias("predicted_label"), "n"
    )
    return grid.join(cells, [*keys, "true_label", "predicted_label"], "left").select(
        *keys, "true_label", "predicted_label", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def classification_report(per: DataFrame, keys: list[str], classes: ClassMap) -> DataFrame:
    """One row per class (named by code), then accuracy, macro and weighted rows."""
    summ = summary(per, keys)
    rows = per.select(
        *keys,
        classes.name_of(F.col("label")).alias("row_label"),
        "precision",
        "recall",
        "f1",
        F.col("support").cast("long").alias("support"),
    )
    acc = summ.select(
        *keys,
        F.lit("accuracy").alias("row_label"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.col("accuracy").alias("f1"),
        F.col("n_rows").alias("support"),
    )
    macro = summ.select(
        *keys,
        F.lit("macro avg").alias("row_label"),
        F.col("macro_precision").alias("precision"),
        F.col("macro_recall").alias("recall"),
        F.col("macro_f1").alias("f1"),
        F.col("n_rows").alias("support"),
    )
    weighted = summ.select(
        *keys,
        F.lit("weighted avg").alias("row_label"),
        F.col("weighted_precision").alias("precision"),
        F.col("weighted_recall").alias("recall"),
        F.col("weighted_f1").alias("f1"),
        F.col("n_rows").alias("support"),
    )
    return rows.unionByName(acc).unionByName(macro).unionByName(weighted)


def meets(value: Column, threshold: float) -> Column:
    """``value >= threshold``, false for null or NaN (Spark orders NaN highest)."""
    return F.coalesce(value.isNotNull() & ~F.isnan(value) & (value >= F.lit(float(threshold))), F.lit(False))


def gate(
    summ: DataFrame, keys: list[str], min_accuracy: float = 0.85, min_macro_f1: float = 0.85, report_rows: bool = False
) -> DataFrame:
    """Quality gate per group: checks, verdict and one message per failure.

    A threshold of 0 is applied as 0; a group without rows has null metrics and
    fails both. With ``report_rows`` the lack of rows has a message of its own.
    """
    has_rows = F.coalesce(F.col("n_rows"), F.lit(0)) > 0
    acc_ok = meets(F.col("accuracy"), min_accuracy)
    f1_ok = meets(F.col("macro_f1"), min_macro_f1)
    errors = F.filter(
        F.array(
            F.when(~has_rows, F.lit("no usable rows")) if report_rows else F.lit(None).cast("string"),
            F.when(
                ~acc_ok,
                F.concat(
                    F.lit("accuracy "),
                    F.coalesce(F.format_number(F.col("accuracy"), 6), F.lit("null")),
                    F.lit(f" is below {min_accuracy}"),
                ),
            ),
            F.when(
                ~f1_ok,
                F.concat(
                    F.lit("macro F1 "),
                    F.coalesce(F.format_number(F.col("macro_f1"), 6), F.lit("null")),
                    F.lit(f" is below {min_macro_f1}"),
                ),
            ),
        ),
        lambda x: x.isNotNull(),
    )
    return summ.select(
        *keys,
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        "accuracy",
        "macro_f1",
        has_rows.alias("has_rows"),
        acc_ok.alias("accuracy_ok"),
        f1_ok.alias("f1_ok"),
        (has_rows & acc_ok & f1_ok).alias("passed"),
        errors.alias("errors"),
    )


def split_metrics(scored: DataFrame, classes: ClassMap, split_col: str = "split") -> DataFrame:
    """Training-run metrics by split as ``(metric, value)`` rows.

    Prefix ``train_`` for training rows and ``val_`` for holdout rows:
    accuracy, macro F1 / precision / recall, weighted F1 and ``f1_<class>``
    for every class of the target map (0 when the class is absent).
    """
    return split_count_metrics(count_table(scored, [split_col]), classes, split_col)


def split_count_metrics(counts: DataFrame, classes: ClassMap, split_col: str = "split") -> DataFrame:
    """:func:`split_metrics` from a count table that has the split among its keys."""
    prefix = F.when(F.col(split_col) == "test", F.lit("val_")).otherwise(F.lit("train_"))
    counts = counts.withColumn("_prefix", prefix)
    per = per_class(counts, ["_prefix"])
    summ = summary(per, ["_prefix"])
    overall = summ.select(
        "_prefix",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("m"), F.col(m).alias("v"))
                    for m in ("accuracy", "macro_f1", "macro_precision", "macro_recall", "weighted_f1")
                ]
            )
        ).alias("x"),
    ).select(F.concat("_prefix", "x.m").alias("metric"), F.col("x.v").alias("value"))
    class_grid = summ.select(
        "_prefix",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).cast("long").alias("label"), F.lit(f"f1_{n}").alias("name"))
                    for c, n in zip(classes.codes, classes.names)
                ]
            )
        ).alias("x"),
    ).select("_prefix", "x.label", "x.name")
    f1s = class_grid.join(per.select("_prefix", "label", "f1"), ["_prefix", "label"], "left").select(
        F.concat("_prefix", "name").alias("metric"), F.coalesce(F.col("f1"), F.lit(0.0)).alias("value")
    )
    return overall.unionByName(f1s)
