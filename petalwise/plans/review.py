"""Judging stored model versions, and labels, by the scores that versions gave to samples.

A version is judged only on samples it had not seen: those without a row at or
before the commit version it was trained through. The first commit of each
sample is one small aggregate, joined to the scores by sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalwise.functions.classes import ClassMap, load_class_map, usable_probability
from petalwise.operators import metrics as M
from petalwise.operators.samples import KEY, LABEL, clean_samples
from petalwise.plans.evaluation import VERSION_KEYS, usable_scores
from petalwise.sources.tables import read_table

STAGING_ACCURACY, PRODUCTION_ACCURACY, MIN_MACRO_F1 = 0.85, 0.90, 0.85
TIE = 1e-9


def judged_scores(scores: DataFrame, versions: DataFrame, samples: DataFrame, classes: ClassMap) -> DataFrame:
    """Usable scores of the registered versions with ``unseen``; all are seen if the cut-off is unknown."""
    first = samples.groupBy(KEY).agg(F.min("table_version").alias("first_version"))
    unseen = F.coalesce(F.col("first_version") > F.col("trained_through"), F.col("trained_through").isNotNull())
    registered = versions.select(*VERSION_KEYS, "trained_through").distinct()
    return (
        usable_scores(scores, classes)
        .join(registered, VERSION_KEYS)
        .join(first, KEY, "left")
        .select(*VERSION_KEYS, KEY, LABEL, "prediction", F.array_max("probability").alias("confidence"), unseen.alias("unseen"))
    )


def review_promotions(scores: DataFrame, versions: DataFrame, samples: DataFrame, classes: ClassMap) -> DataFrame:
    """The stage each registered version may enter, with its quality on unseen samples."""
    counts = M.count_table(judged_scores(scores, versions, samples, classes), [*VERSION_KEYS, "unseen"])
    volume = counts.groupBy(*VERSION_KEYS).agg(F.sum("n").alias("n_scored"), F.sum(F.when(F.col("unseen"), F.col("n"))).alias("n_unseen"))
    quality = M.summary(M.per_class(counts.where("unseen"), VERSION_KEYS), VERSION_KEYS).select(*VERSION_KEYS, "accuracy", "macro_f1")
    sound = M.meets(F.col("macro_f1"), MIN_MACRO_F1)
    stage = (
        F.when(sound & M.meets(F.col("accuracy"), PRODUCTION_ACCURACY), "production")
        .when(sound & M.meets(F.col("accuracy"), STAGING_ACCURACY), "staging")
        .otherwise("dev")
    )
    return (
        versions.select(*VERSION_KEYS, "trained_through").distinct()
        .join(volume, VERSION_KEYS, "left")
        .join(quality, VERSION_KEYS, "left")
        .select(
            *VERSION_KEYS,
            "trained_through",
            F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
            F.coalesce("n_unseen", F.lit(0)).alias("n_unseen"),
            "accuracy",
            "macro_f1",
            stage.alias("stage"),
        )
    )


def compare_versions(scores: DataFrame, versions: DataFrame, samples: DataFrame, classes: ClassMap) -> DataFrame:
    """Every two registered versions on the samples that both scored and neither had seen.

    A version is right on a sample if all its scores of it are. Rows per sample
    are as many as versions, so the join grows with the scores, not their square.
    """
    right = F.min((F.col("prediction") == F.col(LABEL)).cast("long")).alias("right")
    judged = judged_scores(scores, versions, samples, classes).where("unseen").groupBy(KEY, *VERSION_KEYS).agg(right)
    a = judged.select(KEY, F.struct(*VERSION_KEYS).alias("a"), F.col("right").alias("right_a"))
    b = judged.select(KEY, F.struct(*VERSION_KEYS).alias("b"), F.col("right").alias("right_b"))
    pairs = a.join(b, KEY).where("a < b").groupBy("a", "b").agg(
        F.count("*").alias("n_samples"),
        F.avg("right_a").alias("accuracy_a"),
        F.avg("right_b").alias("accuracy_b"),
        F.count_if(F.col("right_a") > F.col("right_b")).alias("only_a_right"),
        F.count_if(F.col("right_a") < F.col("right_b")).alias("only_b_right"),
    )
    only_a, only_b = F.col("only_a_right"), F.col("only_b_right")
    named = [F.col(f"{side}.{key}").alias(f"{key}_{side}") for side in "ab" for key in VERSION_KEYS]
    return pairs.select(*named, *pairs.columns[2:], F.try_divide(only_b - only_a, F.sqrt(only_a + only_b)).alias("z"))


def contradicted_labels(scores: DataFrame, clean: DataFrame, classes: ClassMap) -> DataFrame:
    """Clean samples whose class is not among the likeliest by the mean probabilities of all their scores."""
    classes.require_contiguous()
    usable = scores.where(usable_probability(F.col("probability"), classes.k)).dropDuplicates()
    means = usable.groupBy(KEY).agg(
        F.count("*").alias("n_scores"), F.array(*[F.avg(F.col("probability")[i]) for i in range(classes.k)]).alias("means")
    )
    best = F.array_max("means")
    suggested = F.array_position(F.transform("means", lambda mean: mean >= best - TIE), F.lit(True)) - 1
    own = F.get("means", F.col(LABEL).cast("int"))
    return (
        clean.select(KEY, LABEL)
        .join(means, KEY)
        .where(own < best - TIE)
        .select(
            KEY,
            LABEL,
            classes.name_of(F.col(LABEL)).alias("label_name"),
            suggested.alias("suggested_label"),
            classes.name_of(suggested).alias("suggested_name"),
            "n_scores",
            own.alias("label_probability"),
            F.get("means", suggested.cast("int")).alias("suggested_probability"),
        )
    )


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, ClassMap]:
    scores, versions, samples, labels = (
        read_table(spark, tables_dir, name) for name in ("holdout_scores", "model_versions", "flower_samples", "class_labels")
    )
    return scores, versions, samples, load_class_map(labels)


def promotion_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages of the registered model versions."""
    return review_promotions(*_tables(spark, tables_dir))


def challenger_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise comparison of the registered model versions."""
    return compare_versions(*_tables(spark, tables_dir))


def label_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training samples whose stored class the model versions contradict."""
    scores, _, samples, classes = _tables(spark, tables_dir)
    return contradicted_labels(scores, clean_samples(samples, classes), classes)
