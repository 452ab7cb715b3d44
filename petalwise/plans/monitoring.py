"""Comparing the requests of a deployed model with the data it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalwise.functions.classes import load_class_map
from petalwise.operators.samples import clean_samples
from petalwise.plans.training import materialize
from petalwise.sources.tables import MEASUREMENTS, read_table


def _by_feature(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per measurement: ``feature`` and ``value``, with null for a missing value."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in MEASUREMENTS]
    return rows.select(*keys, F.inline(F.array(*pairs)))


def largest_distances(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``feature`` and ``ks``, the largest distance between two distributions.

    ``counts`` has ``feature``, ``value`` and ``n`` and says with the ``keys``
    whose values they are; null keys mark the distribution that all others are
    compared with. Values are dealt over partitions by range; a running total is
    the total of the ranges before plus that within the range, so no task sorts
    all values. Between two values of a group its share does not change, so the
    distance is largest at one of them or just before it.
    """
    session = counts.sparkSession
    ranged = counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id())
    ranged = materialize(session, ranged, "value_ranges")
    common = F.when(F.coalesce(*keys).isNull(), F.col("n")).otherwise(0)
    ranged = ranged.withColumn("common", common)

    def before(*group: str) -> Window:
        return Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)

    # A few rows per range: the totals of the ranges before it.
    totals = ranged.groupBy("range", "feature", *keys).agg(F.sum("n").alias("total"), F.sum("common").alias("common_total"))
    own = totals.select(
        "range", "feature", *keys,
        F.coalesce(F.sum("total").over(before("feature", *keys)), F.lit(0)).alias("own_before"),
        F.sum("total").over(Window.partitionBy("feature", *keys)).alias("own_all"),
    )
    shared = totals.groupBy("range", "feature").agg(F.sum("common_total").alias("total"))
    shared = shared.select(
        "range", "feature",
        F.coalesce(F.sum("total").over(before("feature")), F.lit(0)).alias("common_before"),
        F.sum("total").over(Window.partitionBy("feature")).alias("common_all"),
    )
    up_to = Window.partitionBy("range", "feature").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own_up_to = Window.partitionBy("range", "feature", *keys).orderBy("value")
    running = ranged.select(
        "range", "feature", *keys, "n",
        F.sum("n").over(own_up_to).alias("own"),
        F.sum("common").over(up_to).alias("reached"),
        F.sum("common").over(Window.partitionBy("range", "feature", "value")).alias("here"),
    ).where(F.coalesce(*keys).isNotNull())
    placed = running.join(own.where(F.coalesce(*keys).isNotNull()), ["range", "feature", *keys]).join(shared, ["range", "feature"])
    own_share, common_share = F.col("own") + F.col("own_before"), F.col("reached") + F.col("common_before")
    at = F.abs(F.try_divide(own_share, "own_all") - F.try_divide(common_share, "common_all"))
    ahead = F.abs(F.try_divide(own_share - F.col("n"), "own_all") - F.try_divide(common_share - F.col("here"), "common_all"))
    return placed.groupBy(*keys, "feature").agg(F.max(F.greatest(at, ahead)).alias("ks"))


def compare_months(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Volume, missing share, shift of the mean and distance to the training values, by month and measurement.

    A request counts once for each distinct value, so redeliveries carry no weight.
    """
    session = requests.sparkSession
    utc = F.to_utc_timestamp("received_at", F.current_timezone())
    monthly = requests.select(F.date_format(utc, "yyyy-MM").alias("month"), "request_id", *MEASUREMENTS)
    asked = _by_feature(monthly, ["month", "request_id"]).distinct().groupBy("month", "feature", "value").agg(F.count("*").alias("n"))
    known = _by_feature(training, []).groupBy("feature", "value").agg(F.count("*").alias("n"))
    counts = asked.unionByName(known.withColumn("month", F.lit(None).cast("string")))
    counts = materialize(session, counts, "value_counts")
    present = counts.where("value is not null")

    months = counts.where("month is not null").groupBy("month", "feature").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_values"),
        F.sum("n").alias("pairs"),
        F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("mean"),
    )
    reference = present.where("month is null")
    centre = reference.groupBy("feature").agg(
        F.sum("n").alias("n_known"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("centre"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    squares = F.sum(F.col("n") * F.pow(F.col("value") - F.col("centre"), F.lit(2)))
    spread = (
        reference.join(centre, "feature")
        .groupBy("feature", "centre")
        .agg(F.when(F.first("low") < F.first("high"), F.sqrt(squares / F.first("n_known"))).alias("deviation"))
    )
    return (
        months.join(spread, "feature", "left")
        .join(largest_distances(present, ["month"]), ["month", "feature"], "left")
        .select(
            "month",
            "feature",
            "n_values",
            (1 - F.col("n_values") / F.col("pairs")).alias("missing_share"),
            ((F.col("mean") - F.col("centre")) / F.col("deviation")).alias("mean_shift"),
            "ks",
        )
    )


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's scoring requests compared with all clean training samples."""
    classes = load_class_map(read_table(spark, tables_dir, "class_labels"))
    training = clean_samples(read_table(spark, tables_dir, "flower_samples"), classes)
    return compare_months(read_table(spark, tables_dir, "score_requests"), training)
