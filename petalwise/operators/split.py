"""Exact, seeded train/test splits and stratified folds.

Membership depends only on the seed and the row key: each row gets
``h = md5(seed || ':' || key)``, and within a class the rows with the
smallest ``(h, key)`` are chosen. Partitioning, file order and cluster size
never change the result, and the sizes are exact (``randomSplit`` and
``sampleBy`` only give expected sizes).

Selecting the ``q`` smallest rows of a class does not need a global sort.
:func:`select_lowest` finds, per class, the one row at which to cut: counts per
(class, hash prefix) narrow the cut down to a bucket of about one row in 16
million, and only that bucket is ranked. Membership is then a plain comparison
with the cut. The count tables have at most 2^18 rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH = "_h"
DIGITS_PER_LEVEL = 3
PREFIX_DIGITS = 6
MAX_GROUPS = 10_000
MAX_OFFSET_ROWS = 1 << 18


def seeded_hash(key: Column, seed: int) -> Column:
    """Hex md5 of ``seed:key``: uniform, reproducible, engine-independent."""
    return F.md5(F.concat(F.lit(str(int(seed))), F.lit(":"), key.cast("string")))


def holdout_size(n: int, test_size: float) -> int:
    """``ceil(test_size * n)`` computed in doubles."""
    if not 0.0 < float(test_size) < 1.0:
        raise ValueError("test_size must lie strictly between 0 and 1")
    return int(math.ceil(float(test_size) * float(n)))


def stratified_quotas(class_counts: Mapping[int, int], test_size: float) -> dict[int, int]:
    """Exact test rows per class.

    With ``t = ceil(test_size * n)``, class ``c`` gets ``floor(n_c * t / n)``
    and the remaining rows go one each to the largest remainders, ties to the
    lower class code.
    """
    n = sum(class_counts.values())
    t = holdout_size(n, test_size)
    quota = {c: m * t // n for c, m in class_counts.items()}
    left = t - sum(quota.values())
    for c in sorted(class_counts, key=lambda c: (-(class_counts[c] * t % n), c))[:left]:
        quota[c] += 1
    return quota


def _counts(df: DataFrame, group_col: str) -> dict:
    rows = df.groupBy(group_col).count().limit(MAX_GROUPS + 1).collect()
    if len(rows) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} classes")
    return {r[0]: int(r[1]) for r in rows}


def select_lowest(df: DataFrame, group_col: str, quotas: Mapping, counts: Mapping, key: str, flag: str) -> DataFrame:
    """Flag, per group, the ``quotas[g]`` rows with the smallest ``(_h, key)``.

    ``df`` must carry the hash column ``_h``; it is scanned once per
    refinement of the prefix, once for the cut and once for the result.
    """

    def lookup(values: Mapping, cast: str) -> Column:
        if not values:
            return F.lit(None).cast(cast)
        pairs = [F.lit(x) for item in values.items() for x in item]
        return F.try_element_at(F.create_map(*pairs), F.col(group_col)).cast(cast)

    wanted = {g: int(quotas.get(g, 0)) for g in counts}
    left = {g: q for g, q in wanted.items() if 0 < q < counts[g]}
    prefix = {g: "" for g in left}
    length = 0
    while left and length < PREFIX_DIGITS:
        # Collected count rows = groups x 16^step, bounded by MAX_OFFSET_ROWS.
        step = next((d for d in (DIGITS_PER_LEVEL, 2, 1) if len(left) * 16**d <= MAX_OFFSET_ROWS), 1)
        rows = (
            df.filter(F.substring(HASH, 1, length) == lookup(prefix, "string"))
            .groupBy(F.col(group_col).alias("g"), F.substring(HASH, length + 1, step).alias("d"))
            .count()
            .collect()
        )
        for r in sorted(rows, key=lambda r: r["d"]):
            g = r["g"]
            if len(prefix[g]) > length:
                continue
            if r["count"] >= left[g]:
                prefix[g] += r["d"]
            else:
                left[g] -= r["count"]
        length += step
    w = Window.partitionBy(group_col).orderBy(F.col(HASH), F.col(key))
    cuts = (
        df.filter(F.substring(HASH, 1, length) == lookup(prefix, "string"))
        .select(group_col, HASH, key)
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == lookup(left, "long"))
        .collect()
        if left
        else []
    )
    cut_hash = lookup({r[group_col]: r[HASH] for r in cuts}, "string")
    cut_key = lookup({r[group_col]: r[key] for r in cuts}, df.schema[key].dataType.simpleString())
    whole = lookup({g: q > 0 for g, q in wanted.items() if g not in left}, "boolean")
    below = (F.col(HASH) < cut_hash) | ((F.col(HASH) == cut_hash) & (F.col(key) <= cut_key))
    return df.withColumn(flag, F.coalesce(whole, below))


def split_stratified(
    df: DataFrame,
    test_size: float = 0.2,
    seed: int = 42,
    label: str = "label",
    key: str = "sample_id",
    min_per_class: int = 2,
) -> DataFrame:
    """Add ``split`` ('train'/'test') with exact per-class test counts.

    A class with fewer than ``min_per_class`` rows is an error, as a
    stratified split cannot place it on both sides.
    """
    counts = _counts(df, label)
    small = sorted(c for c, m in counts.items() if m < min_per_class)
    if small:
        raise ValueError(f"classes {small} have fewer than {min_per_class} rows; cannot stratify")
    quotas = stratified_quotas(counts, test_size)
    hashed = df.withColumn(HASH, seeded_hash(F.col(key), seed))
    out = select_lowest(hashed, label, quotas, counts, key, "_is_test")
    return out.withColumn("split", F.when(F.col("_is_test"), "test").otherwise("train")).drop("_is_test", HASH)


def split_random(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "sample_id") -> DataFrame:
    """Add ``split`` with exactly ``ceil(test_size * n)`` seeded test rows."""
    n = df.count()
    quota = {0: holdout_size(n, test_size)}
    hashed = df.withColumn(HASH, seeded_hash(F.col(key), seed)).withColumn("_all", F.lit(0))
    out = select_lowest(hashed, "_all", quota, {0: n}, key, "_is_test")
    return out.withColumn("split", F.when(F.col("_is_test"), "test").otherwise("train")).drop(
        "_is_test", HASH, "_all"
    )


def kfold_stratified(
    df: DataFrame, k: int = 5, seed: int = 42, label: str = "label", key: str = "sample_id"
) -> DataFrame:
    """Add ``fold`` in ``0 .. k-1`` keeping class proportions and even sizes.

    Rows are ranked within their class by ``(_h, key)``; classes are laid end
    to end in code order and dealt round-robin, so per-class fold counts and
    total fold sizes each differ by at most one. The rank is computed per
    (class, hash bucket) window plus a broadcast offset table of at most
    2^18 rows (``classes x 16^digits``), so no task holds a whole class.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    counts = _counts(df, label)
    small = sorted(c for c, m in counts.items() if m < k)
    if small:
        raise ValueError(f"classes {small} have fewer than {k} rows; cannot make {k} folds")
    # Offset table rows = classes x 16^digits, kept at most 2^18 so that the
    # broadcast below has a proven size bound whatever the class count.
    digits = next((d for d in (3, 2, 1) if len(counts) * 16**d <= MAX_OFFSET_ROWS), 0)
    if digits == 0:
        raise ValueError(f"too many classes ({len(counts)}) for stratified folds")
    hashed = df.withColumn(HASH, seeded_hash(F.col(key), seed)).withColumn(
        "_bucket", F.substring(F.col(HASH), 1, digits)
    )
    bucket_counts = hashed.groupBy(label, "_bucket").count()
    w_cum = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_counts.withColumn("_offset", F.coalesce(F.sum("count").over(w_cum), F.lit(0))).drop("count")
    class_offset: dict = {}
    running = 0
    for c in sorted(counts):
        class_offset[c] = running
        running += counts[c]
    pairs = []
    for c, o in class_offset.items():
        pairs += [F.lit(c), F.lit(o).cast("long")]
    w = Window.partitionBy(label, "_bucket").orderBy(F.col(HASH), F.col(key))
    ranked = (
        hashed.join(F.broadcast(offsets), [label, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.row_number().over(w))
        .withColumn(
            "fold",
            F.pmod(F.try_element_at(F.create_map(*pairs), F.col(label)) + F.col("_rank") - 1, F.lit(k)).cast("long"),
        )
    )
    return ranked.drop(HASH, "_bucket", "_offset", "_rank")
