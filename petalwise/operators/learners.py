"""Distributed learners: random forest, logistic regression, boosted trees.

Default settings are a forest of 100 trees of depth 5, an L2 multinomial
logistic regression (MLlib's) whose objective is
``C * sum(w * log-loss) + 0.5 * ||B||^2`` and boosting with 100 rounds of
depth-3 trees at learning rate 0.1.

Multiclass boosting grows one series of trees per class (class against the
rest) and normalises their positive-class probabilities;
:class:`ClassProbabilities` does that inside the saved pipeline. This is
one-vs-rest boosting, an approximation of softmax boosting: probabilities are
calibrated per class, then normalised.

Balanced class weights are ``n / (K * n_class)`` over the training rows.

Trees only ever compare a row's features with the edges of at most ``BINS``
bins. :func:`bin_rows` therefore counts the training rows by class and bins
once, and trees are grown on those counts as weights: every row takes part
with its full weight, while memory and the time of every pass follow the
number of different rows. The bin edges are saved as a stage of the model.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field
from threading import BoundedSemaphore

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalwise.operators.trees import grow_boosted, grow_forest, pack, tree_model

LEARNERS = ("random_forest", "logistic_regression", "gradient_boosting")
# Folds and learners may all be fitted from threads; no more than this many fits run at once.
CONCURRENT_FITS = 8
_FITTING = BoundedSemaphore(CONCURRENT_FITS)
FEATURES_VEC = "_features"
WEIGHT = "_weight"
PROBA = "_proba"

BINS = 32
BINNED_VEC = "_binned"
# Blocks that equal rows are dealt to. One will do, as a forest draws single rows from a block's count.
BLOCKS = 1
# Counted rows in one task, at least (if there are so many) and at most.
FOREST_TASK_ROWS = (4_000, 200_000)
BOOSTING_TASK_ROWS = (50_000, 200_000)

DEFAULTS = {
    "random_forest": {"n_estimators": 100, "max_depth": 5, "min_samples_leaf": 1, "class_weight": "balanced", "random_state": 42},
    "logistic_regression": {"C": 1.0, "max_iter": 1000, "class_weight": "balanced", "tol": 1e-10},
    "gradient_boosting": {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.1, "random_state": 42},
}


class ClassProbabilities(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Turns model probability vectors into one ``array<double>`` per row.

    ``mode='direct'`` copies a multiclass probability vector. ``mode='scores'``
    takes an array with a score for every class (0 for one without training
    rows) and divides it by its sum.
    """

    inputCols = Param(Params._dummy(), "inputCols", "column of a probability vector or of scores", TypeConverters.toListString)
    mode = Param(Params._dummy(), "mode", "direct or scores", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, mode="direct", outputCol=PROBA):
        super().__init__()
        self._setDefault(mode="direct", outputCol=PROBA)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        out = self.getOrDefault(self.outputCol)
        if self.getOrDefault(self.mode) == "direct":
            return dataset.withColumn(out, vector_to_array(F.col(cols[0])))
        total = F.aggregate(cols[0], F.lit(0.0), lambda total, score: total + score)
        return dataset.withColumn(out, F.transform(cols[0], lambda score: F.try_divide(score, total)))


def class_counts(train: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class present in ``train`` (one small aggregate)."""
    return {int(r[0]): int(r[1]) for r in train.groupBy(label).count().collect()}


def balanced_weights(
    train: DataFrame, label: str = "label", counts: dict[int, int] | None = None
) -> tuple[DataFrame, dict[int, float]]:
    """Weights ``n / (K * n_class)`` for the classes present in ``train``."""
    weights = class_weights(class_counts(train, label) if counts is None else counts)
    return weights_column(train, weights, label), weights


def class_weights(counts: dict[int, int]) -> dict[int, float]:
    n = sum(counts.values())
    return {c: n / (len(counts) * m) for c, m in counts.items()}


def weights_column(df: DataFrame, weights: dict[int, float], label: str = "label") -> DataFrame:
    pairs = []
    for c, w in weights.items():
        pairs += [F.lit(c).cast("long"), F.lit(float(w))]
    return df.withColumn(WEIGHT, F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(label).cast("long")), F.lit(1.0)))


def with_class_count(df: DataFrame, k: int, label: str = "label") -> DataFrame:
    """Double label carrying nominal metadata, so every model has ``k`` classes."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(k), "name": "_label"}}
    return df.withColumn("_label", F.col(label).cast("double").alias("_label", metadata=meta))


@dataclass
class BinnedRows:
    """Training rows counted by class and feature bins.

    ``rows`` holds ``label``, the columns ``bins`` and the count ``n``. It is
    kept in memory until :meth:`release`. ``stages`` give any scaled row its bins.
    """

    rows: DataFrame
    bins: list[str]
    stages: list

    def counts(self) -> dict[int, int]:
        return {int(r[0]): int(r[1]) for r in self.rows.groupBy("label").agg(F.sum("n")).collect()}

    def weighted(self, k: int, weights: dict[int, float], blocks: int, task_rows: tuple[int, int]) -> DataFrame:
        """Feature vectors of bins with their weight, a row for every block, in an order that reruns repeat."""
        parts = F.least("n", F.lit(blocks))
        size = self.rows.agg(F.sum(parts)).first()[0] or 0
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        tasks = max(1, min(size // task_rows[0], cores), -(-size // task_rows[1]))
        rows = (
            self.rows.withColumn("_part", F.explode(F.sequence(F.lit(1).cast("long"), parts)))
            .repartition(tasks, "label", *self.bins)
            .sortWithinPartitions("label", *self.bins, "_part")
        )
        rows = weights_column(rows, weights) if weights else rows.withColumn(WEIGHT, F.lit(1.0))
        rows = with_class_count(rows.withColumn(WEIGHT, F.col(WEIGHT) * F.col("n") / parts), k)
        return self.stages[-1].transform(rows).select("label", "_label", WEIGHT, BINNED_VEC)

    def release(self) -> None:
        self.rows.unpersist()


def bin_rows(train: DataFrame, columns: list[str], label: str = "label") -> BinnedRows:
    """Count ``train`` by class and by quantile bins of its (scaled) feature ``columns``."""
    bins = [f"_bin_{i}" for i in range(len(columns))]
    edges = QuantileDiscretizer(inputCols=columns, outputCols=bins, numBuckets=BINS, relativeError=0.001).fit(train)
    numbers = [F.col(b).cast("int").alias(b) for b in bins]
    rows = edges.transform(train).groupBy(F.col(label).alias("label"), *numbers).agg(F.count("*").alias("n"))
    return BinnedRows(rows.persist(), bins, [edges, VectorAssembler(inputCols=bins, outputCol=BINNED_VEC)])


@dataclass
class FittedLearner:
    """Fitted stages plus the probability stage that follows them."""

    learner: str
    stages: list
    proba: ClassProbabilities
    info: dict = field(default_factory=dict)


def _params(learner: str, overrides: dict | None) -> dict:
    """Defaults updated with ``overrides``; unknown names are dropped with a warning."""
    if learner not in LEARNERS:
        raise ValueError(f"unknown learner {learner!r}; choose one of {LEARNERS}")
    p = dict(DEFAULTS[learner])
    accepted = set(p) | {"class_weight", "random_state", "min_samples_split"}
    given = dict(overrides or {})
    unknown = sorted(set(given) - accepted)
    if unknown:
        warnings.warn(f"ignoring hyperparameters {unknown} that {learner} does not take", stacklevel=3)
    split = given.pop("min_samples_split", 2)
    if split != 2:
        warnings.warn("min_samples_split has no MLlib equivalent and is ignored", stacklevel=3)
    p.update({k: v for k, v in given.items() if k in accepted})
    return p


def _depth(d) -> int:
    """Tree depth; None means as deep as MLlib can grow, which is 30."""
    if d is not None and int(d) > 30:
        raise ValueError(f"max_depth {d} is above the 30 levels that MLlib supports")
    return 30 if d is None else int(d)


def fit_learner(
    learner: str,
    train: DataFrame,
    class_codes: tuple[int, ...],
    params: dict | None = None,
    label: str = "label",
    columns: list[str] | None = None,
    binned: BinnedRows | None = None,
) -> FittedLearner:
    """Fit one learner on ``train``.

    Logistic regression needs ``_features`` and ``label``; the trees need
    ``label`` and the scaled feature ``columns``, or what :func:`bin_rows` made of them.
    """
    p = _params(learner, params)
    if learner == "logistic_regression":
        return _fit_regression(train, class_codes, p, label)
    depth = _depth(p["max_depth"])
    own = bin_rows(train, columns, label) if binned is None else None
    binned = binned or own
    try:
        counts = binned.counts()
        weights = class_weights(counts) if p.get("class_weight") == "balanced" else {}
        by_class = [weights.get(c, 1.0) for c in class_codes]
        boosted = learner == "gradient_boosting"
        task_rows = BOOSTING_TASK_ROWS if boosted else FOREST_TASK_ROWS
        packed = pack(binned.weighted(len(class_codes), {}, BLOCKS, task_rows), BINNED_VEC, WEIGHT, class_codes)
        seed, size = int(p.get("random_state", 42)), int(p["n_estimators"])
        with _FITTING:
            if boosted:
                present = [k for k, c in enumerate(class_codes) if c in counts]
                trees = grow_boosted(packed, BINS, by_class, present, size, depth, float(p["learning_rate"]))
            else:
                trees = grow_forest(packed, len(binned.bins), BINS, by_class, size, depth, int(p["min_samples_leaf"]), seed)
        packed.unpersist()
    finally:
        if own is not None:
            own.release()
    model = tree_model(trees, binned.bins, "_scores", len(class_codes), boosted)
    return FittedLearner(learner, [binned.stages[0], model], ClassProbabilities(inputCols=["_scores"], mode="scores"), {"weights": weights})


def _fit_regression(train: DataFrame, class_codes: tuple[int, ...], p: dict, label: str) -> FittedLearner:
    data = with_class_count(train, len(class_codes), label)
    weighted = p.get("class_weight") == "balanced"
    weights: dict[int, float] = {}
    counts = class_counts(data, label)
    if weighted:
        data, weights = balanced_weights(data, label, counts)
    # Balanced weights sum to the row count: sum_c n_c * n / (K * n_c) = n.
    total_weight = float(sum(counts.values()))
    est = LogisticRegression(
        featuresCol=FEATURES_VEC,
        labelCol="_label",
        family="multinomial",
        regParam=1.0 / (float(p["C"]) * total_weight),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=int(p["max_iter"]),
        tol=float(p.get("tol", 1e-10)),
        probabilityCol="_prob_vec",
        rawPredictionCol="_raw",
        predictionCol="_pred",
    )
    if weighted:
        est.setWeightCol(WEIGHT)
    with _FITTING:
        model = est.fit(data)
    proba = ClassProbabilities(inputCols=["_prob_vec"], mode="direct")
    return FittedLearner("logistic_regression", [model], proba, {"weights": weights})


def tree_importances(fitted: FittedLearner, features: list[str]) -> list[tuple[str, float]]:
    """Impurity importance per feature, summing to 1 (the mean over the classes for boosting)."""
    return [(f, float(share)) for f, share in zip(features, fitted.stages[-1].importances())]


def linear_importances(fitted: FittedLearner, features: list[str]) -> list[tuple[str, float]]:
    """Mean absolute coefficient over classes per feature (not normalised)."""
    model = fitted.stages[0]
    if not hasattr(model, "coefficientMatrix"):
        raise ValueError(f"{fitted.learner} has no coefficients")
    m = model.coefficientMatrix.toArray()
    return [(f, float(sum(abs(row[j]) for row in m) / len(m))) for j, f in enumerate(features)]
