"""Forests and boosted trees grown on rows counted by class and feature bins.

Trees grow level by level. For one level every task sums up its own rows: how
much of each class (or of what boosting still misses) falls on each bin of each
feature in each open node. Spark adds these tables up, and the best cut of a
node follows from its sums alone. A pass is therefore a few array operations
for each tree, however many rows stand behind a count, and only cuts and sums
leave the tasks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers in the tables that one task sums up at once; larger levels take several passes.
TABLE_SIZE = 8_000_000
# Boosting stores every row's margins again after this many rounds.
STORED_ROUNDS = 3


@dataclass
class Tree:
    """Nodes in lists. Rows whose bin is at most ``cut`` go to node ``left``, others to the one after it.

    A leaf leads to itself. ``of`` is the class that a boosted tree speaks for.
    """

    value: list[list[float]]
    feature: list[int] = field(default_factory=lambda: [0])
    cut: list[int] = field(default_factory=lambda: [255])
    left: list[int] = field(default_factory=lambda: [0])
    gain: list[float] = field(default_factory=lambda: [0.0])
    depth: int = 0
    of: int = 0

    @property
    def numNodes(self) -> int:
        return len(self.left)

    def split(self, node: int, feature: int, cut: int, gain: float, values: list[list[float]]) -> list[int]:
        """Cut a leaf in two and return the new leaves."""
        new = [self.numNodes, self.numNodes + 1]
        self.feature[node], self.cut[node], self.left[node], self.gain[node] = feature, cut, new[0], gain
        self.value += values
        self.feature += [0, 0]
        self.cut += [255, 255]
        self.left += new
        self.gain += [0.0, 0.0]
        return new

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of every column of ``bins`` (features x rows)."""
        rows = np.arange(bins.shape[1])
        start, cut, left = np.array(self.feature) * bins.shape[1], np.array(self.cut, np.uint8), np.array(self.left)
        node, flat = np.zeros(len(rows), np.int64), bins.ravel()
        for _ in range(self.depth):
            node = left[node] + (flat[start[node] + rows] > cut[node])
        return node


@dataclass
class Rows:
    """The counted rows of one task: class position, bins (features x rows), count and boosting margins."""

    number: int
    label: np.ndarray
    bins: np.ndarray
    n: np.ndarray
    margins: np.ndarray | None = None


def pack(weighted: DataFrame, vector: str, weight: str, codes: tuple[int, ...]) -> RDD:
    """Each partition of counted rows as arrays, kept in memory until unpersisted."""
    order = np.argsort(codes)
    sorted_codes = np.array(codes)[order]

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[batch["bins"].flatten().to_numpy().astype(np.uint8), *(batch[c].to_numpy() for c in ("label", "n"))] for batch in batches]
        if parts:
            yield pa.RecordBatch.from_pylist([{c: np.concatenate(p).tobytes() for c, p in zip(("bins", "label", "n"), zip(*parts))}])

    def unpack(number: int, rows) -> Iterator[Rows]:
        for row in rows:
            n = np.frombuffer(row["n"])
            label = order[np.searchsorted(sorted_codes, np.frombuffer(row["label"], np.int64))]
            bins = np.frombuffer(row["bins"], np.uint8).reshape(len(n), -1)
            yield Rows(number, label, np.ascontiguousarray(bins.T), n)

    columns = weighted.select(vector_to_array(vector).alias("bins"), F.col("label").cast("long"), F.col(weight).alias("n"))
    return columns.mapInArrow(arrays, "bins binary, label binary, n binary").rdd.mapPartitionsWithIndex(unpack).persist()


def _table(slot: np.ndarray, slots: int, rows: Rows, bins: int, group: np.ndarray | int, groups: int, weight: np.ndarray) -> np.ndarray:
    """Sums of ``weight`` by open node, feature, bin and group; rows of closed nodes have slot ``slots``."""
    start = slot * (bins * groups) + group
    size = (slots + 1) * bins * groups
    sums = [np.bincount(start + each.astype(np.int64) * groups, weight, size) for each in rows.bins]
    return np.stack(sums).reshape(len(sums), slots + 1, bins, groups)[:, :slots].swapaxes(0, 1)


def _slots(tree: Tree, open_nodes: list[int], bins: np.ndarray) -> np.ndarray:
    slot = np.full(tree.numNodes, len(open_nodes))
    slot[open_nodes] = np.arange(len(open_nodes))
    return slot[tree.leaves(bins)]


def _best_cuts(left: np.ndarray, right: np.ndarray, score, allowed: np.ndarray) -> list[tuple[int, int, float] | None]:
    """Feature, bin and gain of the best cut of every node, from sums on both sides of each possible one."""
    whole = score(left[:, :1, :1] + right[:, :1, :1])
    gain = np.where(allowed, score(left) + score(right) - whole, -np.inf).reshape(len(left), -1)
    best = gain.argmax(1)
    enough = 1e-9 * np.maximum(np.abs(whole.ravel()), 1e-9)
    return [
        (int(at) // left.shape[2], int(at) % left.shape[2], float(g[at])) if g[at] > least else None
        for at, g, least in zip(best, gain, enough)
    ]


def _purity(sums: np.ndarray) -> np.ndarray:
    """Weight minus Gini impurity times weight, from weights by class."""
    return (sums**2).sum(-1) / np.maximum(sums.sum(-1), 1e-300)


def grow_forest(
    packed: RDD, features: int, bins: int, class_weights: list[float], size: int, depth: int, leaf: int, seed: int
) -> list[Tree]:
    """Trees on bootstrap samples, each node cut by the best of a random choice of features.

    A count stands for that many equal rows; how often a bootstrap draws any of them follows a Poisson distribution.
    """
    weights = np.array(class_weights)
    classes, tried = len(weights), math.ceil(math.sqrt(features))
    trees = [Tree([[0.0] * classes]) for _ in range(size)]
    growing = {t: [0] for t in range(size)}

    def cuts(counted: tuple[int, np.ndarray], level: int) -> tuple[int, list]:
        t, table = counted
        left = table.cumsum(2)
        right = left[:, :, -1:] - left
        chosen = np.random.default_rng([seed, t, level]).random(table.shape[:2]).argsort(1) < tried
        allowed = chosen[:, :, None] & (left.sum(-1) >= leaf) & (right.sum(-1) >= leaf)
        found = []
        for i, cut in enumerate(_best_cuts(left * weights, right * weights, _purity, allowed)):
            sides = [left[i, 0, -1]] if cut is None else [side[i, cut[0], cut[1]] for side in (left, right)]
            found.append((cut, [(side * weights / max((side * weights).sum(), 1e-300)).tolist() for side in sides]))
        return t, found

    for level in range(depth):
        todo, growing = growing, {}
        while todo:
            now, numbers = {}, 0
            while todo and (not now or numbers + len(next(iter(todo.values()))) * features * bins * classes <= TABLE_SIZE):
                t = next(iter(todo))
                now[t] = todo.pop(t)
                numbers += len(now[t]) * features * bins * classes
            grown = {t: trees[t] for t in now}

            def tables(rows: Rows, now=now, grown=grown) -> Iterator[tuple[int, np.ndarray]]:
                for t, open_nodes in now.items():
                    drawn = np.random.default_rng([seed, t, rows.number]).poisson(rows.n)
                    slot = _slots(grown[t], open_nodes, rows.bins)
                    yield t, _table(slot, len(open_nodes), rows, bins, rows.label, classes, drawn)

            reducers = min(packed.getNumPartitions(), len(now))
            for t, found in packed.flatMap(tables).reduceByKey(np.add, reducers).map(lambda c, level=level: cuts(c, level)).collect():
                new = []
                for node, (cut, values) in zip(now[t], found):
                    if cut is not None:
                        new += trees[t].split(node, *cut, values)
                    if node == 0 and cut is None:
                        trees[t].value[0] = values[0]
                if new:
                    growing[t] = new
                    trees[t].depth = level + 1
    return trees


def _missing(rows: Rows, margins: np.ndarray, k: int, first: bool) -> tuple[np.ndarray, np.ndarray]:
    sign = np.where(rows.label == k, 1.0, -1.0)
    return sign if first else 4 * sign / (1 + np.exp(np.clip(2 * sign * margins[k], -700, 700)))


def _with_trees(rows: Rows, trees: list[Tree]) -> np.ndarray:
    margins = rows.margins.copy()
    for tree in trees:
        margins[tree.of] += np.array(tree.value)[:, 0][tree.leaves(rows.bins)]
    return margins


def _mean_score(sums: np.ndarray) -> np.ndarray:
    """Squared sum over weight: what predicting the mean takes off the squared error."""
    return sums[..., 1] ** 2 / np.maximum(sums[..., 0], 1e-300)


def grow_boosted(
    packed: RDD, bins: int, class_weights: list[float], present: list[int], rounds: int, depth: int, rate: float
) -> list[Tree]:
    """For every present class, rounds of small regression trees on the gradient of its log-loss against the rest.

    The trees of all classes grow in the same passes. Leaf values include the learning rate.
    """
    weights, classes = np.array(class_weights), len(class_weights)

    def start(rows: Rows) -> Rows:
        return Rows(rows.number, rows.label, rows.bins, rows.n * weights[rows.label], np.zeros((classes, len(rows.n))))

    stored, older = packed.map(start).persist(), None
    trees: list[Tree] = []
    recent: list[Tree] = []
    for step in range(rounds):
        new = [Tree([[0.0]], of=k) for k in present]
        growing = [[0] for _ in new]
        for level in range(depth):

            def tables(rows: Rows, recent=recent, new=new, growing=growing, first=step == 0) -> list[np.ndarray | None]:
                margins, found = _with_trees(rows, recent), []
                for tree, nodes in zip(new, growing):
                    slot = _slots(tree, nodes, rows.bins)
                    missing = rows.n * _missing(rows, margins, tree.of, first)
                    both = [_table(slot, len(nodes), rows, bins, 0, 1, w) for w in (rows.n, missing)]
                    found.append(np.concatenate(both, -1))
                return found

            summed = stored.map(tables).reduce(lambda a, b: [x + y for x, y in zip(a, b)])
            if older is not None:
                older.unpersist()
                older = None
            for i, (tree, table) in enumerate(zip(new, summed)):
                left = table.cumsum(2)
                right = left[:, :, -1:] - left
                allowed = (left[..., 0] > 1e-9) & (right[..., 0] > 1e-9)
                nodes, growing[i] = growing[i], []
                for j, cut in enumerate(_best_cuts(left, right, _mean_score, allowed) if nodes else []):
                    sides = [left[j, 0, -1]] if cut is None else [side[j, cut[0], cut[1]] for side in (left, right)]
                    values = [[float(s[1] / s[0] * (rate if step else 1.0))] for s in sides]
                    if cut is not None:
                        growing[i] += tree.split(nodes[j], *cut, values)
                        tree.depth = level + 1
                    elif nodes[j] == 0:
                        tree.value[0] = values[0]
            if not any(growing):
                break
        trees += new
        recent = recent + new
        if (step + 1) % STORED_ROUNDS == 0:
            older, added = stored, recent
            stored = older.map(lambda r, added=added: Rows(r.number, r.label, r.bins, r.n, _with_trees(r, added))).persist()
            recent = []
    for kept in (stored, older):
        if kept is not None:
            kept.unpersist()
    return trees


class TreeModel(Model, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Grown trees as a pipeline stage: bins to one score per class, which :class:`ClassProbabilities` normalises.

    A forest's score is the sum of its leaves' class shares; boosted trees give each class its own probability.
    """

    trees_json = Param(Params._dummy(), "trees_json", "the trees as JSON", TypeConverters.toString)
    classes = Param(Params._dummy(), "classes", "number of classes", TypeConverters.toInt)
    boosted = Param(Params._dummy(), "boosted", "whether trees add up to margins", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, trees_json=None, classes=None, boosted=False):
        super().__init__()
        self._setDefault(boosted=False)
        self._set(**self._input_kwargs)

    @property
    def trees(self) -> list[Tree]:
        return [Tree(**tree) for tree in json.loads(self.getOrDefault(self.trees_json))]

    @property
    def toDebugString(self) -> str:
        lines = [f"{self.uid} with {len(self.trees)} trees"]
        for i, tree in enumerate(self.trees):
            lines.append(f"Tree {i}")
            nodes = zip(tree.feature, tree.cut, tree.left, tree.value)
            lines += [f"  {j}: {v}" if left == j else f"  {j}: bin of feature {f} <= {c}: {left}, else {left + 1}" for j, (f, c, left, v) in enumerate(nodes)]
        return "\n".join(lines)

    def importances(self) -> np.ndarray:
        """Share of each feature in the gain of a tree (of a class, if boosted), averaged and summing to 1."""
        gains: dict[int, np.ndarray] = {}
        for i, tree in enumerate(self.trees):
            of = gains.setdefault(tree.of if self.getOrDefault(self.boosted) else i, np.zeros(len(self.getInputCols())))
            np.add.at(of, tree.feature, tree.gain)
        total = sum(g / g.sum() for g in gains.values() if g.sum() > 0) + np.zeros(len(self.getInputCols()))
        return total / total.sum() if total.sum() > 0 else total

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, classes, boosted = self.trees, self.getOrDefault(self.classes), self.getOrDefault(self.boosted)
        present = sorted({tree.of for tree in trees})

        def scores(binned: pa.Array) -> pa.Array:
            bins = np.ascontiguousarray(binned.flatten().to_numpy().astype(np.uint8).reshape(len(binned), -1).T)
            found = np.zeros((len(binned), classes))
            for tree in trees:
                values = np.array(tree.value)[tree.leaves(bins)]
                if boosted:
                    found[:, tree.of] += values[:, 0]
                else:
                    found += values
            if boosted:
                found[:, present] = 1 / (1 + np.exp(np.clip(-2 * found[:, present], -700, 700)))
            return pa.ListArray.from_arrays(np.arange(len(binned) + 1, dtype=np.int32) * classes, found.ravel())

        bins = F.array(*[F.col(c).cast("int") for c in self.getInputCols()])
        return dataset.withColumn(self.getOutputCol(), F.arrow_udf(scores, "array<double>")(bins))


def tree_model(trees: list[Tree], columns: list[str], output: str, classes: int, boosted: bool = False) -> TreeModel:
    text = json.dumps([asdict(tree) for tree in trees])
    return TreeModel(inputCols=columns, outputCol=output, trees_json=text, classes=classes, boosted=boosted)
