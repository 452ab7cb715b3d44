"""Feature scaling fitted on training rows and applied to any rows.

Every method maps ``x`` to ``(x - center) / scale``; a zero scale becomes 1
and nothing is clipped. Statistics come from aggregates over the training
rows (partial aggregation on every partition, one small final merge):

* ``standard``: mean and population standard deviation,
* ``minmax``: minimum and range,
* ``robust``: median and interquartile range, quantile ``q`` read at
  position ``(m - 1) * q`` of the sorted values with linear interpolation.
  Exact quantiles take a few passes that move only sketches and counts;
  approximate ones take a single pass and have a bounded rank error.

The stock MLlib scalers differ (sample deviation, a constant column mapped
to 0.5, uninterpolated quantiles), so the statistics are applied as SQL with
double literals, which also makes them part of a saved pipeline.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalwise.functions.features import _quote, double_literal

METHODS = ("standard", "minmax", "robust", "none")
QUARTILES = (0.25, 0.5, 0.75)
ACCURACY = 10_000


@dataclass(frozen=True)
class ScaleStat:
    feature: str
    center: float
    scale: float


def _check_method(method: str) -> None:
    if method not in METHODS:
        raise ValueError(f"unknown scaling method {method!r}; choose one of {METHODS}")


def _fix_scale(scale: float | None, constant: bool) -> float:
    if constant or scale is None or scale == 0.0 or scale != scale:
        return 1.0
    return float(scale)


def fit_methods(
    train: DataFrame, features: list[str], methods: tuple[str, ...], approx_accuracy: int | None = None
) -> dict[str, list[ScaleStat]]:
    """Per-feature centre and scale by each method, from shared passes over the given (training) rows."""
    for method in methods:
        _check_method(method)
    out = {"none": [ScaleStat(f, 0.0, 1.0) for f in features]}
    if set(methods) - {"none"}:
        measures = (F.min, F.max, F.avg, F.stddev_pop)
        row = train.agg(*[m(_quote(f)).alias(f"m{i}_{k}") for i, f in enumerate(features) for k, m in enumerate(measures)]).first()
        summary = {f: row[4 * i : 4 * i + 4] for i, f in enumerate(features)}
        quartiles = quantiles(train, features, approx_accuracy) if "robust" in methods else {}
        for method in set(methods) - {"none"}:
            out[method] = []
            for f, (low, high, mean, deviation) in summary.items():
                center, scale = None, None
                if low is not None and method == "standard":
                    center, scale = mean, deviation
                elif low is not None and method == "minmax":
                    center, scale = low, high - low
                elif low is not None:
                    q1, center, q3 = quartiles[f]
                    scale = q3 - q1
                center = 0.0 if center is None else float(center)
                out[method].append(ScaleStat(f, center, _fix_scale(scale, low is not None and low == high)))
    return {method: out[method] for method in methods}


def fit_statistics(
    train: DataFrame, features: list[str], method: str = "standard", approx_accuracy: int | None = None
) -> list[ScaleStat]:
    """Per-feature centre and scale from the given (training) rows."""
    return fit_methods(train, features, (method,), approx_accuracy)[method]


@dataclass(frozen=True)
class _Gap:
    """Values of a feature strictly between two known ones, and the wanted ranks among them.

    ``below`` values are at most ``low`` and ``above`` values are less than
    ``high``; a bound of None is open.
    """

    feature: str
    low: float | None
    high: float | None
    below: int
    above: int
    ranks: tuple[int, ...]

    def guesses(self) -> Column:
        """Approximate values at the wanted ranks and a little to either side."""
        value = F.col(_quote(self.feature)).cast("double")
        inside = F.lit(True)
        if self.low is not None:
            inside = inside & (value > F.lit(self.low))
        if self.high is not None:
            inside = inside & (value < F.lit(self.high))
        middle = [(rank - self.below + 0.5) / (self.above - self.below) for rank in self.ranks]
        shares = sorted({min(max(m + d, 0.0), 1.0) for m in middle for d in (-2 / ACCURACY, 0.0, 2 / ACCURACY)})
        return F.percentile_approx(F.when(inside, value), F.array(*map(F.lit, shares)), ACCURACY)

    def narrowed(self, cuts: list[tuple[float, int, int]], rank: int) -> _Gap | float:
        """The value at ``rank``, or the gap that holds it, from ``(value, values less, values equal)``."""
        low, high, below, above = self.low, self.high, self.below, self.above
        for value, less, equal in cuts:
            if less <= rank < less + equal:
                return value
            if below < less + equal <= rank:
                low, below = value, less + equal
            if rank < less < above:
                high, above = value, less
        return _Gap(self.feature, low, high, below, above, (rank,))


def _values_at(rows: DataFrame, counts: dict[str, int], ranks: dict[str, set[int]]) -> dict[tuple[str, int], float]:
    """Exact values at the given ranks (from 0) of every feature's sorted values.

    Approximate quantiles propose values, exact counts place them, and the
    search goes on between the two nearest. Each step leaves a few
    ten-thousandths of the rows and moves only sketches and counts.
    """
    found: dict[tuple[str, int], float] = {}
    gaps = [_Gap(f, None, None, 0, counts[f], tuple(sorted(wanted))) for f, wanted in ranks.items()]
    while gaps:
        guessed = rows.agg(*[gap.guesses().alias(f"g{i}") for i, gap in enumerate(gaps)]).first()
        proposed = [sorted(set(values)) for values in guessed]
        sides = []
        for gap, values in zip(gaps, proposed):
            column = F.col(_quote(gap.feature)).cast("double")
            sides += [F.count_if(test) for v in values for test in (column < F.lit(v), column == F.lit(v))]
        counted = iter(rows.agg(*[side.alias(f"n{i}") for i, side in enumerate(sides)]).first())
        left: dict[tuple[str, int, int], _Gap] = {}
        for gap, values in zip(gaps, proposed):
            cuts = [(v, next(counted), next(counted)) for v in values]
            for rank in gap.ranks:
                result = gap.narrowed(cuts, rank)
                if isinstance(result, _Gap):
                    key = (gap.feature, result.below, result.above)
                    left[key] = replace(result, ranks=(*left[key].ranks, rank)) if key in left else result
                else:
                    found[gap.feature, rank] = result
        gaps = list(left.values())
    return found


def quantiles(train: DataFrame, features: list[str], approx_accuracy: int | None = None) -> dict[str, tuple]:
    """``(q1, median, q3)`` per feature, exact or approximate; Nones for a feature without values."""
    if approx_accuracy:
        shares = F.array(*map(F.lit, QUARTILES))
        row = train.agg(*[F.percentile_approx(_quote(f), shares, approx_accuracy).alias(f"q{i}") for i, f in enumerate(features)]).first()
        return {f: tuple(q) if q is not None else (None, None, None) for f, q in zip(features, row)}
    row = train.agg(*[F.count(_quote(f)).alias(f"n{i}") for i, f in enumerate(features)]).first()
    counts = {f: n for f, n in zip(features, row) if n}
    places = {f: [(n - 1) * q for q in QUARTILES] for f, n in counts.items()}
    values = _values_at(train, counts, {f: {r for p in at for r in (math.floor(p), math.ceil(p))} for f, at in places.items()})

    def interpolated(feature: str, place: float) -> float:
        low, high = values[feature, math.floor(place)], values[feature, math.ceil(place)]
        return low if low == high else (math.ceil(place) - place) * low + (place - math.floor(place)) * high

    return {f: tuple(interpolated(f, p) for p in places[f]) if f in places else (None, None, None) for f in features}


def scaled_sql(stat: ScaleStat, source: str | None = None) -> str:
    """SQL of one scaled feature."""
    src = _quote(source or stat.feature)
    return f"(({src} - {double_literal(stat.center)}) / {double_literal(stat.scale)})"


def scale_statement(stats: list[ScaleStat], prefix: str) -> str:
    """``SQLTransformer`` statement appending scaled copies of the features."""
    exprs = ", ".join(f"{scaled_sql(s)} AS {_quote(prefix + s.feature)}" for s in stats)
    return f"SELECT *, {exprs} FROM __THIS__"


def apply_scaling(df: DataFrame, stats: list[ScaleStat]) -> DataFrame:
    """Replace each feature column by its scaled value."""
    names = {s.feature for s in stats}
    by_name = {s.feature: s for s in stats}
    cols = [
        F.expr(scaled_sql(by_name[c])).alias(c) if c in names else F.col(_quote(c)) for c in df.columns
    ]
    return df.select(*cols)
