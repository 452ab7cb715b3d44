"""Class-code helpers: the target map and probability-array expressions.

Entry ``i`` of a probability array belongs to class code ``i``. The predicted
class is the lowest code among the largest entries, which is what
``array_position(p, array_max(p)) - 1`` returns (positions are 1-based and
the first match wins).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 10_000


@dataclass(frozen=True)
class ClassMap:
    """Class codes and their names, ordered by code."""

    codes: tuple[int, ...]
    names: tuple[str, ...]

    @property
    def k(self) -> int:
        return len(self.codes)

    def name_of(self, code: Column) -> Column:
        """Name of a class code, attached by code; null when unmapped."""
        pairs = []
        for c, n in zip(self.codes, self.names):
            pairs += [F.lit(c).cast("long"), F.lit(n)]
        return F.try_element_at(F.create_map(*pairs), code.cast("long"))

    def is_code(self, code: Column) -> Column:
        return code.isin(list(self.codes))

    def contiguous(self) -> bool:
        return self.codes == tuple(range(len(self.codes)))

    def require_contiguous(self) -> None:
        if not self.contiguous():
            raise ValueError(f"class codes must run 0 .. K-1 to index probability arrays, got {self.codes}")


def load_class_map(class_labels: DataFrame, code_col: str = "class_code", name_col: str = "class_name") -> ClassMap:
    """Collect the target map (a bounded dimension table), ordered by code."""
    rows = class_labels.select(code_col, name_col).limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    rows = sorted((int(r[0]), r[1]) for r in rows)
    codes = tuple(c for c, _ in rows)
    if len(set(codes)) != len(codes):
        raise ValueError("class codes must be unique")
    return ClassMap(codes, tuple(n for _, n in rows))


def usable_probability(p: Column, k: int) -> Column:
    """Non-null array with one entry per class and no NaN or null entry.

    Built from plain array functions (no lambda), so it stays inside
    whole-stage code generation: ``array_compact`` drops nulls, and Spark
    orders NaN above every number, so ``array_max`` is NaN exactly when an
    entry is.
    """
    return (
        p.isNotNull()
        & (F.size(p) == F.lit(k))
        & (F.size(F.array_compact(p)) == F.lit(k))
        & ~F.isnan(F.array_max(p))
    )


def argmax_lowest(p: Column) -> Column:
    """Lowest index among the largest entries, as a long class code."""
    return (F.array_position(p, F.array_max(p)) - F.lit(1)).cast("long")
