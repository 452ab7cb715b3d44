"""Declared features: catalog rows compiled into Spark SQL expressions.

A catalog row is either raw (it copies ``source_column``) or derived with
``derivation_type`` ``ratio`` (numerator over denominator plus a fixed
epsilon) or ``product`` (1.0 times each factor, left to right). An operand
names a catalog feature when one of that name exists, else a column of the
input table, so derived features can be chained. Every value is a double;
NaN and null operands give null.

The catalog and the group lists are small configuration tables. They are
collected once (with a size check) and compiled into plain SQL text, which
is what gets saved with a model: a reloaded model computes exactly the
formulas it was trained with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATIO_EPSILON = 1e-8
DERIVATIONS = ("ratio", "product")
MAX_SPEC_ROWS = 100_000


class FeatureSpecError(ValueError):
    """A feature or group cannot be computed from the declared spec."""


@dataclass(frozen=True)
class FeatureDef:
    name: str
    source_column: str | None
    derivation_type: str | None
    operands: tuple[str, ...]


@dataclass
class Resolved:
    """Outcome of resolving one feature against the catalog and the input."""

    name: str
    kind: str | None
    valid: bool
    sql: str | None = None
    source_columns: tuple[str, ...] | None = None
    error: str | None = None
    children: list[str] = field(default_factory=list)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def double_literal(x: float) -> str:
    """Exact SQL text of a double (shortest round-trip form)."""
    if x != x or x in (float("inf"), float("-inf")):
        return f"CAST('{x!r}' AS DOUBLE)"
    return f"({x!r}D)"


def raw_sql(column: str) -> str:
    """A raw column as a double, NaN turned into null."""
    return f"nanvl(CAST({_quote(column)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def ratio_sql(numerator: str, denominator: str, epsilon: float = RATIO_EPSILON) -> str:
    """``a / (b + epsilon)``; null when the shifted denominator is exactly 0."""
    return f"try_divide({numerator}, ({denominator}) + {double_literal(epsilon)})"


def product_sql(factors: list[str]) -> str:
    """1.0 multiplied by every factor from left to right."""
    expr = "(1.0D)"
    for f in factors:
        expr = f"({expr} * {f})"
    return expr


def load_catalog(catalog: DataFrame) -> dict[str, FeatureDef]:
    """Collect the feature catalog (a bounded configuration table)."""
    rows = catalog.select("feature_name", "source_column", "derivation_type", "operands").limit(
        MAX_SPEC_ROWS + 1
    ).collect()
    if len(rows) > MAX_SPEC_ROWS:
        raise FeatureSpecError(f"feature catalog has more than {MAX_SPEC_ROWS} rows")
    out: dict[str, FeatureDef] = {}
    for r in rows:
        if r["feature_name"] in out:
            raise FeatureSpecError(f"feature {r['feature_name']!r} is declared twice")
        out[r["feature_name"]] = FeatureDef(
            r["feature_name"],
            r["source_column"],
            r["derivation_type"],
            tuple(r["operands"] or ()),
        )
    return out


def load_groups(groups: DataFrame) -> dict[tuple[str, int], list[tuple[int, str]]]:
    """Collect group membership as ``(group, version) -> [(position, feature)]``.

    Rows equal in group, version and position are copies and count once.
    """
    rows = (
        groups.select("group_name", "group_version", "position", "feature_name")
        .dropDuplicates(["group_name", "group_version", "position"])
        .limit(MAX_SPEC_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_SPEC_ROWS:
        raise FeatureSpecError(f"feature groups have more than {MAX_SPEC_ROWS} rows")
    out: dict[tuple[str, int], list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault((r["group_name"], int(r["group_version"])), []).append(
            (int(r["position"]), r["feature_name"])
        )
    for members in out.values():
        members.sort()
    return out


class FeatureResolver:
    """Resolves feature names against a catalog and an input column set."""

    def __init__(self, catalog: dict[str, FeatureDef], columns: list[str]):
        self.catalog = catalog
        self.columns = set(columns)
        self._memo: dict[str, Resolved] = {}

    def resolve(self, name: str) -> Resolved:
        return self._resolve(name, ())

    def _operand(self, name: str, path: tuple[str, ...]) -> Resolved:
        if name in self.catalog:
            return self._resolve(name, path)
        if name in self.columns:
            return Resolved(name, "column", True, raw_sql(name), (name,))
        return Resolved(name, None, False, error=f"operand {name!r} is neither a feature nor an input column")

    def _resolve(self, name: str, path: tuple[str, ...]) -> Resolved:
        if name in path:
            cycle = " -> ".join([*path[path.index(name):], name])
            return Resolved(name, None, False, error=f"cycle through {cycle}")
        if name in self._memo:
            return self._memo[name]
        d = self.catalog.get(name)
        if d is None:
            res = Resolved(name, None, False, error=f"feature {name!r} is not in the catalog")
        elif d.derivation_type is None:
            kind = "raw"
            if d.source_column is None:
                res = Resolved(name, kind, False, error=f"raw feature {name!r} has no source column")
            elif d.source_column not in self.columns:
                res = Resolved(
                    name, kind, False, error=f"source column {d.source_column!r} of {name!r} is missing"
                )
            else:
                res = Resolved(name, kind, True, raw_sql(d.source_column), (d.source_column,))
        elif d.derivation_type not in DERIVATIONS:
            res = Resolved(
                name, None, False, error=f"unsupported derivation type {d.derivation_type!r} for {name!r}"
            )
        else:
            kind = d.derivation_type
            if kind == "ratio" and len(d.operands) != 2:
                res = Resolved(name, kind, False, error=f"ratio {name!r} needs exactly two operands")
            else:
                parts = [self._operand(o, (*path, name)) for o in d.operands]
                bad = [p for p in parts if not p.valid]
                if bad:
                    res = Resolved(name, kind, False, error=f"{name!r}: {bad[0].error}")
                else:
                    exprs = [p.sql for p in parts]
                    sql = ratio_sql(exprs[0], exprs[1]) if kind == "ratio" else product_sql(exprs)
                    sources = tuple(sorted({c for p in parts for c in (p.source_columns or ())}))
                    res = Resolved(name, kind, True, sql, sources, children=list(d.operands))
        # A failure found inside a cycle depends on the entry point; only
        # memoise results that are independent of the path.
        if res.valid or not path:
            self._memo[name] = res
        return res


@dataclass(frozen=True)
class CompiledGroup:
    """A feature group ready to run: ordered names, SQL and source columns."""

    group_name: str
    group_version: int
    names: tuple[str, ...]
    sql: tuple[str, ...]
    source_columns: tuple[str, ...]

    def columns(self) -> list[Column]:
        return [F.expr(s).alias(n) for n, s in zip(self.names, self.sql)]

    def select_statement(self) -> str:
        """``SQLTransformer`` statement appending the features to the input."""
        exprs = ", ".join(f"{s} AS {_quote(n)}" for n, s in zip(self.names, self.sql))
        return f"SELECT *, {exprs} FROM __THIS__"


def pick_group_version(
    groups: dict[tuple[str, int], list[tuple[int, str]]], group_name: str, version: int | None
) -> int:
    versions = sorted(v for (g, v) in groups if g == group_name)
    if not versions:
        raise FeatureSpecError(f"unknown feature group {group_name!r}")
    if version is None:
        return versions[-1]
    if version not in versions:
        raise FeatureSpecError(f"feature group {group_name!r} has no version {version}")
    return version


def compile_group(
    catalog: DataFrame,
    groups: DataFrame,
    group_name: str,
    input_columns: list[str],
    group_version: int | None = None,
) -> CompiledGroup:
    """Compile a group's features, in position order, for a given input schema.

    Raises :class:`FeatureSpecError` for an unknown group or feature, an
    unsupported derivation, a missing source column or a cycle.
    """
    cat = load_catalog(catalog)
    grp = load_groups(groups)
    version = pick_group_version(grp, group_name, group_version)
    resolver = FeatureResolver(cat, input_columns)
    names, sqls, sources = [], [], set()
    for _, name in grp[(group_name, version)]:
        r = resolver.resolve(name)
        if not r.valid:
            raise FeatureSpecError(f"group {group_name!r}: {r.error}")
        names.append(name)
        sqls.append(r.sql)
        sources.update(r.source_columns or ())
    return CompiledGroup(group_name, version, tuple(names), tuple(sqls), tuple(sorted(sources)))


def compile_features(catalog: DataFrame, names: list[str], input_columns: list[str]) -> CompiledGroup:
    """Compile an explicit list of catalog features (not necessarily a group)."""
    resolver = FeatureResolver(load_catalog(catalog), input_columns)
    sqls, sources = [], set()
    for name in names:
        r = resolver.resolve(name)
        if not r.valid:
            raise FeatureSpecError(r.error)
        sqls.append(r.sql)
        sources.update(r.source_columns or ())
    return CompiledGroup("", 0, tuple(names), tuple(sqls), tuple(sorted(sources)))


def resolve_all(catalog: DataFrame, groups: DataFrame, input_columns: list[str]) -> list[dict]:
    """Resolution of every group member: kind, source columns, validity, error."""
    cat = load_catalog(catalog)
    grp = load_groups(groups)
    resolver = FeatureResolver(cat, input_columns)
    out = []
    for (gname, gversion), members in grp.items():
        rows = []
        for position, name in members:
            r = resolver.resolve(name)
            d = cat.get(name)
            kind = None
            if d is not None:
                if d.derivation_type is None:
                    kind = "raw"
                elif d.derivation_type in DERIVATIONS:
                    kind = d.derivation_type
            rows.append(
                {
                    "group_name": gname,
                    "group_version": gversion,
                    "position": position,
                    "feature_name": name,
                    "kind": kind,
                    "source_columns": list(r.source_columns) if r.valid else None,
                    "valid": r.valid,
                    "error": None if r.valid else r.error,
                }
            )
        ok = all(r["valid"] for r in rows)
        for r in rows:
            r["group_valid"] = ok
        out.extend(rows)
    return out
