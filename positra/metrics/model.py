"""Declared metrics over a star schema, served by name.

A ``SemanticModel`` declares logical tables (dimensions, time dimensions,
facts, metrics, named filters and synonyms, all as Spark SQL expression
strings) and the many-to-one relationships between them. ``metric_query``
takes names, not a query language: it resolves each name (fact table first,
then related tables, raising if still ambiguous), joins only the related tables
the request uses, filters, groups and aggregates. Spark parses the expression
strings and plans the result like any other DataFrame query.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MetricError(ValueError):
    """An unknown, ambiguous or incompatible name in a metric request."""


@dataclass(frozen=True)
class Field:
    name: str
    expr: str
    kind: str = "dimension"  # 'dimension', 'time' or 'fact'
    default_agg: str = "sum"  # facts only: 'sum' or 'avg'
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class State:
    """Part of a metric that groups keep: states of several groups combine into that of all their rows."""

    expr: str  # an aggregate expression, e.g. 'COUNT(price)'
    combine: str = "SUM"


@dataclass(frozen=True)
class Metric:
    """``expr`` aggregates rows, e.g. 'SUM(market_value)'. A metric with ``states`` is made from these instead, named in braces: a
    mean is '{total} / {n}'. Its total over all groups then comes from the groups; otherwise the rows are read again."""

    name: str
    expr: str
    share_of_total: bool = False  # divide by the total over all result groups
    grand_total: bool = False  # repeat the total over all result groups
    synonyms: tuple[str, ...] = ()
    states: dict[str, State] = field(default_factory=dict)

    def column(self, state: str) -> str:
        return f"_{self.name}_{state}"

    def value(self) -> Column:
        """The metric from the columns of its states."""
        return F.expr(self.expr.format(**{s: f"`{self.column(s)}`" for s in self.states}))


@dataclass(frozen=True)
class NamedFilter:
    name: str
    expr: str
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class LogicalTable:
    name: str
    fields: tuple[Field, ...] = ()
    metrics: tuple[Metric, ...] = ()
    filters: tuple[NamedFilter, ...] = ()
    primary_key: tuple[str, ...] = ()
    grain: str | None = None  # tables with a grain are facts; two grains never mix

    def find(self, name: str):
        low = name.lower()
        for item in (*self.fields, *self.metrics, *self.filters):
            if item.name.lower() == low or low in (s.lower() for s in item.synonyms):
                return item
        return None


@dataclass(frozen=True)
class Relationship:
    """Many-to-one: rows of ``left`` match at most one row of ``right`` on the keys."""

    left: str
    right: str
    keys: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class SemanticModel:
    name: str
    tables: tuple[LogicalTable, ...]
    relationships: tuple[Relationship, ...] = field(default_factory=tuple)

    def table(self, name: str) -> LogicalTable:
        for t in self.tables:
            if t.name == name:
                return t
        raise MetricError(f"model {self.name!r} has no table {name!r}")

    def related(self, base: str) -> list[Relationship]:
        return [r for r in self.relationships if r.left == base]


def resolve(model: SemanticModel, base: str, name: str):
    """(table name, item) for a name: the base table first, then the tables it relates
    to. Raises when the name is unknown, or found in two related tables."""
    hit = model.table(base).find(name)
    if hit is not None:
        return base, hit
    found = [(r.right, model.table(r.right).find(name)) for r in model.related(base)]
    found = [(t, i) for t, i in found if i is not None]
    if not found:
        base_grain = model.table(base).grain
        for other in model.tables:
            if other.name != base and other.grain and other.grain != base_grain and other.find(name) is not None:
                raise MetricError(
                    f"{name!r} belongs to {other.name!r} ({other.grain} grain), which must not mix with "
                    f"{base!r} ({base_grain} grain); query each grain separately"
                )
        raise MetricError(f"unknown field {name!r} for table {base!r} in model {model.name!r}")
    if len(found) > 1:
        raise MetricError(f"ambiguous field {name!r}: found in {', '.join(t for t, _ in found)}")
    return found[0]


def metric_query(
    model: SemanticModel,
    frames: dict[str, DataFrame],
    table: str,
    measures: list[str],
    by: list[str] = (),
    filters: list[str] = (),
    where: dict[str, object] | None = None,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Serve ``measures`` grouped by ``by`` over ``table`` after ``filters`` (named filters)
    and ``where`` (equality on fields: {field name: value}).

    Facts named alone use their default aggregation (avg for prices, sum otherwise);
    metrics use their declared expression. Related tables are left joined, and only
    those the request names; their fields and filters are evaluated on their own rows, so a
    column of the same name in ``table`` isn't mistaken for theirs, and they are NULL where
    no row matches. A request that mixes two fact grains is rejected.
    """
    where = where or {}
    resolved_measures = [(n, *resolve(model, table, n)) for n in measures]
    resolved_by = [(n, *resolve(model, table, n)) for n in by]
    resolved_filters = [(n, *resolve(model, table, n)) for n in filters]
    resolved_where = [(n, *resolve(model, table, n), v) for n, v in where.items()]

    grains = {model.table(t).grain for _, t, _ in resolved_measures if model.table(t).grain}
    if len(grains) > 1:
        raise MetricError(f"measures mix fact grains {sorted(grains)}; query each grain separately")
    for n, _, item in resolved_measures:
        if not isinstance(item, (Metric, Field)) or (isinstance(item, Field) and item.kind != "fact"):
            raise MetricError(f"{n!r} is not a measure")
    for n, t, item in resolved_measures:
        if isinstance(item, Metric) and t != table:
            raise MetricError(f"{n!r} is a metric of {t!r}; query that table for it")
    for n, _, item in resolved_by:
        if not isinstance(item, Field) or item.kind == "fact":
            raise MetricError(f"{n!r} is not a dimension")
    for n, _, item in resolved_filters:
        if not isinstance(item, NamedFilter):
            raise MetricError(f"{n!r} is not a named filter")

    items = [*resolved_measures, *resolved_by, *resolved_filters, *[r[:3] for r in resolved_where]]

    def column(of_table: str, item) -> Column:
        return F.expr(item.expr) if of_table == table else F.col(f"_{of_table}_{item.name}")

    df = frames[table]
    for rel in model.related(table):
        needed = {item.name: item.expr for _, t, item in items if t == rel.right}
        if needed:
            keys = [F.col(rk).alias(f"_rk_{i}") for i, (_, rk) in enumerate(rel.keys)]
            right = frames[rel.right].select(
                *keys, *[F.expr(expr).alias(f"_{rel.right}_{name}") for name, expr in needed.items()]
            )
            match = reduce(and_, [F.col(lk) == F.col(f"_rk_{i}") for i, (lk, _) in enumerate(rel.keys)])
            df = df.join(right, match, "left").drop(*[f"_rk_{i}" for i in range(len(rel.keys))])

    for _, t, item in resolved_filters:
        df = df.filter(column(t, item))
    for _, t, item, value in resolved_where:
        df = df.filter(column(t, item) == F.lit(value))

    group_cols = [column(t, item).alias(n) for n, t, item in resolved_by]
    aggs, post = [], []
    for n, t, item in resolved_measures:
        if isinstance(item, Field):
            agg = F.avg(column(t, item)) if item.default_agg == "avg" else F.sum(column(t, item))
            aggs.append(agg.alias(n))
        else:
            if item.states:
                aggs += [F.expr(state.expr).alias(item.column(s)) for s, state in item.states.items()]
            else:
                aggs.append(F.expr(item.expr).alias(n))
            if item.share_of_total or item.grand_total:
                post.append((n, item))
    grouped = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    totals = _totals(df, grouped, [item for _, item in post])
    values = {n: item.value() for n, _, item in resolved_measures if isinstance(item, Metric) and item.states}
    for n, item in post:
        value = values.get(n, F.col(n))
        values[n] = F.try_divide(value.cast("double"), totals[item.name].cast("double")) if item.share_of_total else totals[item.name]
    out = grouped.select(*by, *[values.get(n, F.col(n)).alias(n) for n in measures])
    if order_by:
        out = out.orderBy(*[F.col(c[1:]).desc() if c.startswith("-") else F.col(c) for c in order_by])
    return out


def _totals(rows: DataFrame, grouped: DataFrame, metrics: list[Metric]) -> dict[str, Column]:
    """Totals over all groups as scalar subqueries, so a request with millions of groups never meets in one task."""
    found = {m.name: rows.agg(F.expr(m.expr)).scalar() for m in metrics if not m.states}
    merged = [m for m in metrics if m.states]
    if merged:
        states = {m.column(s): state.combine for m in merged for s, state in m.states.items()}
        # Naming the other columns keeps them in the plan. It then equals that of the groups, which Spark runs once for both.
        others = [F.any_value(f"`{c}`").alias(c) for c in grouped.columns if c not in states]
        total = grouped.agg(*[F.expr(f"{how}(`{c}`)").alias(c) for c, how in states.items()], *others)
        row = total.select(F.struct(*[m.value().alias(m.name) for m in merged], F.struct(*[F.col(f"`{c}`") for c in total.columns]))).scalar()
        found |= {m.name: row[m.name] for m in merged}
    return found
