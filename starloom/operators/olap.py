"""OLAP operators: star aggregation, hierarchy rollups, cubes, drill-across and
the dashboard shapes (top-k, share of total, waterfall, KPI against a target).

Aggregations over facts run as partial (map-side) plus final aggregations, so a
hot key or a hot member is reduced inside each input partition before any
shuffle.  Reports aggregate the fact on its foreign keys *before* joining
dimensions: the join then sees one row per member instead of one per fact row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# -- hierarchy rollups ----------------------------------------------------
def rollup_levels(
    df: DataFrame,
    levels: Sequence[str],
    level_names: Sequence[str],
    measures: Sequence[Column],
    labels: Mapping[str, Column] | None = None,
    level_column: str = "hier_level",
) -> DataFrame:
    """Subtotals at every level of a hierarchy plus the grand total.

    ``levels`` runs from the top (year) to the leaf (day); ``level_names`` holds
    one name per level in the same order (the name a row gets when that level
    is its finest), and the grand total is named ``'all'``.  ``labels`` are
    columns that only describe the leaf (a product's name next to its code):
    they are kept at the leaf level and NULL above it.  ``grouping_id`` tells a
    NULL member (a passenger with no nationality) apart from a subtotal.
    """
    labels = dict(labels or {})
    aggs = list(measures) + [F.max(col).alias(name) for name, col in labels.items()]
    grouped = df.rollup(*levels).agg(*aggs, F.grouping_id(*levels).alias("_gid"))
    n = len(levels)
    name_expr = F.lit("all")
    for depth in range(n, 0, -1):
        gid = (1 << (n - depth)) - 1
        name_expr = F.when(F.col("_gid") == gid, F.lit(level_names[depth - 1])).otherwise(name_expr)
    out = grouped.withColumn(level_column, name_expr)
    for name in labels:
        out = out.withColumn(name, F.when(F.col("_gid") == 0, F.col(name)))
    return out.drop("_gid")


def cube_totals(
    df: DataFrame, attributes: Sequence[str], measures: Sequence[Column], mask_column: str = "totals"
) -> DataFrame:
    """Every combination of ``attributes``, each optionally totalled.

    ``mask_column`` is a bit mask of the totalled attributes, the first
    attribute being the most significant bit (0 = finest, all ones = grand total).
    """
    return df.cube(*attributes).agg(*measures, F.grouping_id(*attributes).cast("int").alias(mask_column))


def drill_down(df: DataFrame, path: Mapping[str, object], next_level: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Measures for the children of one hierarchy member given by ``path``."""
    cond = F.lit(True)
    for col, value in path.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.where(cond).groupBy(*next_level).agg(*measures)


# -- ranking and dashboard shapes ----------------------------------------
def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` (break ties in ``order`` itself), numbered from 1.

    Runs as a top-k sort (``TakeOrderedAndProject``); only ``k`` rows reach
    the numbering step.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def share_of_total(df: DataFrame, measure: str, share: str = "share") -> DataFrame:
    """Each row's fraction of the column total; run on aggregated rows only."""
    total = F.sum(F.col(measure)).over(Window.partitionBy())
    return df.withColumn(share, F.try_divide(F.col(measure).cast("double"), total.cast("double")))


def running_contribution(
    df: DataFrame,
    measure: str,
    order: Sequence[Column],
    step: str = "step",
    start: str = "start_value",
    contribution: str = "contribution",
    end: str = "end_value",
) -> DataFrame:
    """Waterfall steps: start, contribution and end per row, in ``order``.

    Runs on aggregated rows (one per bar), never on fact rows.
    """
    w = Window.orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.coalesce(F.col(measure), F.lit(0))
    out = df.withColumn(contribution, value)
    out = out.withColumn(end, F.sum(F.col(contribution)).over(upto))
    out = out.withColumn(start, F.col(end) - F.col(contribution))
    return out.withColumn(step, F.row_number().over(w).cast("int"))


def kpi_vs_target(value: Column, target: Column, higher_is_better: bool) -> list[Column]:
    """The four KPI columns: value, target, difference and whether it is met."""
    met = value >= target if higher_is_better else value <= target
    return [
        value.alias("kpi_value"),
        target.alias("target"),
        (value - target).alias("difference"),
        met.alias("met"),
    ]


def ratio(numerator: Column, denominator: Column, alternative: float | None = 0.0) -> Column:
    """Divide two aggregated measures; a zero or NULL denominator gives ``alternative``."""
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return q if alternative is None else F.coalesce(q, F.lit(alternative))


def drill_across(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Set two already-aggregated results side by side on shared attributes.

    Full outer join with NULL-safe equality, so a NULL attribute value or a
    subtotal row matches its counterpart; the absent side's measures are NULL.
    Neither side multiplies the other because each holds one row per key.
    """
    lhs, rhs = left.alias("_lhs"), right.alias("_rhs")

    def l(c: str) -> Column:
        return F.col(f"_lhs.`{c}`")

    def r(c: str) -> Column:
        return F.col(f"_rhs.`{c}`")

    cond = None
    for c in on:
        eq = l(c).eqNullSafe(r(c))
        cond = eq if cond is None else cond & eq
    joined = lhs.join(rhs, cond, "full_outer")
    keys = [F.coalesce(l(c), r(c)).alias(c) for c in on]
    rest_left = [l(c).alias(c) for c in left.columns if c not in on]
    rest_right = [r(c).alias(c) for c in right.columns if c not in on]
    return joined.select(*keys, *rest_left, *rest_right)


# -- a star model and ad-hoc cube browsing --------------------------------
@dataclass(frozen=True)
class Dimension:
    """A dimension table: its key and attributes."""

    name: str
    key: str
    attributes: tuple[str, ...]
    small: bool = False  # size fixed by parameters (a calendar): safe to broadcast


@dataclass(frozen=True)
class Measure:
    """A named additive measure of one fact: ``sum`` of a column or ``count`` of rows."""

    name: str
    fact: str
    function: str  # "sum" or "count"
    column: str | None = None


@dataclass(frozen=True)
class Fact:
    """A fact table and the dimensions its foreign keys point to (role -> (dimension, column)).

    ``partitions`` names the columns that the table is stored by and the attributes they repeat (``role.attribute`` -> column);
    a slicer on the role then reads only the folders that its members name.
    """

    name: str
    links: Mapping[str, tuple[str, str]]
    partitions: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Summary:
    """A stored table that holds a fact summed at a coarser grain.

    It keeps the fact's column names for measures and for the foreign keys of the roles in ``attributes``, which lists what
    can still be asked about each.  ``lines`` counts the fact rows behind a row; ``rows`` is the size to choose by.
    """

    table: str
    fact: str
    attributes: Mapping[str, tuple[str, ...]]
    columns: tuple[str, ...]
    rows: int
    lines: str = "lines"

    def covers(self, measures: Sequence[Measure], references: Sequence[str]) -> bool:
        asked = [_split_attr(ref) for ref in references]
        return all(m.column is None or m.column in self.columns for m in measures) and all(a in self.attributes.get(role, ()) for role, a in asked)


@dataclass
class StarModel:
    """Facts, dimensions and measures, with a reader for their tables."""

    dimensions: Mapping[str, Dimension]
    facts: Mapping[str, Fact]
    measures: Mapping[str, Measure]
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    summaries: Sequence[Summary] = ()

    def table(self, name: str) -> DataFrame:
        return self.tables[name]


class UnrelatedDimensionError(ValueError):
    """A measure was asked by a dimension its fact has no link to."""


def _split_attr(ref: str) -> tuple[str, str]:
    role, _, attr = ref.partition(".")
    if not attr:
        raise ValueError(f"attribute reference must be 'role.attribute', got {ref!r}")
    return role, attr


def _fact_result(
    model: StarModel,
    fact: Fact,
    measures: Sequence[Measure],
    attributes: Sequence[str],
    filters: Mapping[str, Sequence[object]],
) -> DataFrame:
    roles = {_split_attr(a)[0] for a in list(attributes) + list(filters)}
    for role in roles:
        if role not in fact.links:
            raise UnrelatedDimensionError(f"fact {fact.name!r} has no link to {role!r}")
    fitting = [x for x in model.summaries if x.fact == fact.name and x.covers(measures, [*attributes, *filters])]
    summary = min(fitting, key=lambda x: x.rows, default=None)
    rows = _sliced(model, fact, model.table(summary.table if summary else fact.name), filters)
    partial = []
    for m in measures:
        if m.function == "sum":
            partial.append(F.sum(m.column).alias(m.name))
        elif m.function == "count":
            partial.append((F.sum(summary.lines) if summary else F.count(F.lit(1))).alias(m.name))
        else:
            raise ValueError(f"measure {m.name!r}: unsupported function {m.function!r}")
    shown = sorted({_split_attr(a)[0] for a in attributes})
    pre = rows.groupBy(*sorted({fact.links[r][1] for r in shown})).agg(*partial)
    for role in shown:
        dim_name, fk = fact.links[role]
        dim = model.dimensions[dim_name]
        wanted = sorted({_split_attr(a)[1] for a in attributes if _split_attr(a)[0] == role})
        members = model.table(dim_name).select(F.col(dim.key).alias(fk), *[F.col(a).alias(f"{role}.{a}") for a in wanted])
        pre = pre.join(F.broadcast(members) if dim.small else members, fk, "inner")
    return pre


def _sliced(model: StarModel, fact: Fact, rows: DataFrame, filters: Mapping[str, Sequence[object]]) -> DataFrame:
    """Fact rows whose members pass all slicers, before anything is summed."""
    for role in sorted({_split_attr(ref)[0] for ref in filters}):
        dim_name, fk = fact.links[role]
        dim = model.dimensions[dim_name]
        members = model.table(dim_name)
        for ref, values in filters.items():
            if _split_attr(ref)[0] == role:
                members = members.where(F.col(_split_attr(ref)[1]).isin(list(values)))
        stored_by = {column: _split_attr(ref)[1] for ref, column in fact.partitions.items() if _split_attr(ref)[0] == role}
        members = members.select(F.col(dim.key).alias(fk), *[F.col(attribute).alias(column) for column, attribute in stored_by.items()])
        rows = rows.join(F.broadcast(members) if dim.small else members, [fk, *stored_by], "left_semi")
    return rows


def cube_query(
    model: StarModel,
    measures: Sequence[str],
    attributes: Sequence[str] = (),
    filters: Mapping[str, Sequence[object]] | None = None,
    totals: str = "none",
) -> DataFrame:
    """Answer an ad-hoc browse: measures by any mix of attributes and slicers.

    ``attributes`` and ``filters`` name ``role.attribute``; output columns keep
    those names.  ``totals`` is ``"none"`` (finest grain), ``"rollup"`` (a
    hierarchy in the given order) or ``"cube"`` (every attribute optionally
    totalled); with totals a ``totals`` bit mask column tells subtotals apart.
    Measures of two facts are each aggregated on their own and then set side
    by side (drill-across), so neither fact multiplies the other.  A question that
    a stored summary covers is answered from the smallest such summary.  A dimension
    unrelated to a measure's fact raises :class:`UnrelatedDimensionError`.
    """
    filters = dict(filters or {})
    by_fact: dict[str, list[Measure]] = {}
    for name in measures:
        m = model.measures[name]
        by_fact.setdefault(m.fact, []).append(m)
    names = [f"`{a}`" for a in attributes]
    results = []
    for fact_name, ms in by_fact.items():
        pre = _fact_result(model, model.facts[fact_name], ms, attributes, filters)
        final = [F.sum(m.name).alias(m.name) for m in ms]
        if totals == "none" or not attributes:
            res = pre.groupBy(*names).agg(*final)
        elif totals == "rollup":
            res = pre.rollup(*names).agg(*final, F.grouping_id(*names).cast("int").alias("totals"))
        elif totals == "cube":
            res = pre.cube(*names).agg(*final, F.grouping_id(*names).cast("int").alias("totals"))
        else:
            raise ValueError(f"totals must be none, rollup or cube, not {totals!r}")
        results.append(res)
    out = results[0]
    keys = list(attributes) + (["totals"] if totals != "none" and attributes else [])
    for res in results[1:]:
        out = drill_across(out, res, keys)
    return out
