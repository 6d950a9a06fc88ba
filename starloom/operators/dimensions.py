"""Dimension building: members, first-row-wins attributes, keys and extension."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.parse import date_key, datetime_key, truncate_to_second
from starloom.operators.keys import next_key, surrogate_keys
from starloom.session import run_concurrently
from starloom.sources.warehouse import Warehouse


def first_per_key(df: DataFrame, key: Sequence[str], order: str | Column, attributes: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the attributes of the row first in ``order``.

    Runs as an aggregation (``min_by``), so map-side partial aggregation
    reduces each key to one row per input partition before the shuffle: a hot
    key never gathers all its rows on one task.  ``order`` must be unique
    within a key (a feed's line number) for the choice to be repeatable.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    present = df
    for k in key:
        present = present.where(F.col(k).isNotNull())
    if not attributes:
        return present.select(*key).distinct()
    payload = F.struct(*[F.col(a) for a in attributes])
    picked = present.groupBy(*key).agg(F.min_by(payload, order_col).alias("_first"))
    return picked.select(*key, *[F.col(f"_first.{a}").alias(a) for a in attributes])


def timestamp_members(df: DataFrame, role_columns: Sequence[str], name: str = "dt") -> DataFrame:
    """Distinct non-NULL timestamps of several roles, truncated to the second, with parts."""
    members = df.select(F.explode(F.array(*[truncate_to_second(c) for c in role_columns])).alias(name))
    return members.where(F.col(name).isNotNull()).distinct().select(
        F.col(name),
        datetime_key(name).alias("datetime_key"),
        F.year(name).alias("year"),
        F.month(name).alias("month"),
        F.dayofmonth(name).alias("day"),
        F.hour(name).alias("hour"),
        F.minute(name).alias("minute"),
    )


def extend_dimension(
    stored: DataFrame | None,
    candidates: DataFrame,
    natural_key: Sequence[str],
    key: str,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """New members only, keyed above every stored key.

    Insert-only: a stored member keeps its key and attributes even when the
    candidates disagree.  New members are numbered in ``order`` (the natural
    key by default) from ``max(stored key) + 1``.  ``stored=None`` means the
    dimension has never been written: every candidate is new and keys start at 1.
    """
    if stored is None:
        return surrogate_keys(candidates, list(order or natural_key), key, start=1)
    fresh = candidates.join(stored.select(*natural_key), list(natural_key), "left_anti")
    start = next_key(stored, key)
    return surrogate_keys(fresh, list(order or natural_key), key, start=start)


@dataclass(frozen=True)
class MemberSource:
    """How loaded rows name the members of a stored dimension.

    ``codes`` holds the natural key, in one column per role.  ``attributes`` are worked out on the first row that names the
    member; rows where ``spare`` is true count only if no other row names it.
    """

    table: str
    schema: T.StructType
    natural: str
    key: str
    codes: tuple[str, ...]
    attributes: Mapping[str, Column] = field(default_factory=dict)
    spare: Column | None = None


#: Added to the order of spare rows, so that they come after all others.
_SPARE = 1 << 61


def extend_dimensions(wh: Warehouse, rows: DataFrame, order: str | Column, sources: Sequence[MemberSource]) -> None:
    """Extend several stored dimensions from the same rows, insert-only: stored members keep key and attributes.

    The rows are read once to find the first row of every member of all dimensions, by a hash aggregation that a hot member
    enters once per task, and once more to fetch the attributes of new members.  New members are numbered together, in order of
    their codes, each dimension from its next free key.  ``order`` is a whole number below 2**61, unique among the rows.
    """
    at = (F.col(order) if isinstance(order, str) else order).cast("bigint")
    named = [
        F.struct(F.lit(s.table).alias("dimension"), F.col(c).alias("code"), (at if s.spare is None else at + F.when(s.spare, _SPARE).otherwise(0)).alias("at"))
        for s in sources for c in s.codes
    ]
    first = rows.select(F.explode(F.array(*named)).alias("m")).select("m.*").where("code is not null")
    first = first.groupBy("dimension", "code").agg(F.min("at").alias("at"))
    stored = None
    for s in sources:
        one = wh.read(s.table, s.schema).select(F.lit(s.table).alias("dimension"), F.col(s.natural).alias("code"), F.col(s.key).alias("key"))
        stored = one if stored is None else stored.unionByName(one)
    new = surrogate_keys(first.join(stored.select("dimension", "code"), ["dimension", "code"], "left_anti"), ["dimension", "code"], "n")

    tops = stored.groupBy("dimension").agg(F.max("key").alias("top"))
    starts = new.groupBy("dimension").agg(F.min("n").alias("start")).join(tops, "dimension", "left")
    keyed = new.join(F.broadcast(starts), "dimension")  # a row per dimension
    keyed = keyed.select("dimension", "code", F.col("at").bitwiseAND(F.lit(_SPARE - 1)).alias("at"), (F.coalesce("top", F.lit(0)) + F.col("n") - F.col("start") + 1).alias("key"))
    attributes = {f"{s.table}_{name}": value for s in sources for name, value in s.attributes.items()}
    staged = f"_new_members/{uuid.uuid4().hex[:12]}"
    if attributes:
        # Once the members are stored, Spark knows how few they are, and picks their rows where these are instead of moving all rows.
        wh.overwrite(keyed, f"{staged}_codes")
        keyed = wh.read(f"{staged}_codes", keyed.schema)
        named = rows.select(at.alias("at"), *[value.alias(name) for name, value in attributes.items()])
        keyed = keyed.join(named.join(keyed.select("at"), "at", "left_semi"), "at", "left")
    wh.overwrite(keyed, staged)

    def store(s: MemberSource) -> None:
        values = {s.natural: F.col("code"), s.key: F.col("key"), **{name: F.col(f"{s.table}_{name}") for name in s.attributes}}
        members = wh.read(staged, keyed.schema).where(F.col("dimension") == s.table)
        wh.append(members.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in s.schema]), s.table)

    run_concurrently([lambda s=s: store(s) for s in sources])


def calendar_dimension(spark: SparkSession, start: _dt.date, end: _dt.date, month_names: str = "MMMM") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed ``yyyymmdd``.

    Its size is fixed by the range (5,844 rows for 2015-2030), which is what
    makes broadcasting it to fact scans safe.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date")
    )
    return days.select(
        date_key("full_date").alias("date_key"),
        F.col("full_date"),
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", month_names).alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
    )
