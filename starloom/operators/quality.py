"""Constraint checks and load audits as distributed jobs.

Parquet enforces no keys, so primary, unique and foreign keys are checked by
aggregations and anti-joins.  Each check returns the offending rows (small by
nature) instead of collecting data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enforce_columns(df: DataFrame, rules: Mapping[str, Column], reasons: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) by named rules; a rule is a Column true when broken.

    Rejected rows carry the names of every broken rule, in ``rules`` order.
    """
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    tagged = df.withColumn(reasons, broken)
    return tagged.where(F.size(reasons) == 0).drop(reasons), tagged.where(F.size(reasons) > 0)


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (primary or unique key violations)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def orphan_keys(fact: DataFrame, fk: str, dim: DataFrame, key: str) -> DataFrame:
    """Non-NULL foreign key values of ``fact`` with no member in ``dim``, with row counts."""
    present = fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    return present.join(dim.select(F.col(key).alias(fk)), fk, "left_anti")


def unmatched_codes(rows: DataFrame, code: str, members: DataFrame, member_code: str, label: str) -> DataFrame:
    """Distinct codes of ``rows`` (NULL included, as one code) equal to no member code.

    Rows are counted per code first, so the anti-join sees one row per code.
    """
    per_code = rows.groupBy(F.col(code).alias("code")).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    known = members.select(F.col(member_code).alias("code")).where(F.col("code").isNotNull())
    return per_code.join(known, "code", "left_anti").select(F.lit(label).alias("relationship"), "code", "lines")


def attribute_versions(rows: DataFrame, code: str, attributes: Sequence[str], label: str) -> DataFrame:
    """Codes whose rows carry more than one distinct attribute tuple (compared exactly).

    Two aggregations (per code and tuple, then per code) keep a hot code's rows
    spread over partial aggregates.
    """
    present = rows.where(F.col(code).isNotNull())
    per_tuple = present.groupBy(code, *attributes).agg(F.count(F.lit(1)).alias("_n"))
    per_code = per_tuple.groupBy(code).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"), F.sum("_n").cast("bigint").alias("lines")
    )
    return per_code.where(F.col("versions") > 1).select(F.lit(label).alias("dimension"), F.col(code).alias("code"), "versions", "lines")
