"""Lookups of surrogate keys and the feed-pairing join.

All are equi-joins.  A dimension holds one row per natural key, so a lookup
never multiplies fact rows.  Join strategy is left to Catalyst and adaptive
execution: small dimensions become broadcast hash joins at run time, large
ones (passengers, customers) stay sort-merge joins with skew splitting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingMemberError(RuntimeError):
    """A strict lookup found codes with no dimension member."""


def _keyed(dim: DataFrame, on: Mapping[str, str], key: str, alias: str | None) -> DataFrame:
    cols = [F.col(dim_col).alias(f"_lk_{fact_col}") for fact_col, dim_col in on.items()]
    return dim.select(*cols, F.col(key).alias(alias or key))


def _condition(df: DataFrame, keyed: DataFrame, on: Mapping[str, str], fold_case: bool):
    conds = []
    for fact_col in on:
        left, right = df[fact_col], keyed[f"_lk_{fact_col}"]
        if fold_case:
            left, right = F.lower(left), F.lower(right)
        conds.append(left == right)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def lookup_keep(
    df: DataFrame, dim: DataFrame, on: Mapping[str, str], key: str, alias: str | None = None, fold_case: bool = False
) -> DataFrame:
    """Add the member's key; a miss (or a NULL code) gives NULL."""
    keyed = _keyed(dim, on, key, alias)
    joined = df.join(keyed, _condition(df, keyed, on, fold_case), "left")
    return joined.drop(*[f"_lk_{c}" for c in on])


def lookup_redirect(
    df: DataFrame, dim: DataFrame, on: Mapping[str, str], key: str, alias: str | None = None, fold_case: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split into (matched rows with the key, unmatched rows) from one left join."""
    out = lookup_keep(df, dim, on, key, alias, fold_case)
    name = alias or key
    return out.where(F.col(name).isNotNull()), out.where(F.col(name).isNull()).drop(name)


def lookup_strict(
    df: DataFrame, dim: DataFrame, on: Mapping[str, str], key: str, alias: str | None = None, fold_case: bool = False
) -> DataFrame:
    """Add the key; raise before anything is written if any row misses.

    The check is an explicit action: a failing expression in an unused column
    would be pruned by the optimizer.
    """
    out = lookup_keep(df, dim, on, key, alias, fold_case)
    name = alias or key
    misses = out.where(F.col(name).isNull()).select(*on.keys()).distinct().limit(5).collect()
    if misses:
        raise MissingMemberError(f"codes with no member: {[tuple(r) for r in misses]}")
    return out


def pair_by_position(keyed: DataFrame, unkeyed: DataFrame, key: str, position: str = "line_no") -> DataFrame:
    """Inner-join rows whose ``key`` value equals the other feed's row position.

    The n-th row of ``unkeyed`` (by ``position``) meets every ``keyed`` row whose
    ``key`` is n; unmatched rows on either side vanish.  Both sides shuffle on
    the join key, so the result does not depend on file splits.
    """
    return keyed.join(unkeyed, keyed[key] == unkeyed[position], "inner")
