"""Keys, dimensions, lookups, quality checks and OLAP operators on small built rows."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.dimensions import calendar_dimension, extend_dimension, first_per_key
from starloom.operators.keys import surrogate_keys
from starloom.operators.lookups import MissingMemberError, lookup_redirect, lookup_strict, pair_by_position
from starloom.operators.olap import (
    Dimension,
    Fact,
    Measure,
    StarModel,
    UnrelatedDimensionError,
    cube_query,
    drill_across,
    rollup_levels,
    running_contribution,
    share_of_total,
    top_k,
)
from starloom.operators.quality import attribute_versions, duplicate_keys, enforce_columns, orphan_keys


def test_surrogate_keys_do_not_depend_on_partitions(spark):
    codes = spark.createDataFrame([(f"C{i:05d}",) for i in range(997, 0, -1)], "code string")
    results = []
    for parts in (1, 3, 11):
        keyed = surrogate_keys(codes.repartition(parts), ["code"], "k", partitions=parts)
        results.append(sorted((r.code, r.k) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    assert [k for _, k in results[0]] == list(range(1, 998))


def test_extend_dimension_keeps_stored_members(spark):
    stored = spark.createDataFrame([("B", "old", 1), ("D", "old", 2)], "code string, name string, k long")
    batch = spark.createDataFrame([("A", "new"), ("B", "changed"), ("C", "new")], "code string, name string")
    fresh = extend_dimension(stored, batch, ["code"], "k")
    assert sorted((r.code, r.name, r.k) for r in fresh.collect()) == [("A", "new", 3), ("C", "new", 4)]


def test_first_per_key_takes_earliest_row_and_skips_null_keys(spark):
    rows = [("AV", "AVIA", 2), ("AV", "Avia", 1), (None, "x", 0), ("ZZ", None, 5), ("ZZ", "late", 6)]
    df = spark.createDataFrame(rows, "code string, name string, line long")
    got = sorted(tuple(r) for r in first_per_key(df, ["code"], "line", ["name"]).collect())
    assert got == [("AV", "Avia"), ("ZZ", None)]


def test_positional_pairing_matches_values(spark):
    flights = spark.createDataFrame([(3, "x"), (1, "y"), (9, "z"), (1, "y2")], "record_id long, f string")
    tickets = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "line_no long, t string")
    got = sorted((r.record_id, r.f, r.t) for r in pair_by_position(flights, tickets, "record_id").collect())
    assert got == [(1, "y", "a"), (1, "y2", "a"), (3, "x", "c")]


def test_lookups(spark):
    dim = spark.createDataFrame([("P1", 1), ("P2", 2)], "code string, k long")
    facts = spark.createDataFrame([("P1",), ("p1",), (None,), ("P2",)], "code string")
    hit, miss = lookup_redirect(facts, dim, {"code": "code"}, "k")
    assert sorted(r.code for r in hit.collect()) == ["P1", "P2"]
    assert miss.count() == 2
    with pytest.raises(MissingMemberError):
        lookup_strict(facts, dim, {"code": "code"}, "k")
    folded, _ = lookup_redirect(facts, dim, {"code": "code"}, "k", fold_case=True)
    assert folded.count() == 3


def test_calendar_covers_both_ends(spark):
    import datetime as dt

    cal = calendar_dimension(spark, dt.date(2015, 1, 1), dt.date(2030, 12, 31))
    agg = cal.agg(F.count("*"), F.min("date_key"), F.max("date_key")).first()
    assert tuple(agg) == (5844, 20150101, 20301231)
    march = cal.where("date_key = 20200301").first()
    assert (march.month_name, march.quarter, march.day) == ("March", 1, 1)


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "b", "x"), (2, None, "y")], "k int, name string, code string")
    assert [r.k for r in duplicate_keys(df, ["k"]).collect()] == [1]
    good, bad = enforce_columns(df, {"name_missing": F.col("name").isNull(), "code_missing": F.col("code").isNull()})
    assert good.count() == 1
    assert sorted(tuple(r.reasons) for r in bad.collect()) == [("code_missing",), ("name_missing",)]
    dim = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in orphan_keys(df, "k", dim, "k").collect()] == [2]
    versions = attribute_versions(df, "k", ["name"], "thing").collect()
    assert [(r.code, r.versions, r.lines) for r in versions] == [(1, 2, 2)]


def test_rollup_levels_sum_to_parents(spark):
    rows = [(2020, 1, 10), (2020, 2, 5), (2021, 1, 7), (None, 1, 1)]
    df = spark.createDataFrame(rows, "y int, m int, v long")
    out = rollup_levels(df, ["y", "m"], ["year", "month"], [F.sum("v").alias("v")])
    got = {(r.hier_level, r.y, r.m): r.v for r in out.collect()}
    assert got[("all", None, None)] == 23
    assert got[("year", 2020, None)] == 15
    assert got[("year", None, None)] == 1  # a NULL year is its own member, not the total
    assert got[("month", 2020, 2)] == 5


def test_dashboard_shapes(spark):
    df = spark.createDataFrame([("b", 30), ("a", 30), ("c", None)], "name string, rev long")
    ranked = top_k(df, [F.col("rev").desc_nulls_last(), F.col("name")], 2).collect()
    assert [(r.position, r.name) for r in ranked] == [(1, "a"), (2, "b")]
    steps = running_contribution(df, "rev", [F.coalesce("rev", F.lit(0)).desc(), F.col("name")]).orderBy("step").collect()
    assert [(r.step, r.name, r.start_value, r.end_value) for r in steps] == [
        (1, "a", 0, 30), (2, "b", 30, 60), (3, "c", 60, 60),
    ]
    shares = {r.name: r.share for r in share_of_total(df.where("rev is not null"), "rev").collect()}
    assert shares == {"a": 0.5, "b": 0.5}


def test_drill_across_and_cube_query(spark):
    dims = {"cal": Dimension("cal", "day", ("year",), small=True), "prod": Dimension("prod", "pk", ("cat",))}
    facts = {
        "buy": Fact("buy", {"cal": ("cal", "day"), "prod": ("prod", "pk")}),
        "sell": Fact("sell", {"cal": ("cal", "day")}),
    }
    measures = {
        "bought": Measure("bought", "buy", "sum", "u"),
        "sold": Measure("sold", "sell", "sum", "u"),
        "sales": Measure("sales", "sell", "count"),
    }
    tables = {
        "cal": spark.createDataFrame([(1, 2020), (2, 2021)], "day int, year int"),
        "prod": spark.createDataFrame([(1, "x")], "pk int, cat string"),
        "buy": spark.createDataFrame([(1, 1, 10), (2, 1, 5)], "day int, pk int, u long"),
        "sell": spark.createDataFrame([(1, 3), (1, 4)], "day int, u long"),
    }
    model = StarModel(dims, facts, measures, tables)
    out = cube_query(model, ["bought", "sold", "sales"], ["cal.year"], totals="rollup")
    got = {(r["cal.year"], r.totals): (r.bought, r.sold, r.sales) for r in out.collect()}
    assert got == {(2020, 0): (10, 7, 2), (2021, 0): (5, None, None), (None, 1): (15, 7, 2)}
    with pytest.raises(UnrelatedDimensionError):
        cube_query(model, ["sold"], ["prod.cat"])
    left = spark.createDataFrame([("a", 1)], "k string, x int")
    right = spark.createDataFrame([("b", 2)], "k string, y int")
    assert drill_across(left, right, ["k"]).count() == 2
