"""Every job with reference SQL returns exactly what DuckDB computes from the raw feeds."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from starloom.plans import jobs
from starloom.plans.reference_sql import REFERENCE_SQL

FEEDS = ("flight_feed", "ticket_feed", "purchase_feed", "sales_feed")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for t in FEEDS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def smallest(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, smallest, name):
    con = _duck(smallest)
    expected = con.sql(REFERENCE_SQL[name])
    got = getattr(jobs, name)(spark, smallest)
    assert got.columns == expected.columns
    assert _rows(got.collect()) == _rows(expected.fetchall())


# The odd tables carry a sales line with no product code, which stops the
# sales load by design; these jobs need only the flight feeds or purchases.
PURCHASE_JOBS = {
    "purchase_feed_clean", "product_dimension", "branch_dimension", "supplier_dimension", "purchases_load",
    "purchase_rejects", "purchases_by_supplier", "units_bought_by_product_quarter", "units_bought_by_brand",
    "purchases_by_branch_supplier_year", "sales_orphan_codes", "retail_dimension_conflicts", "sales_feed_clean",
}
ODD_SAFE = [n for n in REFERENCE_SQL if n in PURCHASE_JOBS or n.startswith(("flight", "ticket", "top_", "revenue", "tickets", "avg_", "delay", "monthly", "airline", "gender", "rollup_flight", "rollup_airline", "rollup_demo", "passenger")) and n != "top_customers"]


@pytest.mark.parametrize("name", sorted(ODD_SAFE))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    con = _duck(folder)
    got = getattr(jobs, name)(spark, folder)
    assert _rows(got.collect()) == _rows(con.sql(REFERENCE_SQL[name]).fetchall())


def test_types_are_exact(spark, smallest):
    row = jobs.flight_scorecard(spark, smallest).first()
    assert isinstance(row.revenue_usd, Decimal)
    assert isinstance(jobs.flight_star_load(spark, smallest).first().booking_datetime, dt.datetime)
