"""Cube questions answered from a stored summary, and slicers that read only what they need."""

import datetime as dt
import re

from pyspark.sql import functions as F

from starloom.operators.olap import cube_query
from starloom.plans import jobs, retail, retail_summary
from starloom.plans.retail_reports import retail_model
from starloom.sources.feeds import read_named_feed

MEASURES = ["units_bought", "purchase_amount", "purchase_lines", "unit_cost_sum", "units_sold", "sales_amount", "sales_lines", "unit_price_sum"]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


def _tables(df):
    """The folders below the warehouse that a query reads."""
    return {part for file in df.inputFiles() for part in file.split("/")}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_the_summary_answers_as_the_facts_do_and_follows_new_loads(spark, data_dir, warehouse):
    feeds = f"{data_dir}/sf0.001"
    bought, sold = read_named_feed(spark, feeds, "purchase_feed"), read_named_feed(spark, feeds, "sales_feed")
    retail.load_purchases(bought, warehouse)
    retail.load_sales(sold.where("line_no <= 500"), warehouse)
    facts = retail_model(warehouse)
    retail_summary.refresh(warehouse)
    size = warehouse.read(retail_summary.SUMMARY).count()
    retail_summary.refresh(warehouse)
    assert warehouse.read(retail_summary.SUMMARY).count() == size  # nothing new, nothing written

    retail.load_sales(sold.where("line_no > 500"), warehouse)
    facts, stored = retail_model(warehouse), retail_model(warehouse)
    facts.summaries = []
    assert warehouse.read(retail_summary.SUMMARY).count() > size
    for attributes, filters, totals in [
        (["calendar.year", "branch.region"], {}, "rollup"),
        (["product.categoria", "calendar.month"], {"calendar.year": [2019, 2020], "branch.region": ["CENTRO", "Central", "NORTE"]}, "none"),
        ([], {}, "none"),
    ]:
        answer = cube_query(stored, MEASURES, attributes, filters, totals)
        assert _rows(answer) == _rows(cube_query(facts, MEASURES, attributes, filters, totals))
        assert _tables(answer) & {"retail_summary", "purchase_fact", "sales_fact"} == {"retail_summary"}
    daily = cube_query(stored, ["units_sold"], ["calendar.full_date"])  # finer than the summary
    assert "sales_fact" in _tables(daily)


def test_slicers_on_the_calendar_read_only_the_folders_of_their_years(spark, data_dir):
    wh = jobs.retail_warehouse(spark, f"{data_dir}/sf0.001")
    for slicer, pruned in [({"calendar.year": [2020]}, "year#\\d+ = 2020"), ({"calendar.full_date": [dt.date(2020, 3, 2), dt.date(2020, 3, 3)]}, "dynamicpruning")]:
        answer = cube_query(retail_model(wh), ["units_sold"], ["product.categoria"], slicer)
        assert re.search(rf"PartitionFilters: \[[^]]*{pruned}", _plan(answer))
        members = retail.calendar(wh).where(F.col(next(iter(slicer)).split(".")[1]).isin(next(iter(slicer.values()))))
        sold = retail.sales(wh).join(members.select("date_key"), "date_key").agg(F.sum("units")).first()[0]
        assert sum(r.units_sold for r in answer.collect()) == (sold or 0)


def test_delivered_lines_reach_the_summary_once(spark, data_dir):
    feeds = f"{data_dir}/sf0.001"
    summary = jobs.retail_summary_refresh(spark, feeds).agg(F.sum("purchase_lines"), F.sum("purchase_amount"), F.sum("sales_lines"), F.sum("sales_amount")).first()
    report = {r.feed: (r.n, r.money) for r in jobs.retail_delivery_load(spark, feeds).groupBy("feed").agg(F.sum("loaded_lines").alias("n"), F.sum("amount").alias("money")).collect()}
    assert tuple(summary) == (*report["purchases"], *report["sales"])
