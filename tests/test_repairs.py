"""Loads that stop half-way, numbers that do not fit, and feeds that change."""

import os

import pytest
from pyspark.sql import functions as F

from starloom.functions.parse import truncate_number
from starloom.plans import flights, retail
from starloom.sources.feeds import FeedFormatError, read_named_feed


def test_reasons_are_listed_alphabetically():
    assert list(flights.MANDATORY) == sorted(flights.MANDATORY)


def test_fractions_of_minutes_are_cut_off(spark):
    rows = spark.createDataFrame([("12.5",), ("-3.9",), ("135.0",), ("n/a",), (None,)], "t string")
    assert [r.n for r in rows.select(truncate_number("t").alias("n")).collect()] == [12, -3, 135, None, None]


def test_first_write_without_its_marker_still_counts(spark, warehouse):
    rows = spark.createDataFrame([(1,), (2,)], "k long")
    warehouse.append(rows, "members")
    os.remove(f"{warehouse.root}/members/_SUCCESS")
    assert warehouse.exists("members")
    assert warehouse.read("members").count() == 2


@pytest.mark.parametrize("column,value", [("costo_unitario", "250000000.00"), ("unidades", "12x")])
def test_numbers_that_do_not_fit_fail_the_cleaning_and_the_load(spark, warehouse, data_dir, column, value):
    feed = read_named_feed(spark, f"{data_dir}/sf0.001", "purchase_feed")
    broken = feed.withColumn(column, F.when(F.col("line_no") == 3, F.lit(value)).otherwise(F.col(column)))
    with pytest.raises(FeedFormatError):
        retail.clean_purchase_lines(broken)
    with pytest.raises(FeedFormatError):
        retail.load_purchases(broken, warehouse)


def test_a_date_of_spaces_fails_and_an_empty_one_does_not(spark, data_dir):
    feed = read_named_feed(spark, f"{data_dir}/sf0.001", "purchase_feed").limit(20)
    retail.clean_purchase_lines(feed.withColumn("fecha", F.lit("")))
    with pytest.raises(retail.BadDateError):
        retail.clean_purchase_lines(feed.withColumn("fecha", F.lit("  ")))


def test_feeds_are_cleaned_before_they_are_paired(spark, data_dir):
    feeds = [read_named_feed(spark, f"{data_dir}/sf0.001", name) for name in ("flight_feed", "ticket_feed")]
    plan = flights.clean_pairs(*feeds)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp") == 6 and plan.index("Join") < plan.index("gettimestamp")
