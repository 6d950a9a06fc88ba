"""Both warehouses from delimited files by path."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import flights, retail
from starloom.sources.feeds import FEED_SCHEMAS, csv_scan_typed
from starloom.sources.warehouse import Warehouse


@dataclass
class FileLoad:
    flights: flights.FlightLoad
    purchases: retail.RetailLoad
    sales: retail.RetailLoad


def load_files(spark: SparkSession, folder: str, flight_wh: Warehouse, retail_wh: Warehouse) -> FileLoad:
    """Load the files of the folders ``flight_feed``, ``ticket_feed``, ``purchase_feed`` and ``sales_feed`` below ``folder``.

    Tickets are separated by semicolons, the others by commas.  Flight and ticket values may be quoted, retail values may not.
    """
    def feed(name: str, sep: str = ",", quoted: bool = False) -> DataFrame:
        return csv_scan_typed(spark, f"{folder.rstrip('/')}/{name}", FEED_SCHEMAS[name], sep, quoted)

    return FileLoad(
        flights.load_flights(feed("flight_feed", quoted=True), feed("ticket_feed", ";", quoted=True), flight_wh),
        retail.load_purchases(feed("purchase_feed"), retail_wh),
        retail.load_sales(feed("sales_feed"), retail_wh),
    )


def rows_by_month(flight_wh: Warehouse, retail_wh: Warehouse) -> DataFrame:
    """Rows and amount that each fact holds per month, to reconcile with what was delivered; tickets go by booking month."""
    def side(fact: str, rows: DataFrame, day: F.Column, amount: str) -> DataFrame:
        month = rows.select(F.lit(fact).alias("fact"), F.floor(day / 10000).cast("int").alias("year"), F.floor(day / 100 % 100).cast("int").alias("month"), amount)
        return month.groupBy("fact", "year", "month").agg(F.count(F.lit(1)).alias("fact_rows"), F.sum(amount).cast("decimal(28,2)").alias("amount"))

    booked = F.floor(F.col("booking_datetime_key") / 1_000_000)
    out = side("ticket", flights.table(flight_wh, "ticket_fact"), booked, "ticket_price_usd_est")
    out = out.unionByName(side("purchase", retail.purchases(retail_wh), F.col("date_key"), "amount"))
    return out.unionByName(side("sales", retail.sales(retail_wh), F.col("date_key"), "amount"))
