"""Deliveries of delimited flight and ticket files into one growing ticket fact.

Every delivery brings both files, with lines and records numbered from 1 again,
so a ticket is known by its delivery and its record.  Cleaning, dimensions and
the choice among repeated records are those of the flight load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans import flights
from starloom.sources.deliveries import file_lines, line_order
from starloom.sources.feeds import FLIGHT_FEED_SCHEMA, TICKET_FEED_SCHEMA
from starloom.sources.warehouse import Warehouse

FACT = "delivered_ticket_fact"
FACT_SCHEMA = T.StructType([T.StructField("delivery_id", T.LongType()), *flights.FACT_SCHEMA.fields])
RECORD = ("delivery_id", "record_id")


@dataclass
class FlightDeliveryLoad:
    """Stored tickets, pairs that were not stored with their reasons, and deliveries that added nothing."""

    loaded: DataFrame
    rejects: DataFrame
    failed: DataFrame


def _staged(wh: Warehouse, rows: DataFrame, name: str) -> DataFrame:
    wh.overwrite(rows, name)
    return wh.read(name, rows.schema)


def load_flight_deliveries(deliveries: DataFrame, wh: Warehouse) -> FlightDeliveryLoad:
    """Load ``deliveries`` (``delivery_id``, ``flights_csv``, ``tickets_csv``) into the ticket star.

    A delivery fails as a whole, and adds nothing, when a line of it has more fields than its header or a value is wider
    than its column.  Members and tickets already stored stay as they are, so loading a delivery again adds nothing.
    """
    flight_columns = [c for c in FLIGHT_FEED_SCHEMA.fieldNames() if c != "line_no"]
    ticket_columns = [c for c in TICKET_FEED_SCHEMA.fieldNames() if c != "line_no"]
    flight_lines = _staged(wh, file_lines(deliveries, "flights_csv", flight_columns, ",", quoted=True, skip_blank=True), "_delivered_flights")
    ticket_lines = _staged(wh, file_lines(deliveries, "tickets_csv", ticket_columns, ";", quoted=True, skip_blank=True), "_delivered_tickets")

    flight = flight_lines.withColumnRenamed("line_no", "flight_line_no").withColumn("record_id", F.col("record_id").try_cast("bigint"))
    ticket = ticket_lines.drop("surplus_fields").withColumnRenamed("line_no", "record_id")
    raw = flight.drop("surplus_fields").join(ticket, list(RECORD))
    pairs = _staged(wh, flights.clean_raw_pairs(raw, [*RECORD, "flight_line_no"]), "_delivered_pairs")

    too_wide = F.lit(False)
    for column, width in flights.FLIGHT_WIDTHS.items():
        too_wide = too_wide | F.coalesce(F.length(column) > width, F.lit(False))
    surplus = flight_lines.select("delivery_id", "surplus_fields").union(ticket_lines.select("delivery_id", "surplus_fields"))
    broken = surplus.where("surplus_fields > 0").select("delivery_id", F.lit("surplus fields").alias("reason"))
    broken = broken.union(pairs.where(too_wide).select("delivery_id", F.lit("value too wide").alias("reason")))
    failed = _staged(wh, broken.groupBy("delivery_id").agg(F.min("reason").alias("reason")), "_failed_deliveries")

    pairs = pairs.join(failed, "delivery_id", "left_anti")
    flights.store_dimensions(wh, pairs, line_order("flight_line_no"))
    chosen = flights.chosen_pairs(pairs, RECORD)
    new = chosen.join(wh.read(FACT, FACT_SCHEMA).select(*RECORD), list(RECORD), "left_anti")
    wh.append(flights.resolve_keys(wh, new, FACT_SCHEMA.fieldNames()), FACT)
    return FlightDeliveryLoad(delivered_tickets(wh), flights.reject_reasons(pairs, chosen, ["delivery_id"]), failed)


def delivered_tickets(wh: Warehouse) -> DataFrame:
    """The stored tickets of all deliveries with natural values."""
    return flights.with_natural_values(wh, wh.read(FACT, FACT_SCHEMA)).select(
        *RECORD, "passenger_id", "airline_code", "airline_name", "origin_airport", "destination_airport", "booking_datetime",
        "departure_datetime", "status", "ticket_price", "ticket_price_usd_est", "delay_min", "bags_checked",
    )
