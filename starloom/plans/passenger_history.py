"""Versions of passengers over time, so that each ticket counts under what held when it was booked.

The passenger dimension keeps the first attributes it saw.  This history keeps them all: a passenger's tickets are put in
order of booking, a missing value is filled from the passenger's earlier tickets, and a new version starts wherever gender,
age or nationality then differ from the ticket before.  A value that returns later makes a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans import flights
from starloom.sources.warehouse import Warehouse

HISTORY = "passenger_history"
TICKET_VERSION = "ticket_passenger_version"
ATTRIBUTES = ["passenger_gender", "passenger_age", "passenger_nationality"]


def ticket_versions(tickets: DataFrame) -> DataFrame:
    """The version of its passenger that each ticket belongs to, with the attributes that held at booking.

    ``tickets`` have a ``record_id``, ``passenger_id``, ``booking_datetime`` and their own attributes.  Windows hold the
    tickets of one passenger.
    """
    order = Window.partitionBy("passenger_id").orderBy("booking_datetime", "record_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    known = {c: F.last(c, ignorenulls=True).over(so_far) for c in ATTRIBUTES[1:]}
    gender = F.last(F.nullif("passenger_gender", F.lit(flights.UNKNOWN_GENDER)), ignorenulls=True).over(so_far)
    filled = tickets.withColumns({"passenger_gender": F.coalesce(gender, F.lit(flights.UNKNOWN_GENDER)), **known})
    changed = F.row_number().over(order) == 1
    for c in ATTRIBUTES:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(order))
    marked = filled.withColumn("_changed", changed.cast("int"))
    version = F.sum("_changed").over(so_far).cast("int").alias("version")
    return marked.select("record_id", "passenger_id", version, "booking_datetime", *ATTRIBUTES)


def build_history(wh: Warehouse, pairs: DataFrame) -> DataFrame:
    """Store the history of all passengers with a loaded ticket, and each ticket's version; returns the history.

    ``pairs`` are the cleaned pairs that the ticket fact was loaded from; those it did not store are left out.
    """
    stored = flights.table(wh, "ticket_fact").select("record_id", "flight_line_no")
    tickets = pairs.join(stored, ["record_id", "flight_line_no"], "left_semi")
    versions = ticket_versions(tickets.select("record_id", "passenger_id", "booking_datetime", *ATTRIBUTES))
    wh.overwrite(versions, TICKET_VERSION)
    periods = wh.read(TICKET_VERSION).groupBy("passenger_id", "version", *ATTRIBUTES).agg(
        F.min("booking_datetime").alias("valid_from"), F.count(F.lit(1)).alias("tickets")
    )
    until = F.lead("valid_from").over(Window.partitionBy("passenger_id").orderBy("version"))
    wh.overwrite(periods.select("passenger_id", "version", "valid_from", until.alias("valid_to"), *ATTRIBUTES, "tickets"), HISTORY)
    return wh.read(HISTORY)
