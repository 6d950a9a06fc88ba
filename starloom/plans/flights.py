"""Flight-ticket warehouse: a flight feed and a ticket feed into one star.

The ticket feed has no key of its own: the ticket on line n belongs to the
flight records whose ``record_id`` is n.  Each such (ticket, flight row) pair
is cleaned, nine dimensions are extended insert-only from all pairs, and one
fact row per ``record_id`` is stored: its first pair, by flight line, whose
ten mandatory values are present.  Every other pair is returned as a reject
with its reasons.  Loads are insert-only, so a rerun adds nothing and a run
stopped part-way resumes without duplicates or key changes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.parse import coerce_integer, coerce_numeric, datetime_key, parse_decimal_comma, parse_timestamp, truncate_number
from starloom.functions.text import clean_code, map_categories
from starloom.operators.dimensions import MemberSource, extend_dimensions, timestamp_members
from starloom.operators.lookups import lookup_keep, pair_by_position
from starloom.sources.warehouse import Warehouse
from starloom.session import run_concurrently

log = logging.getLogger(__name__)

# Gender spellings (after trimming and upper-casing) and their codes; any
# other value, NULL included, becomes "U".
GENDER_CODES = {
    "M": "M", "MASCULINO": "M", "MALE": "M",
    "F": "F", "FEMENINO": "F", "FEMALE": "F",
    "X": "X", "NB": "X", "NOBINARIO": "X", "NO_BINARIO": "X", "NONBINARY": "X",
}
UNKNOWN_GENDER = "U"

#: Cleaned columns a ticket needs to be stored, in the order reasons list them.
MANDATORY = (
    "aircraft_type", "airline_code", "booking_datetime", "cabin_class", "currency",
    "destination_airport", "origin_airport", "passenger_id", "payment_method", "sales_channel",
)

# Widths of the stored flight columns (characters); a longer value fails the
# load before anything is written.
FLIGHT_WIDTHS = {
    "passenger_id": 36, "passenger_gender": 10, "passenger_nationality": 10, "airline_code": 10,
    "airline_name": 100, "origin_airport": 10, "destination_airport": 10, "aircraft_type": 20,
    "cabin_class": 20, "sales_channel": 20, "payment_method": 30, "currency": 10,
    "flight_number": 20, "seat": 10, "status": 20,
}


def flight_cleaning() -> dict[str, Column]:
    """Cleaned value of each flight feed column, as expressions over the raw row."""
    return {
        "airline_code": clean_code("airline_code"),
        "airline_name": F.col("airline_name"),
        "flight_number": F.col("flight_number"),
        "origin_airport": clean_code("origin_airport"),
        "destination_airport": clean_code("destination_airport"),
        "departure_datetime": parse_timestamp("departure_datetime"),
        "arrival_datetime": parse_timestamp("arrival_datetime"),
        "duration_min": truncate_number("duration_min"),
        "delay_min": F.coalesce(truncate_number("delay_min"), F.lit(0)),
        "aircraft_type": clean_code("aircraft_type"),
        "status": clean_code("status"),
        "cabin_class": clean_code("cabin_class"),
        "seat": F.col("seat"),
    }


def ticket_cleaning() -> dict[str, Column]:
    """Cleaned value of each ticket feed column, as expressions over the raw row."""
    return {
        "passenger_id": F.col("passenger_id"),
        "passenger_gender": map_categories(clean_code("passenger_gender"), GENDER_CODES, UNKNOWN_GENDER),
        "passenger_age": coerce_integer("passenger_age"),
        "passenger_nationality": clean_code("passenger_nationality"),
        "booking_datetime": parse_timestamp("booking_datetime"),
        "sales_channel": clean_code("sales_channel"),
        "payment_method": clean_code("payment_method"),
        "ticket_price": parse_decimal_comma("ticket_price", 18, 2),
        "ticket_price_usd_est": coerce_numeric("ticket_price_usd_est", 18, 2),
        "currency": clean_code("currency"),
        "bags_total": coerce_integer("bags_total"),
        "bags_checked": coerce_integer("bags_checked"),
    }


def clean_flight_rows(feed: DataFrame) -> DataFrame:
    """Typed staging rows of the flight feed, one per feed row."""
    return feed.select("line_no", "record_id", *[e.alias(c) for c, e in flight_cleaning().items()])


def clean_ticket_rows(feed: DataFrame) -> DataFrame:
    """Typed staging rows of the ticket feed, one per feed row."""
    return feed.select("line_no", *[e.alias(c) for c, e in ticket_cleaning().items()])


def pair_raw(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Raw (flight row, ticket) pairs: ticket line n with flight rows of record n."""
    f = flights.withColumnRenamed("line_no", "flight_line_no")
    t = tickets.withColumnRenamed("line_no", "ticket_line_no")
    return pair_by_position(f, t, "record_id", "ticket_line_no")


def clean_pairs(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Cleaned pairs; ``passenger_id`` is lower-cased so case variants are one passenger.

    Each feed is cleaned before they are paired, as typed values take less room in the shuffle than their text.
    """
    pairs = pair_raw(clean_flight_rows(flights), clean_ticket_rows(tickets).withColumn("passenger_id", F.lower("passenger_id")))
    return pairs.select("record_id", "flight_line_no", *flight_cleaning(), *ticket_cleaning())


def clean_raw_pairs(pairs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Raw pairs with every value cleaned; the columns in ``keep`` pass unchanged."""
    cleaned = {**flight_cleaning(), **ticket_cleaning()}
    cleaned["passenger_id"] = F.lower(F.col("passenger_id"))
    return pairs.select(*keep, *[e.alias(c) for c, e in cleaned.items()])


# -- warehouse tables ------------------------------------------------------
def _dim(key: str, *attrs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(a, t) for a, t in attrs] + [T.StructField(key, T.LongType())])


S, I = T.StringType(), T.IntegerType()
PASSENGER_SCHEMA = _dim("passenger_key", ("passenger_id", S), ("passenger_gender", S), ("passenger_age", I), ("passenger_nationality", S))
AIRLINE_SCHEMA = _dim("airline_key", ("airline_code", S), ("airline_name", S))
AIRPORT_SCHEMA = _dim("airport_key", ("airport_code", S))
DATETIME_SCHEMA = _dim(
    "datetime_key", ("dt", T.TimestampNTZType()), ("year", I), ("month", I), ("day", I), ("hour", I), ("minute", I)
)

#: The five single-code dimensions: name -> (code column of the pairs, key column).
CODE_DIMENSIONS = {
    "aircraft": ("aircraft_type", "aircraft_key"),
    "cabin": ("cabin_class", "cabin_key"),
    "sales_channel": ("sales_channel", "sales_channel_key"),
    "payment_method": ("payment_method", "payment_method_key"),
    "currency": ("currency", "currency_key"),
}
CODE_SCHEMAS = {name: _dim(key, (col, S)) for name, (col, key) in CODE_DIMENSIONS.items()}

FACT_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("flight_line_no", T.LongType()),
    T.StructField("passenger_key", T.LongType()), T.StructField("airline_key", T.LongType()),
    T.StructField("origin_airport_key", T.LongType()), T.StructField("destination_airport_key", T.LongType()),
    T.StructField("aircraft_key", T.LongType()), T.StructField("cabin_key", T.LongType()),
    T.StructField("sales_channel_key", T.LongType()), T.StructField("payment_method_key", T.LongType()),
    T.StructField("currency_key", T.LongType()), T.StructField("booking_datetime_key", T.LongType()),
    T.StructField("departure_datetime_key", T.LongType()), T.StructField("arrival_datetime_key", T.LongType()),
    T.StructField("flight_number", S), T.StructField("seat", S), T.StructField("status", S),
    T.StructField("ticket_price", T.DecimalType(18, 2)), T.StructField("ticket_price_usd_est", T.DecimalType(18, 2)),
    T.StructField("duration_min", I), T.StructField("delay_min", I),
    T.StructField("bags_total", I), T.StructField("bags_checked", I),
])

#: Table name -> schema of every flight table, dimensions first.
FLIGHT_TABLES = {
    "passenger": PASSENGER_SCHEMA, "airline": AIRLINE_SCHEMA, "airport": AIRPORT_SCHEMA,
    **CODE_SCHEMAS, "datetime": DATETIME_SCHEMA, "ticket_fact": FACT_SCHEMA,
}
#: Natural key of each flight dimension.
NATURAL_KEYS = {
    "passenger": "passenger_id", "airline": "airline_code", "airport": "airport_code", "datetime": "dt",
    **{name: col for name, (col, _) in CODE_DIMENSIONS.items()},
}
#: Surrogate key column of each flight dimension.
KEY_COLUMNS = {name: schema.fieldNames()[-1] for name, schema in FLIGHT_TABLES.items() if name != "ticket_fact"}

#: Columns of a loaded ticket with natural values.
LOADED_COLUMNS = [
    "record_id", "passenger_id", "airline_code", "origin_airport", "destination_airport", "aircraft_type",
    "cabin_class", "sales_channel", "payment_method", "currency", "booking_datetime", "departure_datetime",
    "arrival_datetime", "flight_number", "seat", "status", "ticket_price", "ticket_price_usd_est",
    "duration_min", "delay_min", "bags_total", "bags_checked",
]


def table(wh: Warehouse, name: str) -> DataFrame:
    return wh.read(name, FLIGHT_TABLES[name])


def create_tables(wh: Warehouse, database: str) -> None:
    """All flight tables, typed and empty, in the session's catalog; loads then fill them."""
    wh.create_tables(database, {name: (schema, ()) for name, schema in FLIGHT_TABLES.items()})


# -- dimension members -------------------------------------------------------
def member_sources() -> list[MemberSource]:
    """How cleaned pairs, rejected ones included, name the members of every dimension but the times."""
    codes = {"passenger": ("passenger_id",), "airline": ("airline_code",), "airport": ("origin_airport", "destination_airport")}
    codes |= {name: (column,) for name, (column, _) in CODE_DIMENSIONS.items()}
    return [
        MemberSource(
            name, FLIGHT_TABLES[name], NATURAL_KEYS[name], KEY_COLUMNS[name], columns,
            {c: F.col(c) for c in FLIGHT_TABLES[name].fieldNames() if c not in (NATURAL_KEYS[name], KEY_COLUMNS[name])},
        )
        for name, columns in codes.items()
    ]


def _store_times(wh: Warehouse, pairs: DataFrame) -> None:
    """New date-time members; their keys are the times themselves, so they need no numbering."""
    members = timestamp_members(pairs, ["booking_datetime", "departure_datetime", "arrival_datetime"])
    fresh = members.join(table(wh, "datetime").select("dt"), "dt", "left_anti")
    wh.append(fresh.select(DATETIME_SCHEMA.fieldNames()), "datetime")


def store_dimensions(wh: Warehouse, pairs: DataFrame, order: str | Column = "flight_line_no") -> None:
    """Extend all nine dimensions insert-only; of repeated members the first in ``order`` counts."""
    run_concurrently([lambda: extend_dimensions(wh, pairs, order, member_sources()), lambda: _store_times(wh, pairs)])


# -- checks ------------------------------------------------------------------
class WidthError(ValueError):
    """A value is wider than its stored column allows."""


def check_widths(pairs: DataFrame, widths: dict[str, int] = FLIGHT_WIDTHS) -> None:
    """Fail before writing when any value is wider than its column (one pass)."""
    row = pairs.agg(*[F.count_if(F.length(c) > w).alias(c) for c, w in widths.items()]).first().asDict()
    bad = {c: n for c, n in row.items() if n}
    if bad:
        raise WidthError(f"values wider than their columns (counts): {bad}")


def valid(pairs: DataFrame) -> Column:
    cond = F.lit(True)
    for c in MANDATORY:
        cond = cond & F.col(c).isNotNull()
    return cond


def chosen_pairs(pairs: DataFrame, record: Sequence[str] = ("record_id",)) -> DataFrame:
    """One pair per record: the first valid pair by flight line.

    Line numbers are compared first; whole rows are only fetched for the winners.
    """
    complete = pairs.where(valid(pairs))
    first = complete.groupBy(*record).agg(F.min("flight_line_no").alias("flight_line_no"))
    return complete.join(first, [*record, "flight_line_no"], "left_semi")


def reject_reasons(pairs: DataFrame, chosen: DataFrame, file: Sequence[str] = ()) -> DataFrame:
    """Pairs not stored, with the NULL mandatory columns (alphabetical) as reasons.

    A complete pair that lost to an earlier flight line of its record gets
    ``['duplicate_record_id']``.  ``file`` names the columns that tell files apart whose lines are numbered alike.
    """
    line = [*file, "flight_line_no"]
    rest = pairs.join(chosen.select(line), line, "left_anti")
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in MANDATORY]))
    reasons = F.when(F.size(missing) > 0, missing).otherwise(F.array(F.lit("duplicate_record_id")))
    return rest.select(*file, "record_id", "flight_line_no", reasons.alias("reasons"))


# -- the load ------------------------------------------------------------------
class LoadStopped(RuntimeError):
    """Raised when a load is told to stop after a stage (to exercise restarts)."""


@dataclass
class FlightLoad:
    """Pairs seen, their records as stored in the fact (natural values) and rejected pairs."""

    pairs: DataFrame
    loaded: DataFrame
    rejects: DataFrame


def resolve_keys(wh: Warehouse, chosen: DataFrame, columns: Sequence[str] = tuple(FACT_SCHEMA.fieldNames())) -> DataFrame:
    """Replace natural values by surrogate keys; time roles get smart keys without a join."""
    keyed = lookup_keep(chosen, table(wh, "passenger"), {"passenger_id": "passenger_id"}, "passenger_key")
    keyed = lookup_keep(keyed, table(wh, "airline"), {"airline_code": "airline_code"}, "airline_key")
    airports = table(wh, "airport")
    keyed = lookup_keep(keyed, airports, {"origin_airport": "airport_code"}, "airport_key", "origin_airport_key")
    keyed = lookup_keep(keyed, airports, {"destination_airport": "airport_code"}, "airport_key", "destination_airport_key")
    for name, (col, key) in CODE_DIMENSIONS.items():
        keyed = lookup_keep(keyed, table(wh, name), {col: col}, key)
    for role in ("booking", "departure", "arrival"):
        keyed = keyed.withColumn(f"{role}_datetime_key", datetime_key(f"{role}_datetime"))
    return keyed.select(*columns)


def load_flights(
    flights: DataFrame,
    tickets: DataFrame,
    wh: Warehouse,
    load_id: str = "flights",
    stop_after: str | None = None,
) -> FlightLoad:
    """Load the two feeds into the ticket star.

    Stages: cleaned pairs are written to the warehouse (every later step reads
    them, not the feeds); widths are checked; the nine dimensions are extended;
    then fact rows for records not yet stored are appended.  ``stop_after``
    (``"dimensions"``) raises :class:`LoadStopped` after that stage, as a
    crash would; running the load again resumes it.
    """
    return load_pairs(clean_pairs(flights, tickets), wh, load_id, stop_after)


def load_pairs(pairs: DataFrame, wh: Warehouse, load_id: str, stop_after: str | None = None) -> FlightLoad:
    """Load cleaned pairs into the ticket star; see :func:`load_flights`."""
    stages = wh.stages(load_id)
    if "dimensions" in stages and "fact" not in stages:
        log.warning("load %s stopped after its dimensions; resuming", load_id)
    wh.overwrite(pairs, f"_pairs_{load_id}")
    pairs = wh.read(f"_pairs_{load_id}")
    check_widths(pairs)
    store_dimensions(wh, pairs)
    wh.mark(load_id, "dimensions")
    if stop_after == "dimensions":
        raise LoadStopped(f"load {load_id} stopped after writing dimensions")
    chosen = chosen_pairs(pairs)
    # Stored files whose records are out of this load's range are skipped by their statistics.
    ends = pairs.agg(F.min("record_id"), F.max("record_id")).first()
    same_records = table(wh, "ticket_fact").where(F.col("record_id").between(*map(F.lit, ends)))
    new = chosen.join(same_records.select("record_id"), "record_id", "left_anti")
    wh.append(resolve_keys(wh, new), "ticket_fact")
    wh.mark(load_id, "fact")
    same_records = table(wh, "ticket_fact").where(F.col("record_id").between(*map(F.lit, ends)))
    loaded = same_records.join(pairs.select("record_id").distinct(), "record_id", "left_semi")
    return FlightLoad(pairs, with_natural_values(wh, loaded).select(LOADED_COLUMNS), reject_reasons(pairs, chosen))


def with_natural_values(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Fact rows with the natural values behind their keys; times are read from the keys themselves."""
    out = fact.join(table(wh, "airline"), "airline_key")
    roles = {"passenger_key": ("passenger", "passenger_id"), **{f"{role}_airport_key": ("airport", f"{role}_airport") for role in ("origin", "destination")}}
    roles |= {key: (name, column) for name, (column, key) in CODE_DIMENSIONS.items()}
    for key, (name, column) in roles.items():
        out = out.join(table(wh, name).select(F.col(KEY_COLUMNS[name]).alias(key), F.col(NATURAL_KEYS[name]).alias(column)), key)
    time = lambda key: F.to_timestamp_ntz(F.lpad(F.col(key).cast("string"), 14, "0"), F.lit("yyyyMMddHHmmss"))
    return out.withColumns({f"{role}_datetime": time(f"{role}_datetime_key") for role in ("booking", "departure", "arrival")})


def fact_with_codes(wh: Warehouse) -> DataFrame:
    """The stored fact with natural values."""
    return with_natural_values(wh, table(wh, "ticket_fact"))
