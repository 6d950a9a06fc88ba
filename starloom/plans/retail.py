"""Retail warehouse: purchases and sales feeds into a constellation schema.

Two facts (purchases, sales) share the calendar, product and branch
dimensions; suppliers belong to purchases, customers and sellers to sales.
Dimension members come from the feeds, the first feed line of a code giving
its attributes, and are keyed 1, 2, 3, ... in code order.  Lookups are exact:
case and spaces matter.  Every line a load does not store is returned with
the first check it failed.

Line numbers restart in every file, so a fact is known by its load and line.  A
load is named by what its feed holds: the same file loaded again adds nothing,
another file adds all its lines.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.parse import FEED_DATE_FORMAT, date_key
from starloom.functions.text import default_blank_code, repair_characters
from starloom.operators.dimensions import MemberSource, calendar_dimension, extend_dimensions
from starloom.operators.lookups import lookup_keep, lookup_strict
from starloom.sources.feeds import (
    PURCHASE_FIELD_WIDTHS,
    PURCHASE_NUMBER_FIELDS,
    SALES_FIELD_WIDTHS,
    SALES_NUMBER_FIELDS,
    check_layout,
)
from starloom.session import run_concurrently
from starloom.sources.warehouse import Warehouse

#: Days the calendar dimension covers; a line dated outside is rejected.
CALENDAR_START = _dt.date(2015, 1, 1)
CALENDAR_END = _dt.date(2030, 12, 31)

#: Code given to purchase lines with a NULL or empty supplier code, and the
#: name of that member when no line carries the code literally.
BLANK_SUPPLIER_CODE = "P0000"
BLANK_SUPPLIER_NAME = "UNKNOWN"

CALENDAR_SCHEMA = T.StructType([
    T.StructField("date_key", T.IntegerType()), T.StructField("full_date", T.DateType()),
    T.StructField("day", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()), T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])


def _dim_schema(key: str, *attrs: str) -> T.StructType:
    return T.StructType([T.StructField(key, T.LongType())] + [T.StructField(a, T.StringType()) for a in attrs])


PRODUCT_SCHEMA = _dim_schema("product_key", "cod_producto", "nombre_producto", "marca_producto", "categoria")
BRANCH_SCHEMA = _dim_schema("branch_key", "cod_sucursal", "nombre_sucursal", "departamento", "region")
SUPPLIER_SCHEMA = _dim_schema("supplier_key", "cod_proveedor", "nombre_proveedor")
CUSTOMER_SCHEMA = _dim_schema("customer_key", "cod_cliente", "nombre_cliente", "tipo_cliente")
SELLER_SCHEMA = _dim_schema("seller_key", "cod_vendedor", "nombre_vendedor")

PURCHASE_FACT_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("date_key", T.IntegerType()),
    T.StructField("product_key", T.LongType()), T.StructField("branch_key", T.LongType()),
    T.StructField("supplier_key", T.LongType()), T.StructField("units", T.IntegerType()),
    T.StructField("unit_cost", T.DecimalType(10, 2)), T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("amount", T.DecimalType(14, 2)), T.StructField("load_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
])
SALES_FACT_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("date_key", T.IntegerType()),
    T.StructField("product_key", T.LongType()), T.StructField("branch_key", T.LongType()),
    T.StructField("customer_key", T.LongType()), T.StructField("seller_key", T.LongType()),
    T.StructField("units", T.IntegerType()), T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("amount", T.DecimalType(14, 2)), T.StructField("load_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

#: Table name -> (schema, key column or None) of every retail table.
RETAIL_TABLES = {
    "calendar": (CALENDAR_SCHEMA, None),
    "product": (PRODUCT_SCHEMA, "product_key"),
    "branch": (BRANCH_SCHEMA, "branch_key"),
    "supplier": (SUPPLIER_SCHEMA, "supplier_key"),
    "customer": (CUSTOMER_SCHEMA, "customer_key"),
    "seller": (SELLER_SCHEMA, "seller_key"),
    "purchase_fact": (PURCHASE_FACT_SCHEMA, None),
    "sales_fact": (SALES_FACT_SCHEMA, None),
}


class BadDateError(ValueError):
    """A feed date does not parse even after repair."""


class UnknownProductError(RuntimeError):
    """A sales line names a product no purchase line defines."""


# -- cleaning -------------------------------------------------------------
def _measure(c: str, dtype: str) -> F.Column:
    """Absolute value of a numeric text field; NULL or empty counts as 0."""
    return F.abs(F.coalesce(F.col(c).try_cast(dtype), F.lit(0).cast(dtype)))


def _dated(feed: DataFrame) -> DataFrame:
    repaired = repair_characters("fecha", "Z", "2")
    parsed = F.try_to_date(repaired, FEED_DATE_FORMAT)
    return feed.withColumn("_date", parsed).withColumn("date_key", date_key("_date").cast("int"))


def broken_date() -> F.Column:
    """True for date text, blanks included, that does not parse even after repair; NULL or empty is no text."""
    text = F.col("fecha")
    parsed = F.try_to_date(repair_characters("fecha", "Z", "2"), FEED_DATE_FORMAT)
    return parsed.isNull() & text.isNotNull() & (text != F.lit(""))


def _checked(feed: DataFrame, widths: dict, numbers: dict[str, str]) -> dict:
    """Widths, numbers and dates in one pass over the feed; fail before anything is written.

    The same pass finds the range of line numbers and a name for the feed's contents.
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in feed.columns]
    contents = F.concat_ws("-", F.count(F.lit(1)), F.lower(F.hex(F.coalesce(F.bit_xor(F.xxhash64(*values)), F.lit(0)))))
    counts = check_layout(feed, widths, numbers, extra={
        "bad_dates": F.count_if(broken_date()), "contents": contents, "first_line": F.min("line_no"), "last_line": F.max("line_no"),
    })
    if counts["bad_dates"]:
        bad = feed.where(broken_date()).select("line_no", "fecha").limit(5).collect()
        raise BadDateError(f"unparseable dates (line_no, text): {[tuple(r) for r in bad]}")
    return counts


def clean_purchase_lines(feed: DataFrame, check: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Purchase lines with repaired dates, defaulted supplier codes and measures.

    ``Z`` in a date is read as ``2``; a date that still does not parse fails
    the job, as do numbers that do not fit their column.  Units and unit cost lose their sign (a negative entry is an
    error, not a return) and ``amount = units * unit_cost``.  Product, branch
    and name columns are kept as they are for the dimensions, as are those in ``keep``.
    """
    staged = _dated(feed).select(
        *keep, "line_no", "date_key", "fecha",
        default_blank_code("cod_proveedor", BLANK_SUPPLIER_CODE).alias("cod_proveedor"),
        (F.col("cod_proveedor").isNull() | (F.col("cod_proveedor") == F.lit(""))).alias("supplier_blank"),
        "nombre_proveedor", "cod_producto", "nombre_producto", "marca_producto", "categoria",
        "cod_sucursal", "nombre_sucursal", "region", "departamento",
        _measure("unidades", "decimal(38,2)").cast("int").alias("units"),
        _measure("costo_unitario", "decimal(10,2)").alias("unit_cost"),
    ).withColumn("amount", (F.col("units") * F.col("unit_cost")).cast("decimal(14,2)"))
    if check:
        _checked(feed, {}, PURCHASE_NUMBER_FIELDS)
    return staged


def clean_sales_lines(feed: DataFrame, check: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Sales lines with repaired dates and measures; codes and the columns in ``keep`` pass unchanged."""
    staged = _dated(feed).select(
        *keep, "line_no", "date_key", "fecha",
        "cod_cliente", "nombre_cliente", "tipo_cliente", "cod_vendedor", "nombre_vendedor",
        "cod_producto", "nombre_producto", "marca_producto", "categoria",
        "cod_sucursal", "nombre_sucursal", "region", "departamento",
        _measure("unidades", "decimal(38,2)").cast("int").alias("units"),
        _measure("precio_unitario", "decimal(10,2)").alias("unit_price"),
    ).withColumn("amount", (F.col("units") * F.col("unit_price")).cast("decimal(14,2)"))
    if check:
        _checked(feed, {}, SALES_NUMBER_FIELDS)
    return staged


PURCHASE_CLEAN_COLUMNS = ["line_no", "date_key", "cod_proveedor", "cod_producto", "cod_sucursal", "units", "unit_cost", "amount"]
SALES_CLEAN_COLUMNS = [
    "line_no", "date_key", "cod_cliente", "cod_vendedor", "cod_producto", "cod_sucursal", "units", "unit_price", "amount",
]


# -- dimensions -----------------------------------------------------------
def _source(table: str, code: str, *attributes: str) -> MemberSource:
    return MemberSource(table, RETAIL_TABLES[table][0], code, f"{table}_key", (code,), {a: F.col(a) for a in attributes})


def member_sources(*tables: str) -> list[MemberSource]:
    """How cleaned lines name products, branches, suppliers, customers and sellers.

    The blank-code supplier takes the name of the first line that carries ``P0000`` literally, and is named ``UNKNOWN`` when
    no line does.
    """
    blank = F.col("cod_proveedor") == F.lit(BLANK_SUPPLIER_CODE)
    literal = F.when(~F.col("supplier_blank"), F.col("nombre_proveedor"))
    name = F.when(blank, F.coalesce(literal, F.lit(BLANK_SUPPLIER_NAME))).otherwise(F.col("nombre_proveedor"))
    supplier = _source("supplier", "cod_proveedor")
    sources = [
        _source("product", "cod_producto", "nombre_producto", "marca_producto", "categoria"),
        _source("branch", "cod_sucursal", "nombre_sucursal", "departamento", "region"),
        replace(supplier, attributes={"nombre_proveedor": name}, spare=F.col("supplier_blank")),
        _source("customer", "cod_cliente", "nombre_cliente", "tipo_cliente"),
        _source("seller", "cod_vendedor", "nombre_vendedor"),
    ]
    return [s for s in sources if s.table in tables]


# -- loads ----------------------------------------------------------------
@dataclass
class RetailLoad:
    """What a load stored (fact rows with natural codes) and what it rejected."""

    loaded: DataFrame
    rejects: DataFrame


def ensure_calendar(wh: Warehouse, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> DataFrame:
    """Write the calendar once; later loads and refreshes keep it."""
    if wh.read("calendar", CALENDAR_SCHEMA).isEmpty():
        wh.overwrite(calendar_dimension(wh.spark, start, end).coalesce(1), "calendar")
    return wh.read("calendar", CALENDAR_SCHEMA)


def flag_calendar_days(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    days = F.broadcast(calendar.select("date_key", F.lit(True).alias("_in_calendar")))
    return lines.join(days, "date_key", "left")


def _store_lines(wh: Warehouse, name: str, keyed: DataFrame, feed: dict, load_id: str) -> RetailLoad:
    """Append the lines without a ``reason`` that this load has not stored yet.

    Only stored lines of the same load and range of line numbers are compared; the files of others are skipped by their statistics.
    """
    schema = RETAIL_TABLES[name][0]
    keyed = stage_lines(wh, keyed.withColumn("load_id", F.lit(load_id)), f"_{name}_lines/{load_id}")
    same_lines = F.col("line_no").between(F.lit(feed["first_line"]), F.lit(feed["last_line"]))
    stored = wh.read(name, schema).where((F.col("load_id") == load_id) & same_lines).select("line_no")
    new = keyed.where("reason is null").join(stored, "line_no", "left_anti").withColumn("year", (F.col("date_key") / 10000).cast("int"))
    wh.append(new.select(schema.fieldNames()), name, partition_by=("year",))
    wh.mark(load_id, name)
    loaded = fact_with_codes(wh, name, F.col("load_id") == load_id)
    return RetailLoad(loaded, keyed.where("reason is not null").select("line_no", "reason", "date_key"))


def stage_lines(wh: Warehouse, lines: DataFrame, name: str) -> DataFrame:
    """Write lines once so that every later step reads them, not the feed."""
    wh.overwrite(lines, name)
    return wh.read(name, lines.schema)


def load_purchases(feed: DataFrame, wh: Warehouse, load_id: str | None = None) -> RetailLoad:
    """Load product, branch and supplier, then the purchases fact.

    Fails on an over-wide field, a bad number or an unparseable date before
    anything is written.  A line is stored when its product, branch and
    supplier codes are members and its date is in the calendar; otherwise it
    is rejected with the first failing check in that order.  ``load_id`` names
    the load where the feed's contents should not: two equal files that are
    both to count, or a feed that grows between loads.
    """
    facts = _checked(feed, PURCHASE_FIELD_WIDTHS, PURCHASE_NUMBER_FIELDS)
    load_id = load_id or facts["contents"]
    lines = stage_lines(wh, clean_purchase_lines(feed, check=False), f"_purchase_staging/{load_id}")
    run_concurrently([
        lambda: ensure_calendar(wh),
        lambda: extend_dimensions(wh, lines, "line_no", member_sources("product", "branch", "supplier")),
    ])
    calendar, product, branch, supplier = (table(wh, name) for name in ("calendar", "product", "branch", "supplier"))
    keyed = lookup_keep(lines, product, {"cod_producto": "cod_producto"}, "product_key")
    keyed = lookup_keep(keyed, branch, {"cod_sucursal": "cod_sucursal"}, "branch_key")
    keyed = lookup_keep(keyed, supplier, {"cod_proveedor": "cod_proveedor"}, "supplier_key")
    keyed = flag_calendar_days(keyed, calendar)
    reason = (
        F.when(F.col("product_key").isNull(), F.lit("unknown_product"))
        .when(F.col("branch_key").isNull(), F.lit("unknown_branch"))
        .when(F.col("supplier_key").isNull(), F.lit("unknown_supplier"))
        .when(F.col("_in_calendar").isNull(), F.lit("date_outside_calendar"))
    )
    no_price = F.lit(None).cast("decimal(10,2)").alias("unit_price")
    keyed = keyed.select(
        "line_no", "date_key", "product_key", "branch_key", "supplier_key", "units", "unit_cost", no_price, "amount", reason.alias("reason")
    )
    return _store_lines(wh, "purchase_fact", keyed, facts, load_id)


def load_sales(feed: DataFrame, wh: Warehouse, load_id: str | None = None) -> RetailLoad:
    """Load customer and seller, then the sales fact, reusing product, branch and calendar.

    Any line whose product is not a member fails the load before anything is
    written.  Other lines are stored when branch, customer, seller and date
    resolve, else rejected with the first failing check in that order.
    ``load_id`` is as for purchases.
    """
    if not wh.exists("product") or not wh.exists("branch"):
        raise RuntimeError("load purchases first: products and branches come from purchase lines")
    facts = _checked(feed, SALES_FIELD_WIDTHS, SALES_NUMBER_FIELDS)
    load_id = load_id or facts["contents"]
    # Products and branches are known from purchases, so what sales lines say about them is not stored.
    described = [a for source in member_sources("product", "branch") for a in source.attributes]
    lines = stage_lines(wh, clean_sales_lines(feed, check=False).drop("fecha", *described), f"_sales_staging/{load_id}")
    product = wh.read("product", PRODUCT_SCHEMA)
    try:
        keyed = lookup_strict(lines, product, {"cod_producto": "cod_producto"}, "product_key")
    except RuntimeError as err:
        raise UnknownProductError(f"sales lines name products no purchase defines; nothing was written ({err})") from err
    branch = wh.read("branch", BRANCH_SCHEMA)
    run_concurrently([
        lambda: ensure_calendar(wh),
        lambda: extend_dimensions(wh, lines, "line_no", member_sources("customer", "seller")),
    ])
    calendar, customer, seller = (table(wh, name) for name in ("calendar", "customer", "seller"))
    keyed = lookup_keep(keyed, branch, {"cod_sucursal": "cod_sucursal"}, "branch_key")
    keyed = lookup_keep(keyed, customer, {"cod_cliente": "cod_cliente"}, "customer_key")
    keyed = lookup_keep(keyed, seller, {"cod_vendedor": "cod_vendedor"}, "seller_key")
    keyed = flag_calendar_days(keyed, calendar)
    reason = (
        F.when(F.col("branch_key").isNull(), F.lit("unknown_branch"))
        .when(F.col("customer_key").isNull(), F.lit("unknown_customer"))
        .when(F.col("seller_key").isNull(), F.lit("unknown_seller"))
        .when(F.col("_in_calendar").isNull(), F.lit("date_outside_calendar"))
    )
    keyed = keyed.select(
        "line_no", "date_key", "product_key", "branch_key", "customer_key", "seller_key", "units", "unit_price", "amount", reason.alias("reason")
    )
    return _store_lines(wh, "sales_fact", keyed, facts, load_id)


def create_tables(wh: Warehouse, database: str) -> None:
    """All retail tables, typed and empty, in the session's catalog; loads then fill them."""
    wh.create_tables(database, {name: (schema, ("year",) if name.endswith("_fact") else ()) for name, (schema, _) in RETAIL_TABLES.items()})


def full_refresh(wh: Warehouse) -> None:
    """Empty both facts and all five dimensions; keep the calendar.

    The next loads restart dimension keys at 1.
    """
    for name, (schema, _) in RETAIL_TABLES.items():
        if name != "calendar":
            wh.truncate(name, schema)


# -- reading the warehouse -----------------------------------------------
def table(wh: Warehouse, name: str) -> DataFrame:
    return wh.read(name, RETAIL_TABLES[name][0])


def sales(wh: Warehouse) -> DataFrame:
    return table(wh, "sales_fact")


def purchases(wh: Warehouse) -> DataFrame:
    return table(wh, "purchase_fact")


def calendar(wh: Warehouse) -> DataFrame:
    """The calendar; its size is fixed by its date range, so it is broadcast."""
    return F.broadcast(table(wh, "calendar"))


#: Columns of a stored fact with natural codes, and the dimensions that the codes come from.
CODED_FACTS = {
    "purchase_fact": (
        ["line_no", "date_key", "cod_producto", "cod_sucursal", "cod_proveedor", "units", "unit_cost", "unit_price", "amount"],
        {"product": "cod_producto", "branch": "cod_sucursal", "supplier": "cod_proveedor"},
    ),
    "sales_fact": (
        ["line_no", "date_key", "cod_producto", "cod_sucursal", "cod_cliente", "cod_vendedor", "units", "unit_price", "amount"],
        {"product": "cod_producto", "branch": "cod_sucursal", "customer": "cod_cliente", "seller": "cod_vendedor"},
    ),
}


def fact_with_codes(wh: Warehouse, name: str, rows: F.Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """A stored fact, or its ``rows``, with natural codes joined back from its dimensions; ``keep`` adds stored columns."""
    columns, codes = CODED_FACTS[name]
    fact = table(wh, name) if rows is None else table(wh, name).where(rows)
    for dimension, code in codes.items():
        key = RETAIL_TABLES[dimension][1]
        fact = fact.join(table(wh, dimension).select(key, code), key)
    return fact.select(*keep, *columns)
