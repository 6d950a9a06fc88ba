"""Audits of the retail feeds against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import default_blank_code
from starloom.operators.integrity import Members, check_foreign_keys, repeated_values
from starloom.operators.quality import attribute_versions, unmatched_codes
from starloom.plans import flights, retail
from starloom.sources.warehouse import Warehouse


def orphan_codes(sales_feed: DataFrame, wh: Warehouse) -> DataFrame:
    """Raw sales codes equal to no member code, per relationship, with line counts.

    Products and branches are the members built from purchases.  Customers and
    sellers are whatever the sales lines themselves name, so only a NULL code
    can miss them.  Needs only the purchases load.
    """
    parts = [
        unmatched_codes(sales_feed, code, retail.table(wh, name), code, name) for name, code in (("product", "cod_producto"), ("branch", "cod_sucursal"))
    ]
    for name, code in (("customer", "cod_cliente"), ("seller", "cod_vendedor")):
        unnamed = sales_feed.where(F.col(code).isNull()).agg(F.count(F.lit(1)).alias("lines")).where("lines > 0")
        parts.append(unnamed.select(F.lit(name).alias("relationship"), F.lit(None).cast("string").alias("code"), "lines"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retail_conflicts(purchase_feed: DataFrame, sales_feed: DataFrame) -> DataFrame:
    """Codes whose feed lines disagree on the member's attributes, per dimension."""
    bought = purchase_feed.withColumn("cod_proveedor", default_blank_code("cod_proveedor", retail.BLANK_SUPPLIER_CODE))
    parts = [
        attribute_versions(bought, "cod_producto", ["nombre_producto", "marca_producto", "categoria"], "product"),
        attribute_versions(bought, "cod_sucursal", ["nombre_sucursal", "departamento", "region"], "branch"),
        attribute_versions(bought, "cod_proveedor", ["nombre_proveedor"], "supplier"),
        attribute_versions(sales_feed, "cod_cliente", ["nombre_cliente", "tipo_cliente"], "customer"),
        attribute_versions(sales_feed, "cod_vendedor", ["nombre_vendedor"], "seller"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", "code", F.col("versions"), F.col("lines"))


#: The roles that dimensions play in each fact: role -> (dimension, foreign key).
FOREIGN_KEYS = {
    "ticket_fact": {
        "passenger": ("passenger", "passenger_key"), "airline": ("airline", "airline_key"),
        "origin_airport": ("airport", "origin_airport_key"), "destination_airport": ("airport", "destination_airport_key"),
        **{name: (name, key) for name, (_, key) in flights.CODE_DIMENSIONS.items()},
        **{role: ("datetime", f"{role}_datetime_key") for role in ("booking", "departure", "arrival")},
    },
    "purchase_fact": {"calendar": ("calendar", "date_key"), **{n: (n, f"{n}_key") for n in ("product", "branch", "supplier")}},
    "sales_fact": {"calendar": ("calendar", "date_key"), **{n: (n, f"{n}_key") for n in ("product", "branch", "customer", "seller")}},
}


class RepeatedKeyError(RuntimeError):
    """A fact stores one record more than once."""


def check_stored_keys(flight_wh: Warehouse, retail_wh: Warehouse) -> DataFrame:
    """One row per fact and role of both warehouses: NULL and orphaned foreign keys, and the members behind them.

    Raises :class:`RepeatedKeyError` if a flight record or a line of a retail load is stored twice.
    """
    codes = {name: code for _, named in retail.CODED_FACTS.values() for name, code in named.items()}
    dimensions = {name: Members(flights.table(flight_wh, name), flights.KEY_COLUMNS[name], natural) for name, natural in flights.NATURAL_KEYS.items()}
    dimensions["calendar"] = Members(retail.table(retail_wh, "calendar"), "date_key", "full_date")
    dimensions |= {name: Members(retail.table(retail_wh, name), f"{name}_key", code) for name, code in codes.items()}
    facts = {"ticket_fact": flights.table(flight_wh, "ticket_fact"), **{name: retail.table(retail_wh, name) for name in retail.CODED_FACTS}}
    stored_as = {"ticket_fact": F.col("record_id"), **{name: F.struct("load_id", "line_no") for name in retail.CODED_FACTS}}
    for name, fact in facts.items():
        twice = repeated_values(fact.select(stored_as[name].alias("record")), "record").limit(5).collect()
        if twice:
            raise RepeatedKeyError(f"{name} stores records more than once: {[tuple(r) for r in twice]}")
    return check_foreign_keys({name: (fact, FOREIGN_KEYS[name]) for name, fact in facts.items()}, dimensions)
