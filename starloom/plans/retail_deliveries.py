"""Deliveries of delimited purchases and sales files into one growing warehouse.

Each delivery is a load of its own into the warehouse's facts.  All new
deliveries are loaded together: for every product and branch a table keeps the
first delivery that named it, which tells whether it was a member when a later
or earlier file arrived.  A delivery that comes late can make it earlier.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.dimensions import extend_dimensions
from starloom.operators.lookups import lookup_keep
from starloom.plans import retail
from starloom.sources.deliveries import file_lines, line_order
from starloom.sources.feeds import PURCHASE_FEED_SCHEMA, SALES_FEED_SCHEMA
from starloom.sources.warehouse import Warehouse

#: Characters that a code column holds.
CODE_WIDTH = 10

LOG = "delivery_log"
LOG_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("feed", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("loaded_lines", T.LongType()), T.StructField("rejected_lines", T.LongType()),
    T.StructField("amount", T.DecimalType(24, 2)),
])
LINE = ["delivery_id", "line_no"]
FACTS = {"purchases": "purchase_fact", "sales": "sales_fact"}
_LOAD = "delivery-"


@dataclass
class RetailDeliveryLoad:
    """What each file added, and the lines of loaded files that were not stored, with the first check they failed."""

    report: DataFrame
    rejects: DataFrame


def _load_of(delivery_id: str) -> Column:
    return F.concat(F.lit(_LOAD), F.col(delivery_id).cast("string"))


def delivery_of(load_id: str | Column = "load_id") -> Column:
    """The delivery that a stored fact row came with; NULL for rows loaded in another way."""
    name = F.col(load_id) if isinstance(load_id, str) else load_id
    return F.when(name.startswith(_LOAD), F.substring(name, F.lit(len(_LOAD) + 1), F.length(name))).cast("bigint")


def _breaks(price: str, codes: list[str]) -> Column:
    """True for a line that its whole file fails for."""
    units = F.abs(F.col("unidades").try_cast("decimal(38,2)")).try_cast("int")
    cost = F.abs(F.col(price).try_cast("decimal(10,2)"))
    found = (F.col("surplus_fields") != 0) | F.coalesce(retail.broken_date(), F.lit(False))
    found = found | (F.col("unidades").isNotNull() & units.isNull()) | (F.col(price).isNotNull() & cost.isNull())
    found = found | (units.isNotNull() & cost.isNotNull() & (units * cost).try_cast("decimal(14,2)").isNull())
    for code in codes:
        found = found | F.coalesce(F.length(code) > CODE_WIDTH, F.lit(False))
    return found


def _staged_lines(wh: Warehouse, deliveries: DataFrame, feed: str, schema: T.StructType) -> DataFrame:
    lines = file_lines(deliveries, f"{feed}_csv", [c for c in schema.fieldNames() if c != "line_no"])
    return retail.stage_lines(wh, lines, f"_delivered_{feed}")


def _failed(wh: Warehouse, broken: DataFrame, feed: str) -> DataFrame:
    wh.overwrite(broken.select("delivery_id").distinct(), f"_failed_{feed}")
    return wh.read(f"_failed_{feed}")


def _named_since(wh: Warehouse, name: str, code: str, lines: DataFrame) -> DataFrame:
    """``code``, key and ``since_delivery``, the first delivery that named each member, also after ``lines`` of new deliveries."""
    first = F.min("delivery_id").alias("delivery_id")
    wh.append(lines.where(F.col(code).isNotNull()).groupBy(code).agg(first), f"_{name}_named")
    since = wh.read(f"_{name}_named").groupBy(code).agg(F.min("delivery_id").alias("since_delivery"))
    return retail.table(wh, name).select(code, retail.RETAIL_TABLES[name][1]).join(since, code)


def _lookup_since(lines: DataFrame, members: DataFrame, code: str, key: str) -> DataFrame:
    """The key of a member that this or an earlier delivery named, else NULL."""
    joined = lines.join(members, code, "left")
    return joined.withColumn(key, F.when(F.col("since_delivery") <= F.col("delivery_id"), F.col(key))).drop("since_delivery")


def _store_lines(wh: Warehouse, feed: str, keyed: DataFrame, checks: Mapping[str, str], finished: DataFrame) -> DataFrame:
    """Append the lines that pass all ``checks`` (reason -> column that must be filled); return the others."""
    reason = F.coalesce(*[F.when(F.col(column).isNull(), F.lit(name)) for name, column in checks.items()])
    keyed = retail.stage_lines(wh, keyed.withColumns({"reason": reason, "load_id": _load_of("delivery_id")}), f"_delivered_{feed}_lines")
    schema = retail.RETAIL_TABLES[FACTS[feed]][0]
    # Only a stopped load leaves lines of deliveries that are not finished.
    left = wh.read(FACTS[feed], schema).select(delivery_of().alias("delivery_id"), "line_no").where("delivery_id is not null")
    new = keyed.where("reason is null").join(left.join(finished, "delivery_id", "left_anti"), LINE, "left_anti")
    new = new.withColumn("year", (F.col("date_key") / 10000).cast("int"))
    wh.append(new.select(schema.fieldNames()), FACTS[feed], partition_by=("year",))
    return keyed.where("reason is not null").select("delivery_id", F.lit(feed).alias("feed"), "line_no", "reason")


def _report(wh: Warehouse, feed: str, deliveries: DataFrame, failed: DataFrame, rejects: DataFrame) -> DataFrame:
    stored = wh.read(FACTS[feed], retail.RETAIL_TABLES[FACTS[feed]][0]).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("loaded_lines"), F.sum("amount").cast("decimal(24,2)").alias("amount")
    ).select(delivery_of().alias("delivery_id"), "loaded_lines", "amount")
    out = deliveries.select("delivery_id").join(failed.withColumn("_failed", F.lit(True)), "delivery_id", "left")
    out = out.join(stored, "delivery_id", "left")
    out = out.join(rejects.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rejected_lines")), "delivery_id", "left")
    return out.select(
        "delivery_id", F.lit(feed).alias("feed"), F.when(F.col("_failed"), F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
        *[F.coalesce(c, F.lit(0)).cast(LOG_SCHEMA[c].dataType).alias(c) for c in ("loaded_lines", "rejected_lines", "amount")],
    )


def load_retail_deliveries(deliveries: DataFrame, wh: Warehouse) -> RetailDeliveryLoad:
    """Load ``deliveries`` (``delivery_id``, ``purchases_csv``, ``sales_csv``), purchases before sales.

    A file fails, adding nothing, for one line with a wrong number of fields, a date or number that does not parse or fit, a
    code that is too long or, in sales, a product that no loaded purchases file of this or an earlier delivery names.  Other
    files still load.  Finished deliveries are logged and skipped when they come again; a stopped load can be run again.
    """
    log = wh.read(LOG, LOG_SCHEMA)
    finished = log.groupBy("delivery_id").count().where("count = 2").select("delivery_id")
    deliveries = deliveries.join(finished, "delivery_id", "left_anti")
    calendar = retail.ensure_calendar(wh)
    order = line_order("line_no")

    bought = _staged_lines(wh, deliveries, "purchases", PURCHASE_FEED_SCHEMA)
    failed_purchases = _failed(wh, bought.where(_breaks("costo_unitario", ["cod_proveedor", "cod_producto", "cod_sucursal"])), "purchases")
    bought = retail.clean_purchase_lines(bought.join(failed_purchases, "delivery_id", "left_anti"), check=False, keep=["delivery_id"])
    extend_dimensions(wh, bought, order, retail.member_sources("product", "branch", "supplier"))
    product = _named_since(wh, "product", "cod_producto", bought)
    branch = _named_since(wh, "branch", "cod_sucursal", bought)
    supplier = retail.table(wh, "supplier")
    keyed = _lookup_since(bought, product, "cod_producto", "product_key")
    keyed = _lookup_since(keyed, branch, "cod_sucursal", "branch_key")
    keyed = lookup_keep(keyed, supplier, {"cod_proveedor": "cod_proveedor"}, "supplier_key")
    keyed = retail.flag_calendar_days(keyed, calendar).withColumn("unit_price", F.lit(None).cast("decimal(10,2)"))
    purchase_rejects = _store_lines(wh, "purchases", keyed, {
        "unknown_product": "product_key", "unknown_branch": "branch_key", "unknown_supplier": "supplier_key",
        "date_outside_calendar": "_in_calendar",
    }, finished)

    sold = _lookup_since(_staged_lines(wh, deliveries, "sales", SALES_FEED_SCHEMA), product, "cod_producto", "product_key")
    breaks = _breaks("precio_unitario", ["cod_cliente", "cod_vendedor", "cod_producto", "cod_sucursal"])
    failed_sales = _failed(wh, sold.where(breaks | F.col("product_key").isNull()), "sales")
    sold = retail.clean_sales_lines(sold.join(failed_sales, "delivery_id", "left_anti"), check=False, keep=["delivery_id", "product_key"])
    extend_dimensions(wh, sold, order, retail.member_sources("customer", "seller"))
    customer, seller = retail.table(wh, "customer"), retail.table(wh, "seller")
    keyed = _lookup_since(sold, branch, "cod_sucursal", "branch_key")
    keyed = lookup_keep(keyed, customer, {"cod_cliente": "cod_cliente"}, "customer_key")
    keyed = lookup_keep(keyed, seller, {"cod_vendedor": "cod_vendedor"}, "seller_key")
    sales_rejects = _store_lines(wh, "sales", retail.flag_calendar_days(keyed, calendar), {
        "unknown_branch": "branch_key", "unknown_customer": "customer_key", "unknown_seller": "seller_key",
        "date_outside_calendar": "_in_calendar",
    }, finished)

    report = _report(wh, "purchases", deliveries, failed_purchases, purchase_rejects)
    report = report.unionByName(_report(wh, "sales", deliveries, failed_sales, sales_rejects))
    wh.append(report.join(log.select("delivery_id", "feed"), ["delivery_id", "feed"], "left_anti").select(LOG_SCHEMA.fieldNames()), LOG)
    wh.mark_all(deliveries.select(_load_of("delivery_id").alias("load_id"), F.explode(F.array(*map(F.lit, FACTS.values()))).alias("stage")))
    return RetailDeliveryLoad(wh.read(LOG, LOG_SCHEMA), purchase_rejects.unionByName(sales_rejects))
