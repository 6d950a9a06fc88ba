"""Reports over the retail warehouse.

Each report aggregates a fact on its foreign keys first (partial aggregation
absorbs the hot wholesale customer), then joins the few dimension members it
needs and regroups by their attributes.  Money sums stay exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.olap import (
    Dimension,
    Fact,
    Measure,
    StarModel,
    Summary,
    cube_totals,
    drill_across,
    drill_down,
    rollup_levels,
    top_k,
)
from starloom.plans import retail_summary
from starloom.plans.retail import calendar, purchases, sales, table
from starloom.sources.warehouse import Warehouse

AMOUNT = "decimal(24,2)"


def _units(name: str) -> F.Column:
    return F.sum("units").cast("bigint").alias(name)


def _amount(name: str) -> F.Column:
    return F.sum("amount").cast(AMOUNT).alias(name)


def _year() -> F.Column:
    return (F.col("date_key") / 10000).cast("int")


def sales_by_year_category(wh: Warehouse) -> DataFrame:
    """Sales amount per year and product category; year ascending, amount descending."""
    per_product = sales(wh).groupBy(_year().alias("year"), "product_key").agg(_amount("total_sales"))
    named = per_product.join(table(wh, "product").select("product_key", "categoria"), "product_key")
    out = named.groupBy("year", "categoria").agg(F.sum("total_sales").cast(AMOUNT).alias("total_sales"))
    return out.orderBy(F.col("year").asc(), F.col("total_sales").desc(), F.col("categoria").asc())


def purchases_by_supplier(wh: Warehouse) -> DataFrame:
    """Purchase amount per supplier name (namesakes merge), descending."""
    per_key = purchases(wh).groupBy("supplier_key").agg(_amount("total_purchases"))
    named = per_key.join(table(wh, "supplier").select("supplier_key", "nombre_proveedor"), "supplier_key")
    out = named.groupBy("nombre_proveedor").agg(F.sum("total_purchases").cast(AMOUNT).alias("total_purchases"))
    return out.orderBy(F.col("total_purchases").desc(), F.col("nombre_proveedor").asc())


def sales_by_region_branch(wh: Warehouse) -> DataFrame:
    """Sales amount per region and branch name; region ascending, amount descending."""
    per_key = sales(wh).groupBy("branch_key").agg(_amount("total_sales"))
    named = per_key.join(table(wh, "branch").select("branch_key", "region", "nombre_sucursal"), "branch_key")
    out = named.groupBy("region", "nombre_sucursal").agg(F.sum("total_sales").cast(AMOUNT).alias("total_sales"))
    return out.orderBy(F.col("region").asc(), F.col("total_sales").desc(), F.col("nombre_sucursal").asc())


def sales_by_year(wh: Warehouse) -> DataFrame:
    """Sales amount per calendar year, ascending."""
    return sales(wh).groupBy(_year().alias("year")).agg(_amount("total_sales")).orderBy("year")


def top_customers(wh: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` (name, type) pairs with the largest sales amount; ties by name, type."""
    per_key = sales(wh).groupBy("customer_key").agg(_amount("total_bought"))
    named = per_key.join(table(wh, "customer").select("customer_key", "nombre_cliente", "tipo_cliente"), "customer_key")
    totals = named.groupBy("nombre_cliente", "tipo_cliente").agg(F.sum("total_bought").cast(AMOUNT).alias("total_bought"))
    order = [F.col("total_bought").desc(), F.col("nombre_cliente").asc(), F.col("tipo_cliente").asc()]
    return top_k(totals, order, k).select("position", "nombre_cliente", "tipo_cliente", "total_bought")


def _per_product(fact: DataFrame, units: str, rows: str) -> DataFrame:
    return fact.groupBy("product_key").agg(_units(units), F.count(F.lit(1)).alias(rows))


def bought_vs_sold(wh: Warehouse, fan_out: bool = False) -> DataFrame:
    """Units bought and sold per product name.

    Each fact is summed per product on its own, the product dimension is
    left-joined to both (products with no activity stay), and members are then
    regrouped by name.  With ``fan_out`` each side is multiplied by the other
    side's row count per product, reproducing a report that joined the two
    facts row by row, without building that join.
    """
    bought = _per_product(purchases(wh), "b", "p")
    sold = _per_product(sales(wh), "v", "s")
    members = table(wh, "product").select("product_key", "nombre_producto")
    both = members.join(bought, "product_key", "left").join(sold, "product_key", "left")
    if fan_out:
        b = F.col("b") * F.greatest(F.coalesce(F.col("s"), F.lit(0)), F.lit(1))
        v = F.col("v") * F.greatest(F.coalesce(F.col("p"), F.lit(0)), F.lit(1))
    else:
        b, v = F.col("b"), F.col("v")
    return both.groupBy("nombre_producto").agg(
        F.sum(b).cast("bigint").alias("units_bought"), F.sum(v).cast("bigint").alias("units_sold")
    )


def units_sold_by_product(wh: Warehouse) -> DataFrame:
    """Units sold per product member (by code), with its name."""
    per_key = sales(wh).groupBy("product_key").agg(_units("units_sold"))
    members = table(wh, "product").select("product_key", "cod_producto", "nombre_producto")
    return per_key.join(members, "product_key").select("cod_producto", "nombre_producto", "units_sold")


def units_bought_by_product_quarter(wh: Warehouse) -> DataFrame:
    """Units bought per product code, year and quarter."""
    per_day = purchases(wh).groupBy("product_key", "date_key").agg(_units("units"))
    dated = per_day.join(calendar(wh).select("date_key", "year", "quarter"), "date_key")
    per_key = dated.groupBy("product_key", "year", "quarter").agg(_units("units_bought"))
    members = table(wh, "product").select("product_key", "cod_producto")
    return per_key.join(members, "product_key").select("cod_producto", "year", "quarter", "units_bought")


def units_bought_by_brand(wh: Warehouse) -> DataFrame:
    """Units bought per product brand."""
    per_key = purchases(wh).groupBy("product_key").agg(_units("units"))
    named = per_key.join(table(wh, "product").select("product_key", "marca_producto"), "product_key")
    return named.groupBy("marca_producto").agg(_units("units_bought"))


def units_sold_by_seller_month(wh: Warehouse) -> DataFrame:
    """Units sold per seller and month of year; months pool all years."""
    per_day = sales(wh).groupBy("seller_key", "date_key").agg(_units("units"))
    dated = per_day.join(calendar(wh).select("date_key", "month"), "date_key")
    per_key = dated.groupBy("seller_key", "month").agg(_units("units_sold"))
    members = table(wh, "seller").select("seller_key", "cod_vendedor", "nombre_vendedor")
    return per_key.join(members, "seller_key").select("cod_vendedor", "nombre_vendedor", "month", "units_sold")


def units_sold_by_branch_year(wh: Warehouse) -> DataFrame:
    """Units sold per branch (with name and department) and year."""
    per_key = sales(wh).groupBy("branch_key", _year().alias("year")).agg(_units("units_sold"))
    members = table(wh, "branch").select("branch_key", "cod_sucursal", "nombre_sucursal", "departamento")
    return per_key.join(members, "branch_key").select("cod_sucursal", "nombre_sucursal", "departamento", "year", "units_sold")


def cost_vs_price(wh: Warehouse) -> DataFrame:
    """Weighted average purchase cost and sale price per product, branch, year and month.

    ``avg = sum(amount) / sum(units)`` on each side; a side with no rows or
    zero units is NULL, and so is the margin unless both sides exist.
    """
    grain = ["product_key", "branch_key", "year", "month"]

    def side(fact: DataFrame, name: str) -> DataFrame:
        dated = fact.select(
            "product_key", "branch_key", _year().alias("year"),
            ((F.col("date_key") / 100).cast("int") % 100).alias("month"), "units", "amount",
        )
        agg = dated.groupBy(*grain).agg(F.sum("amount").alias("_amt"), F.sum("units").alias("_units"))
        return agg.select(*grain, F.try_divide(F.col("_amt").cast("double"), F.col("_units").cast("double")).alias(name))

    both = drill_across(side(purchases(wh), "avg_cost"), side(sales(wh), "avg_price"), grain)
    both = both.join(table(wh, "product").select("product_key", "cod_producto"), "product_key")
    both = both.join(table(wh, "branch").select("branch_key", "cod_sucursal"), "branch_key")
    return both.select(
        "cod_producto", "cod_sucursal", "year", "month", "avg_cost", "avg_price",
        (F.col("avg_price") - F.col("avg_cost")).alias("margin"),
    )


def rollup_calendar(wh: Warehouse) -> DataFrame:
    """Sales over year > quarter > month > day with every subtotal."""
    per_day = sales(wh).groupBy("date_key").agg(_units("units_sold"), _amount("sales_amount"))
    dated = per_day.join(calendar(wh).select("date_key", "year", "quarter", "month", "day"), "date_key")
    out = rollup_levels(
        dated, ["year", "quarter", "month", "day"], ["year", "quarter", "month", "day"],
        [F.sum("units_sold").cast("bigint").alias("units_sold"), F.sum("sales_amount").cast(AMOUNT).alias("sales_amount")],
    )
    return out.select("hier_level", "year", "quarter", "month", "day", "units_sold", "sales_amount")


def _product_sales(wh: Warehouse) -> DataFrame:
    per_key = sales(wh).groupBy("product_key").agg(_units("units_sold"), _amount("sales_amount"))
    return per_key.join(table(wh, "product"), "product_key")


def rollup_catalog(wh: Warehouse) -> DataFrame:
    """Sales over category > brand > product (leaves by code, labelled by name)."""
    out = rollup_levels(
        _product_sales(wh), ["categoria", "marca_producto", "cod_producto"], ["category", "brand", "product"],
        [F.sum("units_sold").cast("bigint").alias("units_sold"), F.sum("sales_amount").cast(AMOUNT).alias("sales_amount")],
        labels={"nombre_producto": F.col("nombre_producto")},
    )
    return out.select("hier_level", "categoria", "marca_producto", "cod_producto", "nombre_producto", "units_sold", "sales_amount")


def rollup_geography(wh: Warehouse) -> DataFrame:
    """Sales over region > department > branch."""
    per_key = sales(wh).groupBy("branch_key").agg(_units("units_sold"), _amount("sales_amount"))
    named = per_key.join(table(wh, "branch"), "branch_key")
    out = rollup_levels(
        named, ["region", "departamento", "cod_sucursal"], ["region", "department", "branch"],
        [F.sum("units_sold").cast("bigint").alias("units_sold"), F.sum("sales_amount").cast(AMOUNT).alias("sales_amount")],
        labels={"nombre_sucursal": F.col("nombre_sucursal")},
    )
    return out.select("hier_level", "region", "departamento", "cod_sucursal", "nombre_sucursal", "units_sold", "sales_amount")


def rollup_customers(wh: Warehouse) -> DataFrame:
    """Sales over customer type > customer."""
    per_key = sales(wh).groupBy("customer_key").agg(_units("units_sold"), _amount("sales_amount"))
    named = per_key.join(table(wh, "customer"), "customer_key")
    out = rollup_levels(
        named, ["tipo_cliente", "cod_cliente"], ["type", "customer"],
        [F.sum("units_sold").cast("bigint").alias("units_sold"), F.sum("sales_amount").cast(AMOUNT).alias("sales_amount")],
        labels={"nombre_cliente": F.col("nombre_cliente")},
    )
    return out.select("hier_level", "tipo_cliente", "cod_cliente", "nombre_cliente", "units_sold", "sales_amount")


def retail_cube(wh: Warehouse) -> DataFrame:
    """Sales for every grouping of (year, region, category); ``totals`` masks 4, 2, 1."""
    per_key = sales(wh).groupBy(_year().alias("year"), "branch_key", "product_key").agg(
        _units("units_sold"), _amount("sales_amount")
    )
    named = per_key.join(table(wh, "branch").select("branch_key", "region"), "branch_key")
    named = named.join(table(wh, "product").select("product_key", "categoria"), "product_key")
    out = cube_totals(
        named, ["year", "region", "categoria"],
        [F.sum("units_sold").cast("bigint").alias("units_sold"), F.sum("sales_amount").cast(AMOUNT).alias("sales_amount")],
    )
    return out.select("totals", "year", "region", "categoria", "units_sold", "sales_amount")


def summary_by_month_product_branch(wh: Warehouse) -> DataFrame:
    """Sales per year, month, product code and branch code with the line count."""
    per_key = sales(wh).groupBy(
        _year().alias("year"), ((F.col("date_key") / 100).cast("int") % 100).alias("month"), "product_key", "branch_key"
    ).agg(_units("units_sold"), _amount("sales_amount"), F.count(F.lit(1)).alias("lines"))
    per_key = per_key.join(table(wh, "product").select("product_key", "cod_producto"), "product_key")
    per_key = per_key.join(table(wh, "branch").select("branch_key", "cod_sucursal"), "branch_key")
    return per_key.select("year", "month", "cod_producto", "cod_sucursal", "units_sold", "sales_amount", "lines")


def inventory_by_month(wh: Warehouse) -> DataFrame:
    """Units bought, units sold and the stock left per product, branch and month with movement.

    Stock starts at 0, so it may turn negative where goods were held before the first purchase.  Both facts are summed per
    month first; a window then holds one product at one branch, at most one row for each month of the calendar.
    """
    month = (F.col("date_key") / 100).cast("int").alias("_month")

    def moved(fact: DataFrame, bought: F.Column, sold: F.Column) -> DataFrame:
        return fact.select("product_key", "branch_key", month, bought.cast("bigint").alias("bought"), sold.cast("bigint").alias("sold"))

    moves = moved(purchases(wh), F.col("units"), F.lit(0)).unionByName(moved(sales(wh), F.lit(0), F.col("units")))
    months = moves.groupBy("product_key", "branch_key", "_month").agg(
        F.sum("bought").alias("units_bought"), F.sum("sold").alias("units_sold")
    )
    so_far = Window.partitionBy("product_key", "branch_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    stock = months.withColumn("closing_stock", F.sum(F.col("units_bought") - F.col("units_sold")).over(so_far))
    stock = stock.join(table(wh, "product").select("product_key", "cod_producto"), "product_key")
    stock = stock.join(table(wh, "branch").select("branch_key", "cod_sucursal"), "branch_key")
    return stock.select(
        "cod_producto", "cod_sucursal", (F.col("_month") / 100).cast("int").alias("year"),
        (F.col("_month") % 100).alias("month"), "units_bought", "units_sold", "closing_stock",
    )


def write_summary_table(wh: Warehouse, name: str = "sales_summary_month") -> DataFrame:
    """Store the monthly summary partitioned by year and read it back.

    Coarser questions (per year, per year and category) re-sum it instead of
    scanning the fact; a slice on year reads only that year's folder.
    """
    wh.overwrite(summary_by_month_product_branch(wh), name, partition_by=("year",))
    return wh.read(name).select("year", "month", "cod_producto", "cod_sucursal", "units_sold", "sales_amount", "lines")


def product_sales_all_members(wh: Warehouse) -> DataFrame:
    """Every product with its sales; never-sold products have 0 lines and NULL sums."""
    per_key = sales(wh).groupBy("product_key").agg(
        _units("units_sold"), _amount("sales_amount"), F.count(F.lit(1)).alias("sales_lines")
    )
    members = table(wh, "product").select("product_key", "cod_producto", "nombre_producto")
    out = members.join(per_key, "product_key", "left")
    return out.select(
        "cod_producto", "nombre_producto", "units_sold", "sales_amount",
        F.coalesce(F.col("sales_lines"), F.lit(0)).cast("bigint").alias("sales_lines"),
    )


def units_bought_sold_by_category_year(wh: Warehouse) -> DataFrame:
    """Purchases and sales per (category, year), each fact summed on its own."""
    category = table(wh, "product").select("product_key", "categoria")

    def side(fact: DataFrame, units: str, amount: str) -> DataFrame:
        per_key = fact.groupBy("product_key", _year().alias("year")).agg(_units(units), _amount(amount))
        named = per_key.join(category, "product_key")
        return named.groupBy("categoria", "year").agg(
            F.sum(units).cast("bigint").alias(units), F.sum(amount).cast(AMOUNT).alias(amount)
        )

    out = drill_across(
        side(purchases(wh), "units_bought", "purchase_amount"), side(sales(wh), "units_sold", "sales_amount"),
        ["categoria", "year"],
    )
    return out.select("categoria", "year", "units_bought", "purchase_amount", "units_sold", "sales_amount")


def approx_distinct_customers_by_branch_year(wh: Warehouse, relative_error: float = 0.01) -> DataFrame:
    """Lines and an estimate of distinct customers per branch and year.

    HyperLogLog++ sketches merge across partitions, so the estimate costs one
    partial aggregation and a small shuffle of sketches.
    """
    per_key = sales(wh).groupBy("branch_key", _year().alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_key", relative_error).cast("double").alias("distinct_customers"),
    )
    members = table(wh, "branch").select("branch_key", "cod_sucursal")
    return per_key.join(members, "branch_key").select("cod_sucursal", "year", "lines", "distinct_customers")


def catalog_drill_down(wh: Warehouse, categoria: str) -> DataFrame:
    """Units and amount sold per brand within one category."""
    chosen = table(wh, "product").where(F.col("categoria") == F.lit(categoria)).select("product_key", "categoria", "marca_producto")
    per_key = sales(wh).groupBy("product_key").agg(_units("units"), _amount("amount"))
    named = per_key.join(chosen, "product_key")
    return drill_down(
        named, {"categoria": categoria}, ["marca_producto"],
        [F.sum("units").cast("bigint").alias("units_sold"), F.sum("amount").cast(AMOUNT).alias("sales_amount")],
    )


def purchases_by_branch_supplier_year(wh: Warehouse) -> DataFrame:
    """Purchase units and amount per branch, supplier and year."""
    per_key = purchases(wh).groupBy("branch_key", "supplier_key", _year().alias("year")).agg(
        _units("units_bought"), _amount("purchase_amount")
    )
    per_key = per_key.join(table(wh, "branch").select("branch_key", "cod_sucursal"), "branch_key")
    per_key = per_key.join(table(wh, "supplier").select("supplier_key", "cod_proveedor", "nombre_proveedor"), "supplier_key")
    return per_key.select("cod_sucursal", "cod_proveedor", "nombre_proveedor", "year", "units_bought", "purchase_amount")


# -- the retail cube as a star model -------------------------------------
RETAIL_DIMENSIONS = {
    "calendar": Dimension("calendar", "date_key", ("year", "quarter", "month", "month_name", "day", "full_date"), small=True),
    "product": Dimension("product", "product_key", ("cod_producto", "nombre_producto", "marca_producto", "categoria")),
    "branch": Dimension("branch", "branch_key", ("cod_sucursal", "nombre_sucursal", "departamento", "region")),
    "supplier": Dimension("supplier", "supplier_key", ("cod_proveedor", "nombre_proveedor")),
    "customer": Dimension("customer", "customer_key", ("cod_cliente", "nombre_cliente", "tipo_cliente")),
    "seller": Dimension("seller", "seller_key", ("cod_vendedor", "nombre_vendedor")),
}
RETAIL_FACTS = {
    "purchase_fact": Fact("purchase_fact", {
        "calendar": ("calendar", "date_key"), "product": ("product", "product_key"),
        "branch": ("branch", "branch_key"), "supplier": ("supplier", "supplier_key"),
    }, {"calendar.year": "year"}),
    "sales_fact": Fact("sales_fact", {
        "calendar": ("calendar", "date_key"), "product": ("product", "product_key"),
        "branch": ("branch", "branch_key"), "customer": ("customer", "customer_key"),
        "seller": ("seller", "seller_key"),
    }, {"calendar.year": "year"}),
}
#: The cube's measures: all are sums (unit cost and unit price included) or row counts.
RETAIL_MEASURES = {
    "units_bought": Measure("units_bought", "purchase_fact", "sum", "units"),
    "unit_cost_sum": Measure("unit_cost_sum", "purchase_fact", "sum", "unit_cost"),
    "purchase_amount": Measure("purchase_amount", "purchase_fact", "sum", "amount"),
    "purchase_lines": Measure("purchase_lines", "purchase_fact", "count"),
    "units_sold": Measure("units_sold", "sales_fact", "sum", "units"),
    "unit_price_sum": Measure("unit_price_sum", "sales_fact", "sum", "unit_price"),
    "sales_amount": Measure("sales_amount", "sales_fact", "sum", "amount"),
    "sales_lines": Measure("sales_lines", "sales_fact", "count"),
}


def retail_model(wh: Warehouse) -> StarModel:
    """The retail cube over the stored tables; questions by month or coarser go to the stored summary if there is one."""
    tables = {name: table(wh, name) for name in list(RETAIL_DIMENSIONS) + list(RETAIL_FACTS)}
    summaries = []
    if wh.exists(retail_summary.SUMMARY):
        retail_summary.refresh(wh)
        for fact in RETAIL_FACTS:
            name = f"{fact}_by_month"
            tables[name] = retail_summary.read(wh, fact)
            summaries.append(Summary(name, fact, retail_summary.ATTRIBUTES, retail_summary.MEASURES[fact], rows=tables[name].count()))
    return StarModel(RETAIL_DIMENSIONS, RETAIL_FACTS, RETAIL_MEASURES, tables, summaries)
