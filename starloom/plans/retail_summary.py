"""A stored summary of both retail facts per month, product and branch.

The summary grows like the facts do: a refresh reads only the loads that came since the last one and appends their sums.
Whoever reads it sums again, which costs little, as every load adds at most one row per month, product and branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.olap import drill_across
from starloom.plans import retail
from starloom.plans.retail_deliveries import delivery_of
from starloom.sources.warehouse import JOURNAL_SCHEMA, Warehouse

SUMMARY = "retail_summary"
AMOUNT = T.DecimalType(24, 2)
SUMMARY_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()), T.StructField("date_key", T.IntegerType()), T.StructField("product_key", T.LongType()),
    T.StructField("branch_key", T.LongType()), T.StructField("lines", T.LongType()), T.StructField("units", T.LongType()),
    T.StructField("price", AMOUNT), T.StructField("amount", AMOUNT), T.StructField("fact", T.StringType()), T.StructField("year", T.IntegerType()),
])
#: What can be asked of the summary, per role; ``date_key`` is the first day of the month.
ATTRIBUTES = {
    "calendar": ("year", "quarter", "month", "month_name"),
    "product": ("cod_producto", "nombre_producto", "marca_producto", "categoria"),
    "branch": ("cod_sucursal", "nombre_sucursal", "departamento", "region"),
}
#: Measure columns of each fact; the second is the price of one unit.
MEASURES = {"purchase_fact": ("units", "unit_cost", "amount"), "sales_fact": ("units", "unit_price", "amount")}


def refresh(wh: Warehouse) -> None:
    """Add the loads that the summary lacks; without a new load nothing is written."""
    for fact in MEASURES:
        loads = wh.read("_journal", JOURNAL_SCHEMA).where(F.col("stage") == fact).select("load_id").distinct()
        taken = wh.read(SUMMARY, SUMMARY_SCHEMA).where(F.col("fact") == fact).select("load_id").distinct()
        new = loads.join(taken, "load_id", "left_anti")
        ends = new.agg(F.min("load_id"), F.max("load_id")).first()
        if ends[0] is None:
            continue
        # The range lets Spark skip files of other loads by their statistics.
        rows = retail.table(wh, fact).where(F.col("load_id").between(*ends)).join(new, "load_id", "left_semi")
        units, price, amount = MEASURES[fact]
        month = (F.floor(F.col("date_key") / 100) * 100 + 1).cast("int").alias("date_key")
        sums = rows.groupBy("load_id", month, "product_key", "branch_key").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(units).alias("units"), F.sum(price).cast(AMOUNT).alias("price"), F.sum(amount).cast(AMOUNT).alias("amount"),
        )
        # One row without lines marks each load as taken, also if it stored none.
        marks = new.select("load_id", F.lit(0).cast("bigint").alias("lines"))
        sums = sums.unionByName(marks, allowMissingColumns=True)
        sums = sums.withColumns({"fact": F.lit(fact), "year": (F.col("date_key") / 10000).cast("int")})
        wh.append(sums.select(SUMMARY_SCHEMA.fieldNames()), SUMMARY, partition_by=("fact", "year"))


def read(wh: Warehouse, fact: str) -> DataFrame:
    """The summary rows of one fact, under the fact's own column names."""
    rows = wh.read(SUMMARY, SUMMARY_SCHEMA).where((F.col("fact") == fact) & (F.col("lines") > 0))
    return rows.withColumnRenamed("price", MEASURES[fact][1]).drop("fact")


def by_month(wh: Warehouse) -> DataFrame:
    """Purchases and sales side by side per product, branch and month, and the last delivery that added a line to each."""
    grain = ["product_key", "branch_key", "date_key"]

    def side(fact: str, units: str, money: str, lines: str) -> DataFrame:
        return read(wh, fact).groupBy(*grain).agg(
            F.sum("lines").alias(lines), F.sum("units").alias(units), F.sum("amount").cast(AMOUNT).alias(money),
            F.max(delivery_of()).alias(f"{fact}_last"),
        )

    both = drill_across(
        side("purchase_fact", "units_bought", "purchase_amount", "purchase_lines"), side("sales_fact", "units_sold", "sales_amount", "sales_lines"), grain
    )
    both = both.join(retail.table(wh, "product"), "product_key").join(retail.table(wh, "branch"), "branch_key")
    counts = ["purchase_lines", "units_bought", "purchase_amount", "sales_lines", "units_sold", "sales_amount"]
    return both.select(
        "cod_producto", "cod_sucursal", (F.col("date_key") / 10000).cast("int").alias("year"), (F.floor(F.col("date_key") / 100) % 100).cast("int").alias("month"),
        *[F.coalesce(c, F.lit(0).cast(AMOUNT if c.endswith("amount") else "bigint")).alias(c) for c in counts],
        F.greatest("purchase_fact_last", "sales_fact_last").alias("last_delivery_id"),
    )
