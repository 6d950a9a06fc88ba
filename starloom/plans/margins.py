"""Profit of each sale from what the very units it sold had cost, first bought being first sold.

Bought and sold units of a product at a branch stand in two rows, in order of date and line.  The n-th unit sold costs what
the n-th unit bought did, even if that was bought later, as stock held before the first purchase is unknown.  Lines are
stretches of these rows.  Both rows are cut into pieces of fixed length, and only lines within the same piece are compared, so
neither a popular product nor a busy branch ends up on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans import retail
from starloom.sources.warehouse import Warehouse

GROUP = ["product_key", "branch_key"]
YEAR = [*GROUP, "year"]
#: Units in a piece.
PIECE = 2048
MONEY = "decimal(24,2)"


def stretches(lines: DataFrame) -> DataFrame:
    """Add ``first`` and ``past``: where each line's units begin and end among those of its product and branch.

    Units are added up per year first; a window then holds one year of one product at one branch, or the years of one.
    """
    years = lines.groupBy(*YEAR).agg(F.sum("units").alias("_year"))
    earlier = Window.partitionBy(*GROUP).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = years.select(*YEAR, F.coalesce(F.sum("_year").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(*YEAR).orderBy("date_key", "line_no", "load_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = lines.join(years, YEAR).withColumn("past", F.col("_before") + F.sum("units").over(so_far))
    return placed.withColumn("first", F.col("past") - F.col("units")).drop("_before")


def _pieces(lines: DataFrame, *columns: str) -> DataFrame:
    numbers = F.sequence(F.floor(F.col("first") / PIECE), F.floor((F.col("past") - 1) / PIECE))
    return lines.where("units > 0").select(*GROUP, "first", "past", *columns, F.explode(numbers).alias("piece"))


def sales_margins(wh: Warehouse) -> DataFrame:
    """One row per stored sales line: how many of its units have a bought counterpart, their cost and the profit on them."""
    bought = _pieces(stretches(retail.purchases(wh)), "unit_cost").withColumnsRenamed({"first": "_first", "past": "_past"})
    sold = retail.sales(wh)
    start, end = F.col("piece") * PIECE, (F.col("piece") + 1) * PIECE
    common = F.least("past", "_past", end) - F.greatest("first", "_first", start)
    met = _pieces(stretches(sold), "load_id", "line_no").join(bought, [*GROUP, "piece"]).withColumn("common", common).where("common > 0")
    costs = met.groupBy("load_id", "line_no").agg(
        F.sum("common").alias("costed_units"), F.sum(F.col("common").cast("decimal(12,0)") * F.col("unit_cost")).cast(MONEY).alias("cost")
    )
    out = sold.join(costs, ["load_id", "line_no"], "left").fillna(0, ["costed_units"]).withColumn("cost", F.coalesce("cost", F.lit(0).cast(MONEY)))
    out = out.join(retail.table(wh, "product").select("product_key", "cod_producto"), "product_key")
    out = out.join(retail.table(wh, "branch").select("branch_key", "cod_sucursal"), "branch_key")
    profit = F.col("costed_units").cast("decimal(12,0)") * F.col("unit_price") - F.col("cost")
    return out.select("line_no", "cod_producto", "cod_sucursal", "units", "costed_units", "cost", profit.cast(MONEY).alias("profit"))
