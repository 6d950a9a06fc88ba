"""Connected components of a graph too large for one machine.

Edges are rewired in turns until every node points at the smallest node of its
component: first each node's larger neighbours, then its smaller ones, are
linked to its smallest neighbour.  The number of turns grows with the logarithm
of the graph's size.  Every turn is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import written


def _rewired(edges: DataFrame, larger: bool) -> DataFrame:
    """``edges`` hold ``a > b``.  Link each node's larger, or its smaller, neighbours to its smallest one."""
    both = edges.select("a", "b")
    if larger:
        both = both.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = both.join(least, "a")
    if larger:
        new = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        new = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return new.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes with an edge ``a``-``b`` but the roots."""
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b"))
    now, before = written(ordered.distinct(), "edges"), None
    while True:
        state = tuple(now.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first())
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = written(_rewired(_rewired(now, larger=True), larger=False), "edges")
