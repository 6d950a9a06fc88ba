"""Surrogate keys that follow a sort order, computed without a global sort task.

A global ``row_number()`` puts every row on one task.  Instead, members are
range-partitioned on the order columns and sorted within partitions; each row
records its partition and a partition-local increasing id.  The tagged rows
are checkpointed to the shared checkpoint folder, which freezes the sampled
range bounds, so a re-run of any stage sees the same partitions.  A small table
of one row per partition (its size and first id) is turned into offsets by a
running sum and broadcast back.  Key = start + offset + position in partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def surrogate_keys(
    df: DataFrame, order: Sequence[str | Column], key: str, start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Add ``key``: consecutive integers from ``start`` in ``order``.

    ``order`` must identify rows uniquely for the keys to be repeatable.
    """
    cols = _order_columns(order)
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_sk_part", F.spark_partition_id())
        .withColumn("_sk_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_sk_part").agg(F.count("*").alias("_sk_n"), F.min("_sk_pos").alias("_sk_first"))
    before = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_sk_part",
        "_sk_first",
        F.coalesce(F.sum("_sk_n").over(before), F.lit(0)).alias("_sk_before"),
    )
    keyed = tagged.join(F.broadcast(offsets), "_sk_part")
    value = F.lit(start).cast("bigint") + F.col("_sk_before") + F.col("_sk_pos") - F.col("_sk_first")
    return keyed.withColumn(key, value.cast("bigint")).drop("_sk_part", "_sk_pos", "_sk_first", "_sk_before")


def next_key(existing: DataFrame, key: str) -> int:
    """One more than the largest stored key (1 for an empty table)."""
    top = existing.agg(F.max(key).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1
