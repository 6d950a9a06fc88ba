"""Copy warehouse tables to and from a relational database over JDBC.

Writes go out in batches from every partition; reads split the table on a
numeric column into ranges fetched in parallel.  The database, its URL and
driver are the caller's.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Recreate ``table`` and insert ``df`` in batches of ``batch_size`` rows per partition."""
    opts = {"batchsize": str(batch_size), "truncate": "false", **(properties or {})}
    df.write.mode("overwrite").options(**opts).jdbc(url, table)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table``; with ``split_column`` and bounds, as ``partitions`` parallel range queries."""
    props = dict(properties or {})
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props)


def round_trip(df: DataFrame, url: str, table: str, key: str | None = None, properties: Mapping[str, str] | None = None) -> tuple[int, int, bool]:
    """Write ``df``, read it back and compare as multisets: (rows written, rows read, identical)."""
    write_table(df, url, table, properties)
    if key:
        bounds = df.agg(F.min(key), F.max(key)).first()
        back = read_table(df.sparkSession, url, table, key, bounds[0], bounds[1], properties=properties)
    else:
        back = read_table(df.sparkSession, url, table, properties=properties)
    back = back.select([F.col(c).cast(df.schema[c].dataType) for c in df.columns])
    written, read = df.count(), back.count()
    same = written == read and df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()
    return written, read, same
