"""The warehouse store: named Parquet tables below one root folder.

Parquet enforces no keys, so the loads keep tables insert-only: new members
and facts are appended after an anti-join against what is stored, which makes
every load safe to rerun and to resume after a stop.  Dimensions are written
before facts, as a relational load would commit them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("at", T.TimestampNTZType(), False),
    ]
)


class Warehouse:
    """Named tables under ``root``; each table is a Parquet folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Tables in the session's catalog: name -> (database.name, whether it is partitioned).
        self.catalogued: dict[str, tuple[str, bool]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return False
        # A write that stopped after moving files, but before its marker, has left rows that count.
        names = [status.getPath().getName() for status in fs.listStatus(hpath)]
        return any(n == "_SUCCESS" or n[0] not in "_." for n in names)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; a table never written reads as empty when ``schema`` is given."""
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(f"warehouse table {name!r} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def create_tables(self, database: str, tables: Mapping[str, tuple[T.StructType, tuple[str, ...]]]) -> None:
        """Create typed tables (schema, partition columns) in the session's catalog, so that SQL reads them as ``database.name``.

        New tables are empty; what is stored already stays.  Later writes through this warehouse show at once.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")
        for name, (schema, partitions) in tables.items():
            if not self.exists(name):
                self.spark.createDataFrame([], schema).write.partitionBy(*partitions).parquet(self.path(name))
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            parted = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet {parted} LOCATION '{self.path(name)}'")
            self.catalogued[name] = (f"`{database}`.`{name}`", bool(partitions))
            self._show(name)

    def _show(self, name: str) -> None:
        """Let the catalog see new files and partitions of a table."""
        if name in self.catalogued:
            table, partitioned = self.catalogued[name]
            if partitioned:
                self.spark.catalog.recoverPartitions(table)
            self.spark.catalog.refreshTable(table)

    def overwrite(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        self._write(df, name, "overwrite", partition_by)

    def append(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> None:
        self._write(df, name, "append", partition_by)

    def _write(self, df: DataFrame, name: str, mode: str, partition_by: tuple[str, ...]) -> None:
        if not partition_by:
            df.write.mode(mode).option("compression", "zstd").parquet(self.path(name))
            self._show(name)
            return
        # Rows of one folder meet before the write, or every task would add a small file to every folder; adaptive
        # execution splits folders that are too large for one task.
        df.hint("rebalance", *partition_by).write.mode(mode).option("compression", "zstd").partitionBy(*partition_by).parquet(self.path(name))
        self._show(name)

    def truncate(self, name: str, schema: T.StructType) -> None:
        """Empty a table while keeping it readable with its schema."""
        self.overwrite(self.spark.createDataFrame([], schema), name)

    # -- load journal -------------------------------------------------
    def mark(self, load_id: str, stage: str) -> None:
        """Record that ``stage`` of load ``load_id`` finished."""
        self.mark_all(self.spark.createDataFrame([(load_id, stage)], "load_id string, stage string").coalesce(1))

    def mark_all(self, finished: DataFrame) -> None:
        """Record many finished stages at once: rows of ``load_id`` and ``stage``."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self.append(finished.select("load_id", "stage", F.lit(now).cast("timestamp_ntz").alias("at")), "_journal")

    def stages(self, load_id: str) -> set[str]:
        """Stages of ``load_id`` already recorded (a handful of rows)."""
        if not self.exists("_journal"):
            return set()
        journal = self.read("_journal", JOURNAL_SCHEMA)
        rows = journal.where(F.col("load_id") == load_id).select("stage").distinct().collect()
        return {r.stage for r in rows}
