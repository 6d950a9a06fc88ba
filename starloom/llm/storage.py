"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.session import scratch_path


#: Bytes of texts that a Python worker gets at once.  Spark limits rows alone by default, and texts can be very long.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches for the rest of the session, so that their memory does not depend on text length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


#: Per thread, the folders written within each open :func:`passing_tables`.
_open = threading.local()


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove what :func:`written` writes inside the ``with`` block once the block ends without an error.

    The block gets a function that writes a table which stays.  Nothing that is read later may rest on the others.
    """
    outer = getattr(_open, "folders", None)
    folders = _open.folders = []

    def lasting(df: DataFrame, label: str) -> DataFrame:
        _open.folders = outer
        try:
            return written(df, label)
        finally:
            _open.folders = folders

    try:
        yield lasting
    finally:
        _open.folders = outer
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost.
    """
    bound_batches(df.sparkSession)
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    if getattr(_open, "folders", None) is not None:
        _open.folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
