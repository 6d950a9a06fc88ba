"""Fixed-size count tables over a whole corpus.

Keys are hashed to a fixed number of slots, so the table that reaches the
driver and the workers has the same size for any amount of data.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLOTS = 1 << 20
_PART = 1 << 15
_KIND = "part int, counts binary"


def _packed(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for part, counts in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([zlib.compress(counts.tobytes(), 1)], pa.binary())], ["part", "counts"]
        )


def slot_counts(df: DataFrame, slots_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Count the slot numbers that ``slots_of`` finds in every batch of ``df``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for slots in slots_of(batch):
                table += np.bincount(slots, minlength=SLOTS)
        if table.any():
            yield from _packed(dict(enumerate(table.reshape(-1, _PART))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(zlib.decompress(packed), np.int64)
        yield from _packed(totals)

    table = np.zeros((SLOTS // _PART, _PART), np.int64)
    for row in df.mapInArrow(count, _KIND).repartition(SLOTS // _PART, "part").mapInArrow(add, _KIND).toLocalIterator():
        table[row.part] = np.frombuffer(zlib.decompress(row.counts), np.int64)
    return table.ravel()
