"""Nearest neighbours by inner product, from a permutation index.

A vector is represented by the pivots nearest to it, in order.  Vectors near each other see the pivots in nearly the same
order, so the footrule distance of two such orders, the sum of differences in place, tells roughly how near they are.  The
index keeps an inverted file for every pivot: which vectors have it among their nearest, and in which place.  A query reads
the files of its own nearest pivots, ranks vectors by footrule distance, and compares the best ranked share exactly.

How large that share must be depends on the data: small where vectors form groups, large where they are spread evenly.  It is
measured when the index is made, on a sample of at most ``SAMPLE`` vectors, which also gives the pivots.  Every vector is indexed.

Queries are searched ``QUERIES`` at a time, each batch sent to all blocks of the index.  No task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import written

PIVOTS = 256
#: Nearest pivots that represent a vector.
POSTED = 32
SAMPLE = 4096
#: Part of the sampled neighbours that must lie within the share that is compared exactly.
AIM = 0.96
#: Vectors in a block of the index, and queries searched at once.
BLOCK = 1 << 13
QUERIES = 1 << 15
_BLOCK_ROW = "ids array<bigint>, vectors array<double>, file_starts array<int>, members array<int>, places array<int>"


@dataclass
class Index:
    """Blocks of vectors with their inverted files, and what is needed to place a query among them."""

    blocks: DataFrame
    pivots: np.ndarray
    longest: float
    share: float


@dataclass
class Block:
    ids: np.ndarray
    vectors: np.ndarray
    file_starts: np.ndarray
    members: np.ndarray
    places: np.ndarray


def usable_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and ``v`` of the vectors that can be compared.

    Vectors that are null, zero, without an id, or hold a null or non-finite component take no part, nor do those of another
    length than most.  Of vectors that share an id, the smallest counts.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    facts = rows.agg(F.mode(F.size("v"), True).alias("size"), F.count("id").alias("n"), F.count_distinct("id").alias("ids")).first()
    rows = rows.where(F.size("v") == F.lit(facts.size))
    return rows if facts.n == facts.ids else rows.groupBy("id").agg(F.min("v").alias("v"))


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(rows, -1)


def _on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Scale to length 1 at most and fill up to 1 in one more dimension: the largest inner product is then the smallest angle."""
    vectors = vectors / longest
    return np.column_stack([vectors, np.sqrt(np.maximum(0, 1 - (vectors * vectors).sum(1)))])


def _nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each point's nearest pivots, nearest first."""
    return np.argsort(-(points @ pivots.T), axis=1, kind="stable")[:, :POSTED]


def _query_points(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros(len(vectors))])


def _block(ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float) -> Block:
    nearest = _nearest_pivots(_on_sphere(vectors, longest), pivots)
    order = np.argsort(nearest.ravel(), kind="stable")
    starts = np.searchsorted(nearest.ravel()[order], np.arange(len(pivots) + 1))
    members, places = np.divmod(order, nearest.shape[1])
    return Block(ids, vectors, starts, members, places)


def _closeness(block: Block, nearest: np.ndarray) -> np.ndarray:
    """How far each vector's footrule distance from the query stays below that of a vector without a common pivot, halved.

    A pivot that only one of them has counts as standing right behind the other's last, so a common pivot saves twice the
    distance from the later of its two places to that.
    """
    saved = np.zeros(len(block.ids), np.int32)
    for place, pivot in enumerate(nearest):
        file = slice(block.file_starts[pivot], block.file_starts[pivot + 1])
        saved[block.members[file]] += (len(nearest) - np.maximum(block.places[file], place)).astype(np.int32)
    return saved


def _best(block: Block, query_id: int, query: np.ndarray, nearest: np.ndarray, share: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` nearest within the best ranked share of a block; vectors of equal rank stay together."""
    saved = _closeness(block, nearest)
    kept = min(len(saved), max(k + 1, int(np.ceil(share * len(saved)))))
    near = np.flatnonzero((saved >= np.partition(saved, len(saved) - kept)[len(saved) - kept]) & (block.ids != query_id))
    scores = block.vectors[near] @ query
    if len(near) > k:
        last = np.partition(scores, len(near) - k)[len(near) - k]
        near = near[scores >= last - 1e-9 * max(1.0, abs(last))]
    # Summed row by row, so that equal vectors have equal scores wherever they stand.
    scores = (block.vectors[near] * query).sum(1)
    first = np.lexsort((block.ids[near], -scores))[:k]
    return scores[first], block.ids[near][first]


def _needed_share(sample: np.ndarray, pivots: np.ndarray, longest: float, total: int, k: int) -> float:
    """The share of best ranked vectors that holds ``AIM`` of the neighbours of some sampled vectors.

    As many neighbours are looked at as lie as deep in the sample as ``k`` do in all vectors, but three at least.
    """
    block = _block(np.arange(len(sample)), sample, pivots, longest)
    depth = min(len(sample) - 1, max(3, round(k * len(sample) / total)))
    ranks = []
    for i in range(0, len(sample), max(1, len(sample) // 512)):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        saved = _closeness(block, _nearest_pivots(_query_points(sample[i : i + 1]), pivots)[0])
        neighbours = np.argpartition(-scores, depth - 1)[:depth]
        ranks.append((saved[None, :] > saved[neighbours][:, None]).sum(1) + 1)
    return float(np.quantile(np.concatenate(ranks), AIM) / len(sample))


def build_index(vectors: DataFrame, k: int = 20) -> Index:
    """Index all ``vectors`` (``id``, ``v``: see ``usable_vectors``) for searches of ``k`` neighbours."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    facts = vectors.agg(F.count("id").alias("n"), F.max(length).alias("longest")).first()
    blocks_of = vectors.sparkSession.createDataFrame([], _BLOCK_ROW)
    if not facts.n:
        return Index(blocks_of, np.zeros((0, 1)), 1.0, 1.0)
    # Few rows beyond the sample pass the bound on their hash, so that tasks send little to the driver.
    spread = F.xxhash64("id", F.lit("sample"))
    bound = min(1.0, 1.3 * SAMPLE / facts.n) * (1 << 30)
    picked = vectors.where(F.pmod(spread, F.lit(1 << 30)) < bound).orderBy(spread).limit(SAMPLE).select("v").toArrow()
    sample = _matrix(picked.column("v"), picked.num_rows)
    pivots = _on_sphere(sample[:PIVOTS], facts.longest)
    share = _needed_share(sample, pivots, facts.longest, facts.n, k) if len(sample) > 1 else 1.0

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            made = _block(np.asarray(table.column("id")), _matrix(table.column("v"), len(table)), pivots, facts.longest)
            return pa.RecordBatch.from_pydict({
                "ids": [made.ids], "vectors": [made.vectors.ravel()], "file_starts": pa.array([made.file_starts], pa.list_(pa.int32())),
                "members": pa.array([made.members], pa.list_(pa.int32())), "places": pa.array([made.places], pa.list_(pa.int32())),
            })

        waiting, n = [], 0
        for batch in batches:
            while n + len(batch) >= BLOCK:
                yield rows([*waiting, batch.slice(0, BLOCK - n)])
                batch, waiting, n = batch.slice(BLOCK - n), [], 0
            if len(batch):
                waiting, n = [*waiting, batch], n + len(batch)
        if waiting:
            yield rows(waiting)

    blocks = vectors.coalesce(-(-facts.n // BLOCK)).mapInArrow(index, _BLOCK_ROW)
    return Index(written(blocks, "permutation-index"), pivots, facts.longest, share)


def _search(index: Index, queries: pa.Table, k: int) -> DataFrame:
    """The ``k`` nearest that each task of the index finds for each query."""
    spark = index.blocks.sparkSession
    vectors = _matrix(queries.column("v"), len(queries))
    sent = spark.sparkContext.broadcast((np.asarray(queries.column("id")), vectors, _nearest_pivots(_query_points(vectors), index.pivots)))
    share = index.share

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, nearest = sent.value
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        for batch in batches:
            for row in range(len(batch)):
                arrays = [np.asarray(batch.column(c)[row].values) for c in range(5)]
                block = Block(arrays[0], arrays[1].reshape(len(arrays[0]), -1), *arrays[2:])
                for i, query_id in enumerate(ids):
                    scores, found = (np.concatenate(x) for x in zip(best[i], _best(block, query_id, vectors[i], nearest[i], share, k)))
                    first = np.lexsort((found, -scores))[:k]
                    best[i] = scores[first], found[first]
        sizes = [len(found) for _, found in best]
        if sum(sizes):
            scores, found = (np.concatenate(x) for x in zip(*best))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, sizes)), pa.array(found), pa.array(scores)], ["query_id", "id", "score"])

    # One task a core: what a task finds does not grow with the index.
    blocks = index.blocks.coalesce(spark.sparkContext.defaultParallelism)
    return blocks.mapInArrow(search, "query_id bigint, id bigint, score double")


def nearest(index: Index, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` nearest indexed vectors of each query, itself left out.

    ``queries`` are rows of ``usable_vectors``.  Ties go to the smaller id.  If there are fewer vectors, all are returned.
    """
    parts = max(1, -(-queries.count() // QUERIES))
    found = None
    for part in range(parts):
        some = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        if some.num_rows and len(index.pivots):
            one = written(_search(index, some, k), "neighbours")
            found = one if found is None else found.unionByName(one)
    if found is None:
        found = queries.sparkSession.createDataFrame([], "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
