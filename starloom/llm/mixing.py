"""Mix sources, languages and topics to target weights.

The tokens of all documents are summed per cell of source, language and topic.
Iterative proportional fitting then scales the cells until every value of every
margin has its target share.  It works on tables of cells and values, so neither
has a largest number.  One more factor, the same for all cells, makes the expected
tokens of the sample meet a stated part of all tokens.  No document is repeated: a
cell that should grow beyond what it has is kept whole, and the others make up for it.

Topics are learned from the texts: all documents are clustered by their words, and
every document gets the nearest cluster.

The draw hashes the whole row's id and text with a seed: it repeats exactly if
an executor is lost, and repeated rows share their fate.  Null values of a
margin form a value of their own.  An empty table gives an empty sample.
Columns of the documents keep their names; ``out`` is added or replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import written
from starloom.llm.words import SPACES, Words, blocks, byte_values

#: Slots that the words of a document are counted in.
SLOTS = 512
#: Groups of documents that the first centres are made from.
GROUPS = 128
#: Documents whose counts are worked on at once.
_AT_ONCE = 2048
#: A run of anything but white space.
WORD = r"[^\x20\x09-\x0D]+"
_VALUES = byte_values(SPACES, lower=True)


@dataclass
class Topics:
    """For each slot and topic, how much a word of that slot speaks for the topic."""

    weights: np.ndarray


def _slot_counts(texts: pa.Array) -> pa.Array:
    """How many words of each text fall in each slot, as bytes of 32-bit numbers."""
    parts = []
    for block in blocks(texts, 1 << 16):
        words = Words.of(block, _VALUES)
        counts = np.bincount(words.docs * SLOTS + (words.hashes >> np.uint64(55)).astype(np.int64), minlength=block.n * SLOTS)
        parts += [row.tobytes() for row in counts.astype("<u4").reshape(block.n, SLOTS)]
    return pa.array(parts, pa.binary())


def _summed(counted: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``part`` of the slot counts of many documents at once, a table of numbers, summed over all documents."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in found:
            for first in range(0, batch.num_rows, _AT_ONCE):
                rows = batch.column(0).slice(first, _AT_ONCE).to_pylist()
                one = part(np.frombuffer(b"".join(rows), "<u4").reshape(len(rows), SLOTS).astype(np.float32))
                total = one if total is None else total + one
        if total is not None:
            values = pa.array(total.ravel().astype(float))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), values], ["at", "value"])

    sums = counted.select("counts").mapInArrow(batches, "at bigint, value double").groupBy("at").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(sums)])


def _points(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Documents as directions of length 1."""
    points = counts * rarity.astype(np.float32) + np.float32(1e-9)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _first_centres(groups: np.ndarray, sizes: np.ndarray, topics: int) -> np.ndarray:
    """Centres to start from: groups of many documents that are unlike each other, moved to the middle of those around them."""
    points, sizes = groups[sizes > 0] / np.linalg.norm(groups[sizes > 0], axis=1, keepdims=True), sizes[sizes > 0]
    centres = points[[sizes.argmax()]]
    while len(centres) < min(topics, len(points)):
        centres = np.vstack([centres, points[(sizes * (1 - (points @ centres.T).max(1))).argmax()]])
    for _ in range(20):
        nearest = (points @ centres.T).argmax(1)
        sums = np.array([(points * sizes[:, None])[nearest == k].sum(0) if (nearest == k).any() else centre for k, centre in enumerate(centres)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def learn_topics(docs: DataFrame, text: str = "text", topics: int = 8, rounds: int = 20) -> Topics:
    """Cluster all documents by their words, rare ones counting more.

    The counts of each document are written once; every round reads them in parallel and returns one sum for each cluster and slot.
    """
    counted = written(docs.where(F.col(text).rlike(WORD)).select(F.arrow_udf(_slot_counts, "binary")(text).alias("counts")), "slots")
    n = counted.count()
    if not n:
        return Topics(np.zeros((SLOTS, 1)))
    rarity = np.log((1 + n) / (1 + _summed(counted, lambda counts: (counts > 0).sum(0))))

    def group_sums(counts: np.ndarray) -> np.ndarray:
        """Documents grouped by their weightiest slots: for each group, its sum and size."""
        points = _points(counts, rarity)
        group = points.reshape(len(points), -1, GROUPS).max(1).argmax(1)
        sums = np.zeros((GROUPS, SLOTS + 1))
        np.add.at(sums, group, np.hstack([points, np.ones((len(points), 1))]))
        return sums

    groups = _summed(counted, group_sums).reshape(GROUPS, SLOTS + 1)
    centres = _first_centres(groups[:, :-1], groups[:, -1], topics)

    def nearest_sums(counts: np.ndarray) -> np.ndarray:
        points = _points(counts, rarity)
        nearest = (points @ centres.T.astype(np.float32)).argmax(1)
        return np.array([points[nearest == k].sum(0, dtype=float) for k in range(len(centres))])

    for _ in range(rounds):
        sums = _summed(counted, nearest_sums).reshape(centres.shape)
        sums = np.where(sums.any(1, keepdims=True), sums, centres)
        before, centres = centres, sums / np.linalg.norm(sums, axis=1, keepdims=True)
        if np.abs(centres - before).max() < 1e-6:
            break
    return Topics(rarity[:, None] * centres.T)


def topic_of(text: Column, model: Topics) -> Column:
    """The topic of each text, ``topic-1`` and so on; texts without words have none."""

    def batch(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0, np.int64)]
        for block in blocks(texts):
            words = Words.of(block, _VALUES)
            slots = (words.hashes >> np.uint64(55)).astype(np.int64)
            scores = [np.bincount(words.docs, weights[slots], minlength=block.n) for weights in model.weights.T]
            found.append(np.where(words.counts > 0, np.argmax(scores, axis=0) + 1, 0))
        names = pa.array([None, *(f"topic-{k + 1}" for k in range(model.weights.shape[1]))], pa.string())
        return names.take(pa.array(np.concatenate(found)))

    return F.arrow_udf(batch, "string").asNondeterministic()(text)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _value(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def flattened_targets(docs: DataFrame, margins: dict[str, float], tokens: Column) -> dict[str, DataFrame]:
    """Targets per margin, ``value`` and ``share``: today's tokens to the given power, so that large values give way to small ones."""
    cells = written(docs.groupBy(*[_value(name).alias(name) for name in margins]).agg(F.sum(tokens).alias("_n")), "cells")
    return {
        name: cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("_n"), F.lit(power)).alias("share")).where("share > 0")
        for name, power in margins.items()
    }


def _weighted(cells: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with the product of their values' factors as ``weight``."""
    weight = F.lit(1.0)
    for key, table in factors.items():
        cells = cells.join(table.select(F.col("value").alias(key), F.col("factor").alias(f"{key}_factor")), key)
        weight *= F.col(f"{key}_factor")
    return cells.withColumn("weight", weight).drop(*[f"{key}_factor" for key in factors])


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 200, close: float = 1e-7) -> DataFrame:
    """Add the ``weight`` that gives every margin of ``cells`` its target shares, by iterative proportional fitting.

    ``cells`` have a column per margin and their tokens ``n``; targets are relative to each other.  A target for a value
    without tokens is left out, and the other shares of that margin grow to fill it.  Cells without tokens or without a
    target are left out too.  If no weights meet all targets, fitting ends when it gets no closer.
    """
    cells = cells.where("n > 0")
    for key, target in targets.items():
        cells = cells.join(target.where("share > 0").select(F.col("value").alias(key)), key, "left_semi")
    cells = written(cells, "cells")
    everything = float(cells.agg(F.sum("n")).first()[0] or 0)
    factors = {}
    for key, target in targets.items():
        present = written(target.join(cells.select(F.col(key).alias("value")).distinct(), "value", "left_semi"), "targets")
        wanted = F.col("share") / F.lit(float(present.agg(F.sum("share")).first()[0] or 1)) * everything
        factors[key] = present.select("value", wanted.alias("wanted"), F.lit(1.0).alias("factor"))
    before = float("inf")
    for _ in range(rounds if everything else 0):
        off = 0.0
        for key in factors:
            others = _weighted(cells, {k: v for k, v in factors.items() if k != key})
            now = others.groupBy(F.col(key).alias("value")).agg(F.sum(F.col("n") * F.col("weight")).alias("now"))
            factor = F.col("wanted") / F.col("now")
            fitted = factors[key].join(now, "value").select("value", "wanted", factor.alias("factor"), F.abs(factor / F.col("factor") - 1).alias("change"))
            factors[key] = written(fitted, "factors")
            off = max(off, factors[key].agg(F.max("change")).first()[0])
        if off < close or abs(before - off) < close:
            break
        before = off
    return _weighted(cells, factors)


def _probabilities(weights: DataFrame, keep: float) -> DataFrame:
    """Add ``probability``: in proportion to ``weight``, 1 at most, so that the expected tokens are ``keep`` of all."""
    whole, factor = -1, 0.0
    while True:
        full = F.col("weight") * factor >= 1
        sums = weights.agg(
            F.sum("n").alias("n"), F.count_if(full).alias("whole"), F.coalesce(F.sum(F.when(full, F.col("n"))), F.lit(0)).alias("kept"),
            F.sum(F.when(~full, F.col("n") * F.col("weight"))).alias("rest"),
        ).first()
        # Cells that are kept whole leave the others more to make up for; they only ever become more.
        if sums.whole == whole or not sums.rest:
            return weights.withColumn("probability", F.least(F.col("weight") * factor, F.lit(1.0)))
        whole, factor = sums.whole, max(factor, (keep * float(sums.n) - float(sums.kept)) / sums.rest)


def sample(
    docs: DataFrame, targets: dict[str, DataFrame], tokens: Column, keep: float = 0.75, doc_id: str = "doc_id", text: str = "text", out: str = "mixing", seed: int = 17, close: float = 0.01
) -> DataFrame:
    """Keep documents by their cell's probability, about ``keep`` of all tokens; ``out`` holds ``weight`` and ``probability``.

    Fitting ends when no value's weight changes by more than the part ``close`` any more, far less than the draw itself varies.
    """
    keys = {f"_cell{i}": name for i, name in enumerate(targets)}
    cells = docs.groupBy(*[_value(name).alias(key) for key, name in keys.items()]).agg(F.sum(tokens).alias("n"))
    weights = _probabilities(written(rake(cells, {key: targets[name] for key, name in keys.items()}, close=close), "weights"), keep)
    mixing = F.struct("weight", "probability")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (
        docs.withColumns({key: _value(name) for key, name in keys.items()})
        .withColumn("_draw", draw)
        .join(weights.select(*keys, mixing.alias("_mixing")), list(keys))
        .where(F.col("_draw") < F.col("_mixing.probability"))
        .withColumn(out, F.col("_mixing"))
        .drop(*keys, "_draw", "_mixing")
    )
