"""Score texts with a language model whose pair counts are held in a log-frequency Bloom filter.

A token that followed the one before it in training has a probability from how often it did; any other has one from how
frequent it is by itself.  What the known pairs get together is the part of the training tokens that would still have been in
a known pair without their own occurrence.  After every token the probabilities add up to one at most.

Every pair that occurs twice or more in the training texts is in the filter, however large the corpus is.  Its count is
rounded down to a power of the square root of two, and a pair of level q is put into the filter q times, once with each level
up to q.  A worker finds the level again by asking for one level after the other until one is missing.

The filter grows with the corpus.  It is built in segments of one megabyte, each by one task, and sent to the workers in
shards of ``SHARD`` segments, one after the other; a pair's hash tells its segment.  The texts are read once for each shard.
Counts of single words are exact: the most frequent ``LISTED`` words are sent along, the others are joined to the texts.

A null text is an empty one: its only token is the end.  With no training text every token is unknown and has a probability
of 1.  Repeated rows are counted and scored as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import written
from starloom.llm.words import SPACES, Block, Words, blocks, byte_values, mix

LEAST_PAIR_COUNT = 2
LISTED = 1 << 20
BITS_PER_ENTRY = 12
PROBES = 5
SEGMENT_BITS = 1 << 23
#: Segments that are sent to the workers at once: 64 megabytes.
SHARD = 64
#: Tokens that are counted at once in a worker.
_AT_ONCE = 1 << 20
#: The token that ends every text.
END = np.uint64(0x5851F42D4C957F2D)

_VALUES = byte_values(SPACES, lower=True)


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a block and the number of tokens per document; each document closes with ``END``."""
    words = Words.of(block, _VALUES)
    return np.insert(words.hashes, np.cumsum(words.counts), END), words.counts + 1


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; texts begin after an end."""
    return mix(np.append(END, hashes)[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes)


def _count(texts: DataFrame) -> DataFrame:
    """How often each token, and each pair of neighbouring tokens, occurs: ``pair``, ``key`` and ``n``."""

    def rows(kept: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes = np.concatenate(kept)
        for pair, keys in ((False, hashes), (True, pair_hashes(hashes))):
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), pair)), pa.array(keys.view(np.int64)), pa.array(n)], ["pair", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        for batch in batches:
            for block in blocks(batch.column(0)):
                kept.append(tokens(block)[0])
                if sum(map(len, kept)) > _AT_ONCE:
                    yield from rows(kept)
                    kept = []
        if kept:
            yield from rows(kept)

    return texts.mapInArrow(count, "pair boolean, key bigint, n bigint").groupBy("pair", "key").agg(F.sum("n").alias("n"))


# -- the filter -----------------------------------------------------------------
def level_of(n: np.ndarray) -> np.ndarray:
    """1 for the least count that is kept, and one more for every half step of its logarithm."""
    return 1 + np.floor(2 * np.log2(n / LEAST_PAIR_COUNT) + 1e-9).astype(np.int64)


def count_of(level: np.ndarray) -> np.ndarray:
    """The least count of each level; 0 for level 0."""
    return np.where(level > 0, LEAST_PAIR_COUNT * 2.0 ** ((level - 1) / 2), 0.0)


def _steps(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes for a pair begin, and how far apart they are."""
    first = mix(pairs)
    return first, mix(first) | np.uint64(1)


def _places(first: np.ndarray, step: np.ndarray, level: int) -> Iterator[np.ndarray]:
    """Bits of the entries of one level within their segments."""
    at = first + step * np.uint64(level * PROBES)
    for _ in range(PROBES):
        yield (at & np.uint64(SEGMENT_BITS - 1)).astype(np.int64)
        at = at + step


def add_pairs(segment: np.ndarray, pairs: np.ndarray, counts: np.ndarray) -> None:
    """Set the bits of pairs in a segment, one byte per eight bits."""
    levels = level_of(counts)
    first, step = _steps(pairs)
    for level in range(1, int(levels.max(initial=0)) + 1):
        held = levels >= level
        for places in _places(first[held], step[held], level):
            np.bitwise_or.at(segment, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))


def find_levels(segments: np.ndarray, rows: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The level of each pair, looked for in the segment that ``rows`` names; 0 if it is not there."""
    found, on, level = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), 0
    bits, start = segments.ravel(), rows * segments.shape[1]
    first, step = _steps(pairs)
    while len(on):
        level += 1
        held = np.ones(len(on), bool)
        for places in _places(first, step, level):
            held &= (bits[start + (places >> 3)] >> (places & 7).astype(np.uint8)) & 1 > 0
        on, start, first, step = on[held], start[held], first[held], step[held]
        found[on] = level
    return found


def _segments(pairs: DataFrame, number: int) -> DataFrame:
    """Build all segments, each in one task: ``segment`` and its ``bits``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            segments, keys, n = (np.asarray(c) for c in batch.columns)
            for segment in np.unique(segments).tolist():
                mine = segments == segment
                add_pairs(made.setdefault(segment, np.zeros(SEGMENT_BITS // 8, np.uint8)), keys[mine].view(np.uint64), n[mine])
        for segment, bits in made.items():
            yield pa.RecordBatch.from_arrays([pa.array([segment]), pa.array([bits.tobytes()])], ["segment", "bits"])

    placed = pairs.select((F.shiftrightunsigned("key", 32) % F.lit(number)).alias("segment"), "key", "n")
    return placed.repartition(number, "segment").mapInArrow(build, "segment bigint, bits binary")


# -- the model ------------------------------------------------------------------
@dataclass
class PairModel:
    words: np.ndarray
    """Hashes of the listed words, sorted."""
    counts: np.ndarray
    n: int
    distinct: int
    segments: int
    in_pairs: float
    """The part of the probability that goes to known pairs."""

    def general(self, counts: np.ndarray) -> np.ndarray:
        """Probability of tokens with these training counts, whatever stands before them."""
        return (counts + 0.5) / (self.n + 0.5 * (self.distinct + 1))

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Training count of each listed word, or -1."""
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == hashes, self.counts[at], -1) if len(self.words) else np.full(len(hashes), -1)


@dataclass
class FittedModel:
    """What is sent to the workers, and the tables of the filter and of the words that are joined."""

    pairs: PairModel
    filter: DataFrame
    unlisted: DataFrame


def fit(docs: DataFrame, text: str = "text") -> FittedModel:
    """Learn from all ``docs``."""
    counts = written(_count(docs.select(text)), "ngrams")
    words = counts.where(~F.col("pair")).select("key", "n")
    n, distinct = (x or 0 for x in words.agg(F.sum("n"), F.count("n")).first())
    least = words.agg(F.percentile_approx("n", 1 - LISTED / distinct, 10_000)).first()[0] if distinct > LISTED else 0
    listed = words.where(F.col("n") > least).toArrow()
    keys = listed.column(0).to_numpy().view(np.uint64)
    order = np.argsort(keys)

    pairs = counts.where(F.col("pair") & (F.col("n") >= LEAST_PAIR_COUNT)).select("key", "n")
    entries, again = (x or 0 for x in pairs.agg(F.sum(1 + F.floor(2 * F.log2(F.col("n") / LEAST_PAIR_COUNT) + 1e-9)), F.sum(F.col("n") - 1)).first())
    segments = max(1, math.ceil(entries * BITS_PER_ENTRY / SEGMENT_BITS))
    model = PairModel(keys[order], listed.column(1).to_numpy()[order], n, distinct, segments, again / n if n else 0.0)
    return FittedModel(model, written(_segments(pairs, segments), "pair-filter"), words.where(F.col("n") <= least))


#: What a word that is joined later stands for: a token in a known pair or not, or the token before one in a known pair.
_IN_PAIR, _ALONE, _BEFORE = 0, 1, 2
SCORE = "struct<n_tokens:bigint,n_known:bigint,base:double,score:double,others:array<struct<key:bigint,role:int>>>"


def _score_batch(texts: pa.Array, m: PairModel, segments: np.ndarray, first: int) -> pa.StructArray:
    """Sums over the tokens whose pairs belong to the given segments, and their words that are not listed."""
    parts = [[np.zeros(0, k)] for k in (np.int64, np.int64, float, float, np.int64, np.int64, np.int32)]
    for block in blocks(texts):
        hashes, sizes = tokens(block)
        pairs = pair_hashes(hashes)
        segment = ((pairs >> np.uint64(32)) % np.uint64(m.segments)).astype(np.int64) - first
        mine = np.flatnonzero((segment >= 0) & (segment < len(segments)))
        docs = np.repeat(np.arange(block.n), sizes)[mine]
        count = m.count(np.append(END, hashes))
        after, before = count[1:][mine], count[:-1][mine]
        general = m.general(np.maximum(after, 0))
        seen = count_of(find_levels(segments, segment[mine], pairs[mine]))
        score = np.log10(np.where(seen > 0, m.in_pairs * seen / np.maximum(before, 1), (1 - m.in_pairs) * general))
        here, there = np.flatnonzero(after < 0), np.flatnonzero((before < 0) & (seen > 0))
        others = np.concatenate([hashes[mine[here]], np.append(END, hashes)[mine[there]]])
        roles = np.concatenate([np.where(seen[here] > 0, _IN_PAIR, _ALONE), np.full(len(there), _BEFORE)])
        other_docs = np.concatenate([docs[here], docs[there]])
        order = np.argsort(other_docs, kind="stable")
        sums = [np.bincount(docs, x, minlength=block.n) for x in (after >= 0, np.log10(general), score)]
        found = (np.bincount(docs, minlength=block.n), sums[0].astype(np.int64), *sums[1:], np.bincount(other_docs, minlength=block.n), others[order].view(np.int64), roles[order])
        for part, values in zip(parts, found):
            part.append(values)
    n, known, base, score, sizes, others, roles = (np.concatenate(p) for p in parts)
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    unlisted = pa.StructArray.from_arrays([pa.array(others), pa.array(roles, pa.int32())], ["key", "role"])
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(known), pa.array(base), pa.array(score), pa.ListArray.from_arrays(offsets, unlisted)], ["n_tokens", "n_known", "base", "score", "others"]
    )


def _score_shard(rows: DataFrame, text: str, model: FittedModel, first: int) -> DataFrame:
    """What the pairs of one shard add to each text."""
    part = model.filter.where(F.col("segment").between(first, first + SHARD - 1)).toArrow()
    segments = np.zeros((min(SHARD, model.pairs.segments - first), SEGMENT_BITS // 8), np.uint8)
    for segment, bits in zip(part.column(0).to_pylist(), part.column(1)):
        segments[segment - first] = np.frombuffer(bits.as_buffer(), np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast((model.pairs, segments))
    found = F.arrow_udf(lambda texts: _score_batch(texts, *shared.value, first), SCORE).asNondeterministic()(F.col(text))
    return written(rows.select("_row", found.alias("s")).select("_row", "s.*"), "scored")


def score(docs: DataFrame, model: FittedModel, text: str = "text", out: str = "lm") -> DataFrame:
    """Replace ``text`` by a struct ``out``: tokens, known tokens, log10 probability by word counts alone, and by the model."""
    m, sums = model.pairs, ["n_tokens", "n_known", "base", "score"]
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "texts")
    scored = None
    for first in range(0, m.segments, SHARD):
        part = _score_shard(rows, text, model, first)
        scored = part if scored is None else scored.unionByName(part)

    more = F.log10((F.col("n") + 0.5) / 0.5)  # than an unknown word has
    role, none = F.col("role"), F.lit(0.0)
    added = scored.select("_row", F.explode("others").alias("o")).select("_row", "o.*").join(model.unlisted, "key").select(
        "_row", F.lit(0).cast("bigint").alias("n_tokens"), F.when(role == _BEFORE, 0).otherwise(1).cast("bigint").alias("n_known"),
        F.when(role == _BEFORE, none).otherwise(more).alias("base"), F.when(role == _BEFORE, -F.log10("n")).when(role == _ALONE, more).otherwise(none).alias("score"),
    )
    total = scored.select("_row", *sums).unionByName(added).groupBy("_row").agg(*[F.sum(c).alias(c) for c in sums])
    total = total.select("_row", F.struct(*sums).alias("_scored"))
    return rows.drop(text, out).join(total, "_row").withColumnRenamed("_scored", out).drop("_row")
