"""Groups of documents whose shingles, runs of a few words, overlap by a least share.

A document is the set of its distinct shingles; equal sets are one *text* from
here on.  A ``Rule`` says how many words a shingle has and which percentage of
their union two texts' sets must share to link; groups are what links reach.  The work goes in two steps that together lose
no link:

1. Texts that share the first shingle of a random order are compared with the
   most typical text among them.  This joins most large groups by a link per
   text, without looking at all pairs.
2. The rest is exact.  Shingles are put in several global orders, each with
   rare ones first.  Two linked texts must share a shingle within the first
   part of both, a fifth if the least overlap is 80 %, under *every* order.  Pairs from different groups that pass one
   order, with enough left after the shared shingle to reach the overlap, are
   checked against the other orders, and what remains is compared in full.

Before two texts are compared in full, their shingles' counts in a few bins are.
These differ by no more than the sets do, so the check saves moving texts that
cannot link and drops no link.

How rare a shingle is comes from a fixed-size table of counts over all
documents; it steers the work and never the result.

Rows that share an id are taken as one document.  A document without words, or without text, links with nothing.  One of fewer
words than a shingle is a single shingle.  Repeated rows are equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.slots import SLOTS, slot_counts
from starloom.llm.storage import passing_tables, written
from starloom.llm.words import SPACES, Block, Words, blocks, byte_values, mix

#: Random orders whose first shingles bring texts together in the first step.
MEETINGS = 4
#: Global orders that the second step intersects.
ORDERS = 3
#: Bins in which a text's shingles are counted, modulo 256.
BINS = 128

_VALUES = byte_values(SPACES, lower=True)
_TOKEN_BITS = np.uint64(48)
_TOKEN = np.uint64((1 << 48) - 1)


@dataclass(frozen=True)
class Rule:
    """When two texts link."""

    shingle: int = 5
    """Words of a shingle."""
    least: int = 80
    """Least overlap as a percentage of the union."""


def shingle_sets(block: Block, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every document as 48-bit numbers, with the document of each; sorted by both."""
    words = Words.of(block, _VALUES)
    keys = []
    for length in range(1, rule.shingle + 1):
        at, hashes = words.runs(length)
        docs = words.docs[at]
        if length < rule.shingle:
            whole = words.counts[docs] == length
            docs, hashes = docs[whole], hashes[whole]
        keys.append((docs.astype(np.uint64) << _TOKEN_BITS) | (hashes >> np.uint64(16)))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> _TOKEN_BITS).astype(np.int64), keys & _TOKEN


def _shuffled(tokens: np.ndarray, seed: int) -> np.ndarray:
    return mix(tokens + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(SLOTS - 1)).astype(np.int64)


def shingle_levels(docs: DataFrame, text: str, rule: Rule) -> np.ndarray:
    """How frequent the shingles of each slot are, in steps of a quarter of a power of two."""

    def slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in blocks(batch.column(0)):
            yield _slot(shingle_sets(block, rule)[1])

    return np.round(4 * np.log2(1 + slot_counts(docs.select(text), slots))).astype(np.uint8)


def _ordered(docs: np.ndarray, tokens: np.ndarray, levels: np.ndarray | None, seed: int) -> np.ndarray:
    """Positions of the shingles, document by document, in one of the global orders."""
    shuffled = _shuffled(tokens, seed)
    if levels is None:
        return np.argsort((docs.astype(np.uint64) << _TOKEN_BITS) | (shuffled >> np.uint64(16)))
    rank = (levels[_slot(tokens)].astype(np.uint64) << np.uint64(40)) | (shuffled >> np.uint64(24))
    return np.argsort((docs.astype(np.uint64) << _TOKEN_BITS) | rank)


SUMMARY = "struct<n:bigint,text_id:bigint,typical:double," + ",".join(f"meet{k}:bigint" for k in range(MEETINGS)) + ",bins:binary>"


def summarise(text: Column, levels, rule: Rule) -> Column:
    """Per text: the size of its set, a number for the set, how frequent its shingles are, where it meets others, and its bins."""

    def binned(docs: np.ndarray, tokens: np.ndarray, n: int) -> np.ndarray:
        places = docs * BINS + (_shuffled(tokens, 200) >> np.uint64(40)).astype(np.int64) % BINS
        return np.bincount(places, minlength=n * BINS).astype(np.uint8)

    def batch(texts: pa.Array) -> pa.Array:
        columns, bins = [[] for _ in range(3 + MEETINGS)], [np.zeros(0, np.uint8)]
        for block in blocks(texts):
            docs, tokens = shingle_sets(block, rule)
            n = np.bincount(docs, minlength=block.n)
            full, starts = n > 0, (np.cumsum(n) - n)[n > 0]
            ids = [np.zeros(block.n, np.uint64) for _ in range(1 + MEETINGS)]
            typical = np.zeros(block.n)
            if len(starts):
                ids[0][full] = mix(np.add.reduceat(mix(tokens + np.uint64(1)), starts) + n[full].astype(np.uint64))
                typical[full] = np.add.reduceat(levels.value[_slot(tokens)].astype(np.int64), starts) / n[full]
                for k in range(MEETINGS):
                    shuffled = _shuffled(tokens, 100 + k)
                    ids[1 + k][full] = np.minimum.reduceat(shuffled, starts)
            for column, values in zip(columns, [n.astype(np.int64), ids[0].view(np.int64), typical, *(x.view(np.int64) for x in ids[1:])]):
                column.append(values)
            bins.append(binned(docs, tokens, block.n))
        kinds = [np.int64, np.int64, np.float64, *[np.int64] * MEETINGS]
        names = ["n", "text_id", "typical", *(f"meet{k}" for k in range(MEETINGS))]
        arrays = [pa.array(np.concatenate([np.zeros(0, k), *c])) for k, c in zip(kinds, columns)]
        bins = pa.FixedSizeBinaryArray.from_buffers(pa.binary(BINS), len(texts), [None, pa.py_buffer(np.concatenate(bins))])
        return pa.StructArray.from_arrays([*arrays, bins.cast(pa.binary())], [*names, "bins"])

    return F.arrow_udf(batch, SUMMARY).asNondeterministic()(text)


def may_link(bins_a: Column, bins_b: Column, n_a: Column, n_b: Column, rule: Rule) -> Column:
    """Whether two sets, by their counts in bins, can overlap enough; never false for sets that do."""

    def apart(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, BINS) for x in (a, b))
        # Counts are kept modulo 256, so the shorter way round is the least that they can differ by.
        return pa.array(np.minimum(a - b, b - a).sum(axis=1, dtype=np.int64))

    return (100 + rule.least) * F.arrow_udf(apart, "bigint")(bins_a, bins_b) <= (100 - rule.least) * (n_a + n_b)


def prefixes(text: Column, levels, orders: range, rule: Rule) -> Column:
    """The first shingles of each text under some of the global orders: whole numbers for the first order, half for the others."""

    def lists(values: list[np.ndarray], counts: np.ndarray, kind: pa.DataType) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values), kind))

    def batch(texts: pa.Array) -> pa.Array:
        found, counts = [[np.zeros(0, np.int64 if k == 0 else np.int32)] for k in orders], [np.zeros(0, np.int64)]
        for block in blocks(texts):
            docs, tokens = shingle_sets(block, rule)
            n = np.bincount(docs, minlength=block.n)
            first = np.where(n > 0, n - (-(-rule.least * n // 100)) + 1, 0)
            nth = np.arange(len(docs)) - np.repeat(np.cumsum(n) - n, n)
            early = nth < np.repeat(first, n)
            counts.append(first)
            for k, lists_k in zip(orders, found):
                chosen = tokens[_ordered(docs, tokens, levels.value, k)[early]]
                lists_k.append(chosen.astype(np.int64) if k == 0 else (chosen & np.uint64(0x7FFFFFFF)).astype(np.int32))
        n = np.concatenate(counts)
        return pa.StructArray.from_arrays(
            [lists(v, n, pa.int64() if k == 0 else pa.int32()) for k, v in zip(orders, found)], [f"order{k}" for k in orders]
        )

    kind = "struct<" + ",".join(f"order{k}:array<{'bigint' if k == 0 else 'int'}>" for k in orders) + ">"
    return F.arrow_udf(batch, kind).asNondeterministic()(text)


def linked(left: Column, right: Column, rule: Rule) -> Column:
    """Whether two texts' shingle sets overlap enough, counted in full."""

    def keys(texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0, np.uint64)]
        for block in blocks(texts):
            docs, tokens = shingle_sets(block, rule)
            out.append(((docs + block.first).astype(np.uint64) << _TOKEN_BITS) | tokens)
        return np.concatenate(out)

    def batch(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(left), 1024):
            a, b = left[at : at + 1024], right[at : at + 1024]
            both = np.sort(np.concatenate([keys(a), keys(b)]))
            size = np.bincount((both >> _TOKEN_BITS).astype(np.int64), minlength=len(a))
            shared = np.bincount((both[1:][both[1:] == both[:-1]] >> _TOKEN_BITS).astype(np.int64), minlength=len(a))
            out.append((shared > 0) & (100 * shared >= rule.least * (size - shared)))
        return pa.array(np.concatenate([np.zeros(0, bool), *out]))

    return F.arrow_udf(batch, "boolean").asNondeterministic()(left, right)


def _placed(pairs: DataFrame, texts: DataFrame, members: DataFrame, rule: Rule) -> DataFrame:
    """The pairs ``a``, ``b`` of text numbers that may link, with the documents that stand for both texts."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("text_id").alias(side), F.col("document").alias(f"document_{side}")), side)
    for side in ("a", "b"):
        binned = members.select(F.col("document").alias(f"document_{side}"), F.col("n").alias(f"n_{side}"), F.col("bins").alias(f"bins_{side}"))
        pairs = pairs.join(binned, f"document_{side}")
    possible = may_link(F.col("bins_a"), F.col("bins_b"), F.col("n_a"), F.col("n_b"), rule)
    return written(pairs.where(possible).select("a", "b", "document_a", "document_b"), "placed")


def _only_placed(docs: DataFrame, placed: DataFrame, doc_id: str) -> DataFrame:
    """``docs`` without most of those that are in no pair; what is broadcast has at most ``SLOTS`` numbers."""
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(SLOTS))
    slots = placed.select(F.explode(F.array(slot("document_a"), slot("document_b"))).alias("_slot")).distinct()
    return docs.where(F.col(doc_id).isNotNull()).join(F.broadcast(slots), slot(doc_id) == F.col("_slot"), "left_semi")


def _verified(placed: DataFrame, docs: DataFrame, doc_id: str, text: str, rule: Rule) -> DataFrame:
    """The pairs that link; only documents that stand for a text in a pair are read and moved."""
    read = _only_placed(docs, placed, doc_id)
    for side in ("a", "b"):
        placed = placed.join(read.select(F.col(doc_id).alias(f"document_{side}"), F.col(text).alias(f"words_{side}")), f"document_{side}")
    return placed.where(linked(F.col("words_a"), F.col("words_b"), rule)).select("a", "b").distinct()


def _sizes_match(a: Column, b: Column, rule: Rule) -> Column:
    return (100 * F.least(a, b) >= rule.least * F.greatest(a, b))


def _meetings(texts: DataFrame, rule: Rule) -> DataFrame:
    """Pairs of each text with the most typical one that shares a random order's first shingle."""
    met = texts.select("text_id", "n", "typical", F.explode(F.array(*[F.col(f"meet{k}") for k in range(MEETINGS)])).alias("place"))
    hubs = met.groupBy("place").agg(F.max(F.struct("typical", "text_id", "n")).alias("hub"), F.count(F.lit(1)).alias("met")).where(F.col("met") > 1)
    return (
        met.join(hubs, "place")
        .where((F.col("text_id") != F.col("hub.text_id")) & _sizes_match(F.col("n"), F.col("hub.n"), rule))
        .select(F.col("text_id").alias("a"), F.col("hub.text_id").alias("b"))
        .distinct()
    )


def _candidates(docs: DataFrame, texts: DataFrame, members: DataFrame, groups: DataFrame, levels, doc_id: str, text: str, rule: Rule) -> DataFrame:
    """Pairs from different groups, placed, that share an early shingle under every order."""
    sized = groups.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    placed = (
        texts.select("text_id", "n", F.col("document").alias("_document"))
        .join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
        .withColumn("root", F.coalesce("root", "text_id"))
        .join(sized, "root", "left")
        .withColumn("members", F.coalesce("members", F.lit(0)))
    )
    early = docs.select(F.col(doc_id).alias("_document"), prefixes(F.col(text), levels, range(1), rule).alias("early"))
    early = written(early.join(placed, "_document").select("text_id", "n", "root", "members", "early.*"), "early")

    postings = early.select("text_id", "n", "root", "members", F.posexplode("order0").alias("place", "shingle"))
    postings = postings.select("shingle", "text_id", "n", "root", "members", (F.col("n") - F.col("place")).alias("left"))
    # A shingle whose texts are all in one group has nothing left to find.
    open_ = postings.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    shared = written(postings.join(open_.select("shingle"), "shingle"), "shared")
    largest = shared.groupBy("shingle").agg(F.max(F.struct("members", "root")).alias("largest"))
    shared = shared.join(largest.select("shingle", F.col("largest.root").alias("largest")), "shingle")
    # Texts outside a shingle's largest group are paired with all others, so that no group is paired with itself.
    few = shared.where(F.col("root") != F.col("largest")).select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("text_id", "n", "root", "left")])
    every = shared.select("shingle", "largest", *[F.col(c).alias(f"{c}_b") for c in ("text_id", "n", "root", "left")])
    enough = (100 + rule.least) * F.least("left_a", "left_b") >= rule.least * (F.col("n_a") + F.col("n_b"))
    once = (F.col("root_b") == F.col("largest")) | (F.col("text_id_a") < F.col("text_id_b"))
    pairs = few.join(every, "shingle").where((F.col("root_a") != F.col("root_b")) & once & _sizes_match(F.col("n_a"), F.col("n_b"), rule) & enough)
    pairs = _placed(written(pairs.select(F.col("text_id_a").alias("a"), F.col("text_id_b").alias("b")).distinct(), "pairs"), texts, members, rule)

    others = range(1, ORDERS)
    lists = _only_placed(docs, pairs, doc_id).select(F.col(doc_id).alias("_document"), prefixes(F.col(text), levels, others, rule).alias("early"))
    lists = written(lists, "orders")
    for side in ("a", "b"):
        pairs = pairs.join(lists.select(F.col("_document").alias(f"document_{side}"), F.col("early").alias(f"early_{side}")), f"document_{side}")
    for k in others:
        pairs = pairs.where(F.arrays_overlap(f"early_a.order{k}", f"early_b.order{k}"))
    return written(pairs.select("a", "b", "document_a", "document_b").distinct(), "pairs")


def group_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rule: Rule = Rule()) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group."""
    docs = docs.select(doc_id, text)
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, text, rule))
    members = written(docs.select(doc_id, summarise(F.col(text), levels, rule).alias("s")).select(F.col(doc_id).alias("document"), "s.*"), "members")
    texts = written(
        members.where(F.col("n") > 0).groupBy("text_id").agg(*[F.min(c).alias(c) for c in members.columns if c not in ("text_id", "bins")]), "texts"
    )
    # Tables of shingles and pairs can take more room than the documents, so they go as soon as the links are known.
    with passing_tables(docs.sparkSession) as lasting:
        links = written(_verified(_placed(written(_meetings(texts, rule), "pairs"), texts, members, rule), docs, doc_id, text, rule), "links")
        more = _verified(_candidates(docs, texts, members, components(links), levels, doc_id, text, rule), docs, doc_id, text, rule)
        groups = lasting(components(written(links.unionByName(more), "links")), "groups")

    roots = texts.select("text_id", "document").join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
    roots = roots.withColumn("root", F.coalesce("root", "text_id"))
    least = roots.groupBy("root").agg(F.min("document").alias("component_id"))
    named = roots.join(least, "root").select("text_id", "component_id")
    return members.join(named, "text_id", "left").select(
        F.col("document").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("document")).alias("component_id")
    )
