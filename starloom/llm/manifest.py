"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Every row is a leaf.  The leaves of a group (a language, say) stand in the order of their ids and are hashed in pairs, level
by level, to the group's subroot; the subroots are hashed to the root in the same way.  With a row's proof, the digests that
its own meets on the way up, anyone can check the row against the root without the other rows.

No sort puts the leaves in order.  Ids are counted in bitmaps, merged over all tasks, and a leaf's place is the number of set
bits before its own.  Places then lead to slot arrays of 4,096 digests, of which each becomes one node of the next array.

The bitmaps take at most four kilobytes for every 32,768 consecutive ids that hold a row, so ids should not be scattered thinly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import written
from starloom.operators.keys import surrogate_keys

#: Levels that one slot array is reduced by, and so the bits of a place in it.
LEVELS = 12
SLOTS = 1 << LEVELS
#: Ids in a bitmap, and in one of the words that it is cut into for lookups.
_MAP_BITS, _WORD_BITS = 15, 9
_PROOF = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, so that no two rows share one; ``-`` for a null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof; equal to the manifest's if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all digests in a proof, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""))


# -- places from bitmaps -------------------------------------------------------
def _bitmaps(leaves: DataFrame) -> DataFrame:
    inside = F.col("key").bitwiseAND(F.lit((1 << _MAP_BITS) - 1))
    maps = leaves.groupBy("grp", "late", F.shiftright("key", _MAP_BITS).alias("map"))
    return written(maps.agg(F.bitmap_construct_agg(inside).alias("bits"), F.count(F.lit(1)).alias("leaves")), "bitmaps")


def _directory(maps: DataFrame) -> DataFrame:
    """Each bitmap cut into words, with the set bits before each word in its group and those of the whole group."""
    group = Window.partitionBy("grp")
    before = F.sum("set").over(group.orderBy("late", "map").rowsBetween(Window.unboundedPreceding, -1))
    counts = maps.select("grp", "late", "map", F.bitmap_count("bits").alias("set"))
    counts = counts.select("grp", "late", "map", F.coalesce(before, F.lit(0)).alias("before"), F.sum("set").over(group).alias("total"))
    per_map, size = 1 << (_MAP_BITS - _WORD_BITS), 1 << (_WORD_BITS - 3)
    cut = maps.join(counts, ["grp", "late", "map"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(per_map - 1))))
    return cut.select(
        "grp", "late", (F.col("map") * per_map + F.col("part")).alias("word"), "total",
        (F.col("before") + F.bitmap_count(F.substring("bits", F.lit(1), F.col("part") * size))).alias("before"),
        F.substring("bits", F.col("part") * size + 1, F.lit(size)).alias("bits"),
    ).where(F.bitmap_count("bits") > 0)


def _placed(leaves: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``slot``, the number of leaves of the group before each one, and ``total``, the number of all."""
    word = F.shiftright("key", _WORD_BITS)
    found = leaves.withColumn("word", word).join(directory, ["grp", "late", "word"])
    bit = F.col("key").bitwiseAND(F.lit((1 << _WORD_BITS) - 1)).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    lower = F.bit_count(byte.bitwiseAND(F.pow(F.lit(2), bit.bitwiseAND(F.lit(7))).cast("int") - 1))
    slot = F.col("before") + F.bitmap_count(F.substring("bits", F.lit(1), F.shiftright(bit, 3))) + lower
    return found.select("grp", slot.alias("slot"), "total", "node", "row")


def _keyed_apart(leaves: DataFrame) -> DataFrame:
    """Give rows without an id, or with one that repeats in their group, numbers of their own behind the other ids."""
    known = F.col("key").isNotNull()
    often = written(leaves.where(known).groupBy("grp", "key").count().where("count > 1").select("grp", "key"), "repeated-ids")
    stray = leaves.where(~known).unionByName(leaves.join(often, ["grp", "key"], "left_semi").select(leaves.columns))
    numbered = surrogate_keys(stray.withColumnRenamed("key", "id"), ["grp", "id", "node"], "key")
    others = leaves.where(known).join(often, ["grp", "key"], "left_anti")
    return written(others.unionByName(numbered.withColumn("late", F.lit(1)).select(leaves.columns)), "leaves")


# -- levels from slot arrays -----------------------------------------------------
def _levels(nodes: pa.Scalar, total: int) -> list[list[str]]:
    """All levels of one slot array, from its own nodes up to one node, or by ``LEVELS`` if the group has more arrays."""
    level = [""] * len(nodes.values)
    for place, node in zip(nodes.values.field("place").to_pylist(), nodes.values.field("node").to_pylist()):
        level[place] = node
    out = [level]
    for _ in range(LEVELS if total > SLOTS else (total - 1).bit_length()):
        level = [hashlib.sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
        out.append(level)
    return out


def _tops(nodes: pa.Array, totals: pa.Array) -> pa.Array:
    return pa.array([_levels(n, t.as_py())[-1][0] for n, t in zip(nodes, totals)], pa.string())


def _siblings(nodes: pa.Array, totals: pa.Array) -> pa.Array:
    """For every node of each slot array, what stands to its left and right on each level."""
    parts, per_row, per_node = [], [0], [np.zeros(1, np.int64)]
    done = 0
    for array, total in zip(nodes, totals):
        levels = _levels(array, total.as_py())[:-1]
        places = np.asarray(array.values.field("place"))
        pool = pa.array(["", *(node for level in levels for node in level)], pa.string())
        left, right = np.zeros((2, len(places), len(levels)), np.int64)
        first = 1
        for k, level in enumerate(levels):
            at = places >> k
            beside = np.where((at ^ 1) < len(level), first + (at ^ 1), 0)
            left[:, k], right[:, k] = np.where(at & 1, beside, 0), np.where(at & 1, 0, beside)
            first += len(level)
        parts.append(pa.StructArray.from_arrays([pool.take(pa.array(side.ravel())) for side in (left, right)], ["left", "right"]))
        per_node.append(done + len(levels) * np.arange(1, len(places) + 1))
        done += len(levels) * len(places)
        per_row.append(per_row[-1] + len(places))
    pairs = pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("left", pa.string()), ("right", pa.string())]))
    proofs = pa.ListArray.from_arrays(pa.array(np.concatenate(per_node), pa.int32()), pairs)
    return pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), proofs)


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce each group's nodes (``grp, slot, total, node, row``) to one; returns the slot arrays of every round and the tops."""
    rounds = []
    largest = nodes.agg(F.max("total")).first()[0] or 0
    while True:
        entry = F.struct(F.col("slot").bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("place"), "node", "row")
        arrays = nodes.groupBy("grp", F.shiftright("slot", LEVELS).alias("slot"), "total").agg(F.collect_list(entry).alias("nodes"))
        arrays = written(arrays, "slots")
        rounds.append(arrays)
        top = F.arrow_udf(_tops, "string")(F.transform("nodes", lambda n: F.struct(n["place"], n["node"])), "total")
        nodes = arrays.select("grp", "slot", F.ceil(F.col("total") / SLOTS).alias("total"), top.alias("node"), F.lit(None).alias("row"))
        nodes = written(nodes.withColumn("row", F.col("row").cast("int")), "nodes")
        if largest <= SLOTS:
            return rounds, nodes
        largest = -(-largest // SLOTS)


def _proved(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``grp, node, row, proof, top`` of every first node, from ``above``: proof and top of each group's last one."""
    for arrays in reversed(rounds):
        beside = F.arrow_udf(_siblings, f"array<{_PROOF}>")(F.transform("nodes", lambda n: F.struct(n["place"], n["node"])), "total")
        each = arrays.withColumn("beside", beside).join(above, ["grp", "slot"])
        each = each.select("grp", "slot", "proof", "top", F.explode(F.arrays_zip("nodes", "beside")).alias("at"))
        above = each.select(
            "grp", (F.col("slot") * SLOTS + F.col("at.nodes.place")).alias("slot"), F.concat("at.beside", "proof").alias("proof"), "top",
            F.col("at.nodes.node").alias("node"), F.col("at.nodes.row").alias("row"),
        )
        last, above = above, above.select("grp", "slot", "proof", "top")
    return last.select("grp", "node", "row", "proof", "top")


def build(docs: DataFrame, key: str, group: str, leaf: Column, keep: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of ``docs``: for every row its ``key``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``key`` is an integer column, ``leaf`` the digest of a row (see ``row_digest``).  Expressions in ``keep`` are worked out
    with it and returned beside it.  Groups are ordered as text by their bytes, rows without a group first.  Rows without a
    key, or with one that repeats in their group, follow the group's other rows in order of key and digest; equal rows are
    leaves of their own.  A group of one row has that row's digest as subroot.  An empty table gives an empty manifest.
    """
    row = F.struct(F.col(key).alias("key"), *[c.alias(f"keep_{name}") for name, c in (keep or {}).items()])
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = written(docs.select(named.alias("grp"), F.lit(0).alias("late"), F.col(key).cast("long").alias("key"), leaf.alias("node"), row.alias("row")), "leaves")
    maps = _bitmaps(leaves.where(F.col("key").isNotNull()))
    if leaves.count() > (maps.agg(F.sum(F.bitmap_count("bits"))).first()[0] or 0):
        leaves = _keyed_apart(leaves)
        maps = _bitmaps(leaves)
    rounds, tops = _grown(_placed(leaves, _directory(maps)))

    groups = surrogate_keys(tops.select(F.col("grp").alias("name"), "node"), ["name"], "slot", start=0)
    forest = groups.select(F.lit("").alias("grp"), "slot", F.lit(groups.count()).cast("long").alias("total"), "node", F.struct("name").alias("row"))
    upper, root = _grown(forest)
    start = root.select("grp", "slot", F.array().cast(_PROOF).alias("proof"), F.col("node").alias("top"))
    paths = _proved(upper, start).select(
        F.col("row.name").alias("grp"), F.lit(0).cast("long").alias("slot"), "proof", F.struct(F.col("node").alias("subroot"), F.col("top").alias("root")).alias("top")
    )
    proved = _proved(rounds, written(paths, "paths"))
    return proved.select(
        F.col("row.key").alias(key), F.col("node").alias("leaf"), "top.subroot", "top.root", "proof",
        *[F.col(f"row.keep_{name}").alias(name) for name in keep or {}],
    )
