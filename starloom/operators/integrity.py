"""Foreign keys of stored facts, checked against stored dimensions.

Surrogate keys are integers, so the keys that a fact uses and those that a dimension has fit in bitmaps of 32,768 keys each.
A fact is read once for all its roles; what is shuffled and compared are bitmaps, not rows.  Only if a bitmap shows keys
without a member is the fact read again, to count the rows that carry them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

_BITS = 15


@dataclass(frozen=True)
class Members:
    """A stored dimension with its surrogate and its natural key column."""

    rows: DataFrame
    key: str
    natural: str | None = None


def repeated_values(rows: DataFrame, *columns: str) -> DataFrame:
    """Values of ``columns`` that more than one row holds, with their ``rows``.

    Hashes are counted first; only rows whose hash occurs twice are compared by value.  A NULL in any column is no value.
    """
    known = rows.select(*columns).dropna().withColumn("_hash", F.xxhash64(*columns))
    suspects = known.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    return known.join(suspects, "_hash", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def _stacked(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_foreign_keys(facts: Mapping[str, tuple[DataFrame, Mapping[str, tuple[str, str]]]], dimensions: Mapping[str, Members]) -> DataFrame:
    """One row per fact and role: what its foreign keys point to.

    ``facts`` holds each fact with its roles, a role with its dimension and foreign key column.  ``null_keys`` and
    ``orphan_rows`` count fact rows whose key is NULL or has no member; ``members_used`` counts the members that the role refers
    to, ``repeated_keys`` the surrogate and natural keys that several members of the dimension share.
    """
    spark = next(iter(facts.values()))[0].sparkSession
    checkpoint_root(spark)
    links = [(f"{fact}.{role}", fact, role, dimension) for fact, (_, roles) in facts.items() for role, (dimension, _) in roles.items()]
    named = F.broadcast(spark.createDataFrame(links, "link string, fact string, role string, dimension string"))  # a row per role

    def keys_of(name: str) -> DataFrame:
        fact, roles = facts[name]
        pairs = [F.struct(F.lit(f"{name}.{role}").alias("link"), F.col(key).cast("bigint").alias("key")) for role, (_, key) in roles.items()]
        return fact.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")

    # Counting each key first leaves a hot member one row per task.
    used = _stacked(map(keys_of, facts)).groupBy("link", "key").agg(F.count(F.lit(1)).alias("n"))
    by_bucket = F.shiftright("key", _BITS).alias("bucket")
    bit = F.col("key").bitwiseAND(F.lit((1 << _BITS) - 1))
    maps = used.groupBy("link", by_bucket).agg(F.bitmap_construct_agg(bit).alias("bits"), F.sum("n").alias("n")).checkpoint()

    members = _stacked(
        m.rows.select(F.lit(name).alias("dimension"), F.col(m.key).cast("bigint").alias("key"), F.col(m.natural or m.key).cast("string").alias("natural"))
        for name, m in dimensions.items()
    )
    have = members.where("key is not null").groupBy("dimension", by_bucket).agg(F.bitmap_construct_agg(bit).alias("bits"))
    size = F.bitmap_count("bits")
    both = maps.where("bucket is not null").select("link", "bucket", "bits", size.alias("used"), F.lit(0).alias("have"))
    both = both.unionByName(have.join(named, "dimension").select("link", "bucket", "bits", F.lit(0).alias("used"), size.alias("have")))
    compared = both.groupBy("link", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("either"), F.sum("used").alias("used"), F.sum("have").alias("have"))
    compared = compared.select("link", "bucket", (F.col("either") - F.col("have")).alias("orphans"), (F.col("used") + F.col("have") - F.col("either")).alias("members_used")).checkpoint()

    faulty = compared.where("orphans > 0").select("link", "bucket")
    orphans = named.select("link", F.lit(0).cast("bigint").alias("orphan_rows"))
    if not faulty.isEmpty():
        suspects = used.withColumn("bucket", by_bucket).join(faulty, ["link", "bucket"], "left_semi").join(named, "link")
        orphans = suspects.join(members, ["dimension", "key"], "left_anti").groupBy("link").agg(F.sum("n").alias("orphan_rows"))

    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in ("key", "natural")]))
    repeated = repeated_values(members.select("dimension", each.alias("v")).select("dimension", "v.*"), "dimension", "column", "value")
    counts = members.groupBy("dimension").agg(F.count(F.lit(1)).alias("members"))
    counts = counts.join(repeated.groupBy("dimension").agg(F.count(F.lit(1)).alias("repeated_keys")), "dimension", "left").checkpoint()
    rows = maps.groupBy("link").agg(F.sum("n").alias("fact_rows"), F.sum(F.when(F.col("bucket").isNull(), F.col("n"))).alias("null_keys"))
    out = named.join(rows, "link", "left").join(orphans, "link", "left").join(counts, "dimension", "left")
    out = out.join(compared.groupBy("link").agg(F.sum("members_used").alias("members_used")), "link", "left").fillna(0)
    return out.select("fact", "role", "dimension", "fact_rows", "null_keys", "orphan_rows", "members", "members_used", "repeated_keys")
