"""Spelling variants: words of a corpus that are one letter away from a much more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  To find all such pairs, every word
is entered in a dictionary of trie nodes.  A node of the forward trie stands for how a word begins, one of the reversed trie
for how it ends.  A word is entered under the two nodes around each of its letters, as if that letter were skipped, and under
the two nodes at each place between letters, where one could be inserted.  Near words, and no others, meet in an entry.

A node's number depends on its path alone, so that every task numbers alike without a shared table.  It is a 64-bit hash;
two paths share one with a chance of about 2**-64.  An entry holds at most one word for each letter of the alphabet.

All joins sort both sides.  Spark judges a table by its compressed files, and the dictionary by the words that it is made from,
so it would take them for small ones and collect them whole to send them to every worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import written
from starloom.llm.words import mix, span_hashes

#: Runs of Latin letters, those with accents included.
LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters whose entries are worked out at once.
_AT_ONCE = 1 << 18


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def word_counts(docs: DataFrame, text: str, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in all texts, A to Z lower-cased.

    Words of fewer than ``shortest`` letters or ``least`` occurrences are left out.  A null text has no words.
    """
    runs = F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    counts = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least)


def _entries(ids: np.ndarray, words: pa.Array) -> pa.RecordBatch:
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = np.asarray(pc.utf8_length(words)).astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    values = mix(letters.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
    # All places of a word, from before its first letter to behind its last.
    places = np.arange(len(letters) + len(sizes)) - np.repeat(np.arange(len(sizes)), sizes + 1)
    start, end, word = (np.repeat(x, sizes + 1) for x in (starts, ends, ids))
    before, after = span_hashes(values, start, places), span_hashes(values, places, end)
    letter = np.flatnonzero(places < end)  # the places with a letter behind them, which is skipped
    columns = (np.concatenate([before, before[letter]]), np.concatenate([after, after[letter + 1]]), np.concatenate([word, word[letter]]))
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["before", "after", "id"])


def _dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, words = np.asarray(batch.column("id")), batch.column("word")
        part = np.cumsum(np.asarray(pc.utf8_length(words)).astype(np.int64)) // _AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(ids)]
        for first, last in zip(cuts, cuts[1:]):
            if last > first:
                yield _entries(ids[first:last], words.slice(first, last - first))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of near words, in both directions, by their numbers; ``words`` holds a unique ``id`` and ``word``."""
    entries = words.select("id", "word").mapInArrow(_dictionary, "before bigint, after bigint, id bigint")
    left, right = entries.withColumnRenamed("id", "a"), entries.withColumnRenamed("id", "b")
    return left.join(right.hint("merge"), ["before", "after"]).where("a != b").select("a", "b").distinct()


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow ``id`` to ``form`` to the end; each turn doubles the steps taken."""
    while True:
        on = links.select(F.col("id").alias("form"), F.col("form").alias("further"))
        links = written(links.join(on.hint("merge"), "form", "left").select("id", F.coalesce("further", "form").alias("form"), F.col("further").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.select("id", "form")
        links = links.drop("moved")


def group_variants(counts: DataFrame, times: int = 5) -> DataFrame:
    """Name for every counted word the form it is a variant of, and the root that its forms lead to.

    ``counts`` holds distinct words and their ``n``.  A word's form is its most frequent near word, the first in code-point
    order among equals, if that occurs at least ``times`` as often; else null.  ``root`` is the word itself where it has no form.
    """
    words = written(counts.select("word", "n", F.monotonically_increasing_id().alias("id")), "words")
    other = words.select(F.col("id").alias("b"), F.struct((-F.col("n")).alias("less"), "word", "id").alias("near"))
    best = near_pairs(words).join(other.hint("merge"), "b").groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    found = words.join(best.hint("merge"), "id", "left")
    is_form = -F.col("near.less") >= times * F.col("n")
    found = written(found.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(is_form, c).alias(name) for name, c in {"form": F.col("near.word"), "form_n": -F.col("near.less"), "form_id": F.col("near.id")}.items()],
    ), "variants")
    last = _last_forms(found.where("form_id is not null").select("id", F.col("form_id").alias("form")))
    roots = last.join(words.select(F.col("id").alias("form"), F.col("word").alias("root")).hint("merge"), "form").select("id", "root")
    return found.join(roots.hint("merge"), "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
