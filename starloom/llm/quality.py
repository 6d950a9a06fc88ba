"""Quality rules with thresholds that adapt to each language and source.

``measure`` counts what the rules look at, once per text.  ``thresholds``
summarises each measure with mergeable quantile sketches, one per language and
source, and sets fences by them: what lies several times as far from the median
as nearly all texts of its group is rejected.  The fewer texts a group has, the
more its fences lean on those of its language, and these on those of all texts.
``apply_rules`` joins the fences back to the documents.

A null text counts as an empty one.  An empty text has no words and fails the
base rule.  Null languages and sources form groups of their own.  Repeated rows
are judged alike.  A column named like the result column is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import SPACES, Block, Words, blocks, byte_values, count_between, covered, mix, span_hashes

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: Per measured ratio: which sides have a fence; the part of a group's texts that counts as usual, less for what junk often
#: shows; how many times as far from the median as the last usual text the fence lies; and the least distance, so that one odd
#: line or sign in a short text is never too many.
RATIOS = {
    "word_length": ("both", 0.9, 4.0, 0.5),
    "symbols_per_word": ("above", 0.95, 2.0, 0.05),
    "repeated_lines": ("above", 0.98, 2.5, 0.15),
    "repeated_words": ("above", 0.98, 2.5, 0.1),
}
#: A group's own fences count as much as those above it once it has so many texts.
EVEN = 100.0

_EVERY_BYTE = byte_values(b"", lower=False)
_WORD_BYTES = byte_values(SPACES, lower=False)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _repeated_lines(block: Block, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per document: lines with a word, and those of them equal to an earlier line."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, block.offsets[1:]]))
    per_doc = np.diff(np.searchsorted(breaks, block.offsets)) + 1
    docs = np.repeat(np.arange(block.n), per_doc)
    full = count_between(in_word, starts, ends) > 0
    docs, starts, ends = docs[full], starts[full], ends[full]
    lines = np.bincount(docs, minlength=block.n)
    if not len(docs):
        return lines, lines
    keys = span_hashes(_EVERY_BYTE[block.data], starts, ends) + mix(docs.astype(np.uint64) + np.uint64(1))
    first = np.unique(keys, return_index=True)[1]
    return lines, lines - np.bincount(docs[first], minlength=block.n)


def _repeated_words(words: Words) -> np.ndarray:
    """Per document: words inside a window of eight words that occurs again in the same text."""
    at, hashes = words.runs(WINDOW)
    keys = hashes + mix(words.docs[at].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(words.block.n, np.int64)
    # A small bit table rules out most windows before the exact search.
    table = np.zeros(1 << 16, bool)
    table[again & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(table[keys & np.uint64(0xFFFF)])
    place = np.minimum(np.searchsorted(again, keys[maybe]), len(again) - 1)
    starts = at[maybe[again[place] == keys[maybe]]]
    return np.bincount(words.docs[covered(starts, WINDOW, len(words.docs))], minlength=words.block.n)


def measure_batch(texts: pa.Array) -> pa.StructArray:
    """The measures of every text of an Arrow column."""
    found = {name: [np.zeros(0, np.int64)] for name in MEASURES}
    for block in blocks(texts):
        words = Words.of(block, _WORD_BYTES)
        in_word = _WORD_BYTES[block.data] != 0
        first, last = block.offsets[:-1], block.offsets[1:]
        lines, again = _repeated_lines(block, in_word)
        found["n_words"].append(words.counts)
        # Bytes 0x80 to 0xBF continue a character.
        found["word_chars"].append(count_between(in_word & ((block.data & 0xC0) != 0x80), first, last))
        found["n_symbols"].append(count_between(_IS_SYMBOL[block.data], first, last))
        found["n_dup_lines"].append(again)
        found["n_repeat_words"].append(_repeated_words(words))
        found["n_lines"].append(lines)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(found[k]), pa.int64()) for k in MEASURES], list(MEASURES))


def measure(text: Column) -> Column:
    """A struct of whole-text counts; see ``MEASURES``."""
    kind = "struct<" + ",".join(f"{k}:bigint" for k in MEASURES) + ">"
    # Marked as not deterministic so that the plan never evaluates it twice.
    return F.arrow_udf(lambda texts: measure_batch(texts), kind).asNondeterministic()(text)


def _ratios(m: Column) -> dict[str, Column]:
    words = F.nullif(m["n_words"], F.lit(0))
    return {
        "word_length": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "repeated_lines": m["n_dup_lines"] / F.nullif(m["n_lines"], F.lit(0)),
        "repeated_words": m["n_repeat_words"] / words,
    }


def base_failed(m: Column) -> Column:
    """Too short to judge, or more than 30 % of the words in repeated passages."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def thresholds(measured: DataFrame, m: str, lang: str, source: str) -> DataFrame:
    """Fences per language and source from quantile sketches; one row a group.

    Texts that fail the base rule are left out, so that a source full of junk
    does not set its own standard by it.
    """
    ratios = _ratios(F.col(m))
    groups = (
        measured.where(~base_failed(F.col(m)))
        .groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r).alias(k) for k, r in ratios.items()])
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in ratios]]
    by_lang = groups.groupBy("lang").agg(*merged)
    overall = groups.agg(*merged)

    def renamed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*[F.col(c).alias(c if c == "lang" else f"{prefix}{c}") for c in df.columns])

    wide = (
        groups.join(renamed(by_lang, "l_").withColumnRenamed("lang", "l_lang"), F.col("lang").eqNullSafe(F.col("l_lang")))
        .join(F.broadcast(renamed(overall, "o_")))  # one row
    )
    out = [F.col("lang"), F.col("source"), F.col("n")]
    for k, (side, usual_part, times, least) in RATIOS.items():
        def reach(quantile: float) -> Column:
            """Distance of the fence from the median, each level drawn towards the one above it."""
            found = None
            for prefix in ("o_", "l_", ""):
                usual, middle = (F.kll_sketch_get_quantile_double(F.col(f"{prefix}{k}"), F.lit(q)) for q in (quantile, 0.5))
                own, n = times * F.abs(usual - middle), F.col(f"{prefix}n")
                found = own if found is None else (n * own + EVEN * found) / (n + EVEN)
            return F.greatest(found, F.lit(least))

        middle = F.kll_sketch_get_quantile_double(F.col(k), F.lit(0.5))
        out.append((middle + reach(usual_part)).alias(f"{k}_most"))
        if side == "both":
            out.append((middle - reach(1 - usual_part)).alias(f"{k}_least"))
    return wide.select(*out)


def apply_rules(
    measured: DataFrame, fences: DataFrame, m: str = "measures", lang: str = "lang", source: str = "source", out: str = "quality"
) -> DataFrame:
    """Add a struct ``out``: ``base_failed``, ``kept`` and ``reasons``, the ratios outside their fences.

    A group without any text to judge by has no fences; its texts all failed the base rule.
    """
    f = fences.select(F.struct(*fences.columns).alias("_fences"))
    joined = measured.join(
        f, F.col(lang).eqNullSafe(F.col("_fences.lang")) & F.col(source).eqNullSafe(F.col("_fences.source")), "left"
    )
    reasons = []
    for k, ratio in _ratios(F.col(m)).items():
        outside = ratio > F.col(f"_fences.{k}_most")
        if RATIOS[k][0] == "both":
            outside |= ratio < F.col(f"_fences.{k}_least")
        reasons.append(F.when(outside, F.lit(k)))
    failed = base_failed(F.col(m))
    found = F.array_compact(F.array(*reasons))
    return joined.withColumn(
        out, F.struct(failed.alias("base_failed"), (~failed & (F.size(found) == 0)).alias("kept"), found.alias("reasons"))
    ).drop("_fences")
