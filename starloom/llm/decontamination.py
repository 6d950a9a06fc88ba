"""Find test passages in training texts with suffix arrays.

Each task sorts the suffixes of its documents, word by word, in shards of a few
megabytes.  Every suffix of every test item is then binary-searched in each
shard.  That gives all places where a window of 13 words of an item stands
verbatim, and from windows that follow each other the longest verbatim match.
Items of fewer words count as one window.

Words are runs of letters, digits and characters outside ASCII, with A-Z
lowered.  A null text has no words and is not contaminated.  A test item
without words is never found, and one without an id takes part like any other
but is not listed.  Test items are held in every worker at 8 bytes a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import NOT_ALPHANUMERIC, Words, blocks, byte_values, covered

WINDOW = 13
#: Test items are read through the driver in parts of about this size.
PART_BYTES = 32 << 20

_VALUES = byte_values(NOT_ALPHANUMERIC, lower=True)
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)
RESULT = (
    "struct<n_words:bigint,n_hit:bigint,items:array<string>,longest:bigint,longest_item:string,longest_at:bigint>"
)


@dataclass
class TestItems:
    """The words of many test items, one after another."""

    ids: list[str | None]
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, ids: list[str | None], texts: pa.Array) -> TestItems:
        found = [Words.of(b, _VALUES) for b in blocks(texts)]
        counts = np.concatenate([np.zeros(0, np.int64), *(w.counts for w in found)])
        hashes = np.concatenate([np.zeros(0, np.uint64), *(w.hashes for w in found)])
        return cls(ids, hashes, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item number of every window."""
        counts = np.diff(self.offsets)
        per_item = np.where(counts == 0, 0, np.maximum(counts - WINDOW + 1, 1))
        items = np.repeat(np.arange(len(counts)), per_item)
        nth = np.arange(len(items)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        return self.offsets[items] + nth, np.minimum(counts[items], WINDOW), items


def _codes(hashes: np.ndarray) -> np.ndarray:
    """Half of each word's hash, to sort by; 0 is left for the end of a text."""
    return np.maximum(hashes >> _32, np.uint64(1))


class SuffixArray:
    """All suffixes of the documents of a block, sorted by their first ``depth`` words or more."""

    def __init__(self, words: Words, depth: int = WINDOW):
        self.hashes = words.hashes
        n = len(self.hashes)
        self.ends = np.cumsum(words.counts)[words.docs]
        codes = _codes(self.hashes)
        after = np.append(codes[1:], np.uint64(0))
        after[self.ends - 1] = 0
        self.pairs = (codes << _32) | after
        self.order = np.argsort(self.pairs)
        self.first = self.pairs[self.order]
        new = np.append(True, self.first[1:] != self.first[:-1])
        group = np.cumsum(new)
        sorted_words = 2
        while sorted_words < depth:
            # Only suffixes that still tie are sorted further: by the rank of what follows, those that end here first.
            tied = np.flatnonzero(~(new & np.append(new[1:], True)))
            if not len(tied):
                break
            rank = np.empty(n, np.int64)
            rank[self.order] = group
            at = self.order[tied]
            after = at + sorted_words
            key = (group[tied] << 32) | np.where(after < self.ends[at], rank[np.minimum(after, n - 1)], 0)
            again = np.argsort(key)
            self.order[tied], key = at[again], key[again]
            starts = np.append(True, key[1:] != key[:-1])
            new[tied[starts]] = True
            group = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))
            sorted_words *= 2

    def _follow(self, at: np.ndarray, depth: int) -> np.ndarray:
        """The two words that stand ``depth`` words after each position, as one number."""
        place = at + depth
        inside = place < self.ends[at]
        return np.where(inside, self.pairs[np.minimum(place, len(self.pairs) - 1)], np.uint64(0))

    def _bisect(self, low: np.ndarray, high: np.ndarray, depth: int, bound: np.ndarray, right: bool) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            value = self._follow(self.order[np.minimum(middle, len(self.order) - 1)], depth)
            before = value <= bound if right else value < bound
            low = np.where(open_ & before, middle + 1, low)
            high = np.where(open_ & ~before, middle, high)
        return low

    def find(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search word runs ``codes[start:start + length]``; returns a range of suffixes for each."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        for depth in range(0, int(lengths.max(initial=0)), 2):
            on = np.flatnonzero((low < high) & (depth < lengths))
            if not len(on):
                break
            at = starts[on] + depth
            single = lengths[on] == depth + 1
            least = codes[at] << _32
            second = codes[np.minimum(at + 1, len(codes) - 1)]
            most = np.where(single, least | _LOW, least | second)
            least = np.where(single, least, most)
            if depth == 0:
                low[on], high[on] = np.searchsorted(self.first, least, "left"), np.searchsorted(self.first, most, "right")
            else:
                new_low = self._bisect(low[on], high[on], depth, least, right=False)
                high[on] = self._bisect(new_low, high[on], depth, most, right=True)
                low[on] = new_low
        return low, high


def _occurrences(array: SuffixArray, test: TestItems) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every place where a test window stands: its first word there, its length, its first test word and its item."""
    starts, lengths, items = test.windows()
    low, high = array.find(_codes(test.hashes), starts, lengths)
    times = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(starts)), times)
    nth = np.arange(len(window)) - np.repeat(np.cumsum(times) - times, times)
    at = array.order[low[window] + nth]
    same = np.ones(len(at), bool)
    for k in range(WINDOW):  # the arrays compare half hashes; this compares whole ones
        on = np.flatnonzero(same & (k < lengths[window]))
        same[on] = array.hashes[at[on] + k] == test.hashes[starts[window[on]] + k]
    window, at = window[same], at[same]
    return at, lengths[window], starts[window], items[window]


def _longest(at: np.ndarray, lengths: np.ndarray, test_at: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join windows that follow each other in text and item alike; returns place, words and item of each match."""
    shift = at - test_at
    order = np.lexsort((at, shift, items))
    at, lengths, shift, items = at[order], lengths[order], shift[order], items[order]
    new = np.append(True, (np.diff(at) != 1) | (np.diff(shift) != 0) | (np.diff(items) != 0))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return at[first], at[last] + lengths[last] - at[first], items[first]


def match_batch(texts: pa.Array, parts: list[TestItems]) -> pa.StructArray:
    rows: list[dict] = []
    for block in blocks(texts):
        words = Words.of(block, _VALUES)
        here = [{"n_words": int(c), "n_hit": 0, "items": [], "longest": 0, "longest_item": None, "longest_at": None} for c in words.counts]
        rows += here
        if not len(words.hashes):
            continue
        array, hit = SuffixArray(words), np.zeros(len(words.hashes), bool)
        first_word = np.cumsum(words.counts) - words.counts
        for test in parts:
            at, lengths, test_at, items = _occurrences(array, test)
            if not len(at):
                continue
            hit |= covered(at, lengths, len(hit))
            for doc, item in np.unique(np.stack([words.docs[at], items]), axis=1).T.tolist():
                if test.ids[item] is not None:
                    here[doc]["items"].append(test.ids[item])
            for place, length, item in zip(*(x.tolist() for x in _longest(at, lengths, test_at, items))):
                row = here[doc := int(words.docs[place])]
                if length > row["longest"]:
                    row |= {"longest": length, "longest_item": test.ids[item], "longest_at": place - int(first_word[doc])}
        for doc, n in enumerate(np.bincount(words.docs[hit], minlength=block.n).tolist()):
            here[doc]["n_hit"] = n
    fields = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("longest", pa.int64()), ("longest_item", pa.string()), ("longest_at", pa.int64())]
    return pa.array(rows, pa.struct(fields))


def read_test_items(items: DataFrame, item_id: str = "item_id", text: str = "text") -> list[Broadcast]:
    """Read the test items part by part and hand their words to all workers."""
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = size // PART_BYTES + 1
    sc, out = items.sparkSession.sparkContext, []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64(text), F.lit(parts)) == part) if parts > 1 else items
        rows = rows.select(F.col(item_id).cast("string"), text).toArrow()
        out.append(sc.broadcast(TestItems.of(rows.column(0).to_pylist(), rows.column(1))))
    return out


def find_matches(text: Column, test: list[Broadcast]) -> Column:
    """A struct per text: words, words inside test windows, the items found, and the longest verbatim match."""
    return F.arrow_udf(lambda texts: match_batch(texts, [t.value for t in test]), RESULT).asNondeterministic()(text)


def contaminated(match: Column) -> Column:
    """At least a twentieth of the words belongs to test items."""
    return (match["n_hit"] > 0) & (20 * match["n_hit"] >= match["n_words"])
