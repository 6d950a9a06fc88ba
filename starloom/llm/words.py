"""Words of many texts at once, as numpy arrays.

A task reads its documents in Arrow batches.  ``blocks`` cuts a batch into runs
of whole documents of about half a megabyte, and ``Words`` finds every word of such a
run with array operations: where it starts and ends, which document it is in,
and a 64-bit hash that equal words share.  Hashes of runs of words, lines or
shingles are built from these without making a string per word.

Two different words share a hash with a chance of about 2**-64; the operators
that use these hashes rely on that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
#: Document numbers within a block fit 16 bits.
BLOCK_DOCS = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes every output bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def byte_values(separators: bytes, lower: bool) -> np.ndarray:
    """A random value per byte; 0 for separators, and equal for both cases if ``lower``."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD) | _U(1)
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)
_STEP = _U(0xD6E8FEB86659FD93)
_STEP_BACK = _U(pow(int(_STEP), -1, 1 << 64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, kept for the next block."""
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        up, down = np.full(size, _STEP), np.full(size, _STEP_BACK)
        up[0] = down[0] = 1
        _powers, _inverse = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers[:n], _inverse[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for many spans; equal contents give equal hashes."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts + 1).astype(np.uint64) * _ODD)


@dataclass
class Block:
    """Whole documents of a batch: rows ``first`` to ``first + n`` and their joined UTF-8 bytes."""

    first: int
    n: int
    data: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into runs of whole documents; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_DOCS, n)
        yield Block(first, last - first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of a block, in order: byte positions, document number and hash of each."""

    block: Block
    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: Block, values: np.ndarray) -> Words:
        coded = values[block.data]
        inside = np.zeros(len(coded) + 2, bool)
        np.not_equal(coded, 0, out=inside[1:-1])
        edge = inside[1:] != inside[:-1]
        # A document's end also ends its last word.
        cut = block.offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(coded))]
        joined = np.unique(cut[inside[cut] & inside[cut + 1]])
        edges = np.flatnonzero(edge)
        if len(joined):
            edges = np.sort(np.concatenate([edges, joined, joined]))
        starts, ends = edges[::2], edges[1::2]
        counts = np.diff(np.searchsorted(starts, block.offsets))
        docs = np.repeat(np.arange(block.n), counts)
        hashes = span_hashes(coded, starts, ends) if len(starts) else np.zeros(0, np.uint64)
        return cls(block, starts, ends, docs, hashes, counts)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words within one document."""
        last = len(self.hashes) - length + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        out = self.hashes[:last].copy()
        for k in range(1, length):
            out = out * _ODD + self.hashes[k : last + k]
        at = np.flatnonzero(self.docs[:last] == self.docs[length - 1 :])
        return at, mix(out[at])


def count_between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set in each span ``flags[start:end]``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[ends] - sums[starts]


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the spans ``start`` to ``start + length``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(change[:n]) > 0
