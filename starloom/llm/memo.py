"""A bounded cache from 64-bit hashes to numbers, looked up for whole arrays.

Tokenizers work word by word, and most words come again and again.  The cache
lives as long as the worker process, so a word is worked out once and then
looked up, also in later batches.  Every hash has one place; a word whose place
is taken is worked out anew, so results never depend on what the cache holds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Memo:
    def __init__(self, places: int = 1 << 20):
        self.mask = np.uint64(places - 1)
        self.keys = np.zeros(places, np.uint64)
        self.values = np.zeros(places, np.int64)

    def clear(self) -> None:
        self.keys[:] = 0

    def lookup(self, hashes: np.ndarray, work_out: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """A value per hash; ``work_out`` gets the positions of new hashes, one of each."""
        places = (hashes & self.mask).astype(np.int64)
        values = self.values[places]
        missing = np.flatnonzero(self.keys[places] != hashes)
        if len(missing):
            _, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = np.asarray(work_out(missing[first]), np.int64)
            values[missing] = new[back]
            at = missing[first]
            self.keys[places[at]] = hashes[at]
            self.values[places[at]] = new
        return values
