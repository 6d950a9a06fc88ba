"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  For every bit a binary classifier over
hashed three-byte sequences tells the languages with that bit from the others;
its weights are log odds from sequence counts over all training texts.  A text
gets the language whose codeword loses least, each bit weighted by how well it
separates the languages, and is flagged as ambiguous if another one is close.

A null text, or one without a letter, is ``und`` with a score of 0.  Rows
without a label are not learned from.  If nothing can be learned, every text is
``und``.  The counts are read through the driver: at most 32,768 a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import Block, blocks

SLOTS = 1 << 15
UNKNOWN = "und"
#: Texts whose best two languages differ by less than this in probability are ambiguous.
CLOSE = 0.2
#: Sequences added to every text, so that very short ones stay unsure.
PRIOR = 4.0


def _folded() -> np.ndarray:
    """Bytes as the classifiers see them: small letters, everything else in ASCII as a space."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


_FOLDED = _folded()


def _sequences(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Slot of the three bytes at each position, and how many whole sequences each document has."""
    b = _FOLDED[block.data]
    slots = ((b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA6B) ^ b[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)) >> np.uint32(17)
    whole = np.ones(len(slots), bool)
    for back in (1, 2):
        cut = block.offsets[1:-1] - back
        whole[cut[(cut >= 0) & (cut < len(slots))]] = False
    return slots[whole], np.maximum(block.sizes() - 2, 0)


def count_sequences(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each language's texts hold each slot: ``lang``, ``slot``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for block in blocks(batch.column(0)):
                slots, counts = _sequences(block)
                names, which = np.unique(langs[block.first : block.first + block.n], return_inverse=True)
                found = np.bincount(np.repeat(which, counts) * SLOTS + slots, minlength=len(names) * SLOTS)
                for name, row in zip(names, found.reshape(len(names), SLOTS)):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(row[used], pa.int64())], ["lang", "slot", "n"]
            )

    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text), F.col(lang).cast("string"))
    return labelled.mapInArrow(count, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` rows of +1 and -1, as far apart as the best of many random draws."""
    if n == 1:
        return np.ones((1, 1))
    rng, bits = np.random.default_rng(seed), max(7, 5 * int(np.ceil(np.log2(n))))
    best, distance = None, -1
    for _ in range(300):
        draw = rng.choice([-1.0, 1.0], (n, bits))
        draw[rng.integers(n, size=bits), np.arange(bits)] = -draw[0]  # every bit parts some languages
        apart = ((bits - draw @ draw.T) / 2 + bits * np.eye(n)).min()
        if apart > distance and (np.abs(draw.sum(0)) < n).all():
            best, distance = draw, apart
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    """Language by bit."""
    weights: np.ndarray
    """Bit by slot, scaled so that typical text of a language gives about +1 or -1."""
    trust: np.ndarray
    """Per bit, how far apart it keeps its two sides."""

    def decide(self, signals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, its probability and whether another one is close, per row of bit signals."""
        if len(self.languages) == 1:
            return np.zeros(len(signals), np.int64), np.ones(len(signals)), np.zeros(len(signals), bool)
        losses = np.stack([(np.logaddexp(0, -4 * code * signals) * self.trust).sum(1) for code in self.codes], 1)
        chance = np.exp(losses.min(1, keepdims=True) - losses)
        chance /= chance.sum(1, keepdims=True)
        top = np.sort(chance, 1)
        return chance.argmax(1), top[:, -1], top[:, -1] - top[:, -2] < CLOSE


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Learn from all labelled texts; None if there are none."""
    counts = count_sequences(docs, text, lang).toPandas()
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), SLOTS))
    table[np.searchsorted(languages, counts["lang"].to_numpy(str)), counts["slot"]] = counts["n"]
    shares = (table + 0.05) / (table + 0.05).sum(1, keepdims=True)
    codes = codewords(len(languages))
    weights, trust = [], []
    for bit in codes.T:
        yes, no = (shares[bit == side].mean(0) if (bit == side).any() else np.full(SLOTS, 1 / SLOTS) for side in (1, -1))
        odds = np.log(yes / no)
        typical = shares @ odds
        centre = (typical[bit == 1].min(initial=np.inf) + typical[bit == -1].max(initial=-np.inf)) / 2 if len(languages) > 1 else 0.0
        reach = max(np.abs(typical - centre).min(), 1e-3)
        weights.append((odds - centre) / reach)
        trust.append(reach)
    trust = np.array(trust)
    return LanguageModel([str(x) for x in languages], codes, np.array(weights, np.float32), trust / trust.mean())


def predict_batch(texts: pa.Array, model: LanguageModel | None) -> pa.StructArray:
    names, scores, unsure = [], [], []
    for block in blocks(texts):
        raw, cuts = block.data, block.offsets
        letters = ((raw | 32) >= 97) & ((raw | 32) <= 122) & (raw < 128)
        seen = np.zeros(len(raw) + 1, np.int64)
        np.cumsum(letters, out=seen[1:])
        readable = seen[cuts[1:]] > seen[cuts[:-1]]
        for i in np.flatnonzero(~readable & (block.sizes() > 0)).tolist():
            readable[i] = any(map(str.isalpha, raw[cuts[i] : cuts[i + 1]].tobytes().decode()))
        if model is None:
            readable[:] = False
            best, score, close = np.zeros(block.n, np.int64), np.zeros(block.n), np.zeros(block.n, bool)
        else:
            slots, counts = _sequences(block) if len(raw) > 2 else (np.zeros(0, np.int64), np.zeros(block.n, np.int64))
            starts = (np.cumsum(counts) - counts)[counts > 0]
            signals = np.zeros((block.n, len(model.weights)))
            for bit, weights in enumerate(model.weights) if len(slots) else ():
                signals[counts > 0, bit] = np.add.reduceat(weights[slots], starts)
            best, score, close = model.decide(signals / (counts + PRIOR)[:, None])
        names += [model.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), readable.tolist())]
        scores.append(np.where(readable, score, 0.0))
        unsure.append(close | ~readable)
    flat = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(flat(scores, float)), pa.array(flat(unsure, bool))], ["lang", "score", "ambiguous"]
    )


def predict(text: Column, model: LanguageModel | None) -> Column:
    """A struct per text: ``lang``, ``score`` from 0 to 1 and ``ambiguous``."""
    kind = "struct<lang:string,score:double,ambiguous:boolean>"
    return F.arrow_udf(lambda texts: predict_batch(texts, model), kind).asNondeterministic()(text)
