"""Token counts of whole texts without making their token ids.

The piece model never joins a piece across the start of a run of spaces, so a
text is a sequence of pre-tokens that can be counted apart.  The distinct
pre-tokens of all texts form a table, and the model runs once for each of them.
Documents then join that table on the pre-tokens they hold and how often, and
their counts are summed.  Frequent pre-tokens, a bounded number, are joined from
memory while the texts are read; only the rare rest is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import written
from starloom.llm.words import Block, blocks, byte_values, span_hashes

#: The character that stands for a space inside the piece model.
SPACE_MARK = "▁"
#: A pre-token is frequent from this share of all occurrences on, so there are at most 2**20 frequent ones (16 MB).
FREQUENT_SHARE = 2.0**-20

_EVERY_BYTE = byte_values(b"", lower=False)


@lru_cache(maxsize=2)
def _model(model_file: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
        raise ValueError(f"{model_file} has pieces that reach across a space; its texts cannot be counted by pre-token")
    return model


def count_pieces(words: pa.Array, model_file: str) -> pa.Array:
    """Pieces of each pre-token, given without the one space that begins it."""
    model = _model(model_file)
    lone_space = len(model.encode("a ")) - len(model.encode("a"))
    texts = words.to_pylist()
    return pa.array([len(ids) if text else lone_space for text, ids in zip(texts, model.encode(texts, num_threads=1))], pa.int64())


def _text_blocks(texts: pa.Array) -> Iterator[Block]:
    return blocks(pc.replace_substring(texts, SPACE_MARK, " "))


def _pre_tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and document number of every pre-token of a block."""
    data, offsets = block.data, block.offsets
    space = data == 0x20
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    first = np.zeros(len(data), bool)
    first[offsets[:-1][block.sizes() > 0]] = True
    starts = np.flatnonzero(opens | first)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    docs = np.searchsorted(offsets, starts, "right") - 1
    # The model puts a space in front of a text, and every later pre-token begins with one of its own.
    starts = starts + ~first[starts]
    return starts, ends, span_hashes(_EVERY_BYTE[data], starts, ends).view(np.int64), docs


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _text_blocks(batch.column(0)):
            starts, ends, hashes, _ = _pre_tokens(block)
            hashes, at, times = np.unique(hashes, return_index=True, return_counts=True)
            raw = block.data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(words, pa.string()), pa.array(times)], ["hash", "word", "times"])


def _join_frequent(texts: pa.Array, hashes: np.ndarray, pieces: np.ndarray) -> pa.Array:
    """Per text the pieces of its frequent pre-tokens (sorted ``hashes``), and a list of its other ones."""
    sums, sizes, rare_hashes, rare_times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for block in _text_blocks(texts):
        _, _, found, docs = _pre_tokens(block)
        place = np.searchsorted(hashes, found)
        place[place == len(hashes)] = 0
        known = hashes[place] == found if len(hashes) else np.zeros(len(found), bool)
        total = np.zeros(block.n, np.int64)
        np.add.at(total, docs[known], pieces[place[known]])
        sums.append(total)
        docs, found = docs[~known], found[~known]
        order = np.lexsort((found, docs))
        docs, found = docs[order], found[order]
        changes = np.ones(len(docs), bool)
        changes[1:] = (docs[1:] != docs[:-1]) | (found[1:] != found[:-1])
        at = np.flatnonzero(changes)
        sizes.append(np.bincount(docs[at], minlength=block.n))
        rare_hashes.append(found[at])
        rare_times.append(np.diff(np.append(at, len(docs))))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    others = pa.StructArray.from_arrays([np.concatenate(rare_hashes), np.concatenate(rare_times)], ["hash", "times"])
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(sums)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)], ["pieces", "rare"]
    )


def count_tokens(docs: DataFrame, text: str, model_file: str, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """``docs`` without its column ``text`` but with ``n_tokens``, the tokens of each whole text.

    ``model_file`` is a sentencepiece model that every worker can read.  A null text counts as an empty one and has no
    tokens.  Repeated rows get the same counts.  Other columns may have any names; one called ``n_tokens`` is replaced.
    """
    found = docs.select(text).mapInArrow(_distinct, "hash long, word string, times long")
    count = F.arrow_udf(lambda words: count_pieces(words, model_file), "long")
    distinct = found.groupBy("hash", "word").agg(F.sum("times").alias("occurrences"))
    counted = written(distinct.select("hash", "occurrences", count("word").alias("pieces")), "pieces")

    total = counted.agg(F.sum("occurrences")).first()[0] or 0
    is_frequent = F.col("occurrences") >= F.lit(total * frequent_share)
    frequent = counted.where(is_frequent).select("hash", "pieces").orderBy("hash").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(frequent.column(c).to_numpy() for c in ("hash", "pieces")))
    join = F.arrow_udf(lambda texts: _join_frequent(texts, *shared.value), "pieces long, rare array<struct<hash: long, times: long>>")

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), "n_tokens")]
    rows = docs.select(F.struct(*others).alias("doc"), join(text).alias("known"))
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "counted")
    rare = rows.select("row", F.inline("known.rare")).join(counted.where(~is_frequent).select("hash", "pieces"), "hash")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare_pieces"))
    n_tokens = F.col("known.pieces") + F.coalesce("rare_pieces", F.lit(0))
    return rows.join(rare, "row", "left").select("doc.*", n_tokens.alias("n_tokens"))
