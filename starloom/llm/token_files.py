"""Token-id files: Parquet with one list of ids per document, in document order.

Each file holds a range of documents sorted by id.  Ids are dictionary-encoded,
row groups and pages have set sizes, and the writer adds page indexes, so a
reader can fetch the counts of all documents or the ids of a few without
reading the rest.

Texts are split into pre-tokens with array operations and each distinct
pre-token is encoded once by the tokenizer.  A null text is an empty one: its
list holds the end id alone.  Documents without an id come first; repeated ids
keep one row each.  Columns to carry along are named by the caller and must not
be called ``n_tokens`` or ``tokens``.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.memo import Memo
from starloom.llm.words import Block, blocks, mix, span_hashes

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
LETTER, NUMBER, OTHER, SPACE, UNSEEN = range(5)
#: English endings that the pre-tokenizer cuts off together with their apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_MAX_CACHED_IDS = 1 << 22


def byte_alphabet() -> np.ndarray:
    """The printable character that stands for each byte in byte-level BPE vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from 256 on, in order.
    """
    printable = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
    return np.where(printable, np.arange(256), 255 + np.cumsum(~printable)).astype(np.uint32)


class BlockEncoder:
    """Encodes blocks of texts with a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = np.full(0x110000, UNSEEN, np.uint8)
        self.memo = Memo(1 << 20)
        self.alphabet = byte_alphabet()
        self._forget()

    def _forget(self) -> None:
        self.memo.clear()
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.starts, self.lengths, self.words = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), 0

    def _kind(self, code: int) -> int:
        """Ask the pre-tokenizer which characters this one stays together with."""
        alone = lambda text: len(self.tokenizer.pre_tokenizer.pre_tokenize_str(text)) == 1
        for kind, neighbour in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if alone(neighbour + chr(code)):
                return kind
        return SPACE

    def pre_tokens(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pre-tokens start among the characters of a block."""
        n = len(codes)
        kinds = self.kinds[codes]
        if (kinds == UNSEEN).any():
            for code in np.unique(codes[kinds == UNSEEN]).tolist():
                self.kinds[code] = self._kind(code)
            kinds = self.kinds[codes]
        document_start = np.zeros(n + 1, bool)
        document_start[offsets] = True
        new_run = document_start.copy()
        new_run[1:n] |= kinds[1:] != kinds[:-1]
        runs = np.flatnonzero(new_run[:n])
        ends = np.append(runs[1:], n)
        kind = kinds[runs]
        opens = new_run[:n].copy()

        # The last space before a word belongs to it; other white space stands apart from it.
        before_word = (kind == SPACE) & ~document_start[ends]
        opens[ends[before_word] - 1] = True
        after_space = runs[(runs > 0) & (kind != SPACE)]
        after_space = after_space[(codes[after_space - 1] == 0x20) & ~document_start[after_space]]
        opens[after_space] = False

        marks = runs[(kind == OTHER) & (ends - runs == 1) & (codes[runs] == 0x27) & ~document_start[ends] & opens[runs]]
        for ending in ENDINGS if len(marks) else ():
            at = marks[marks + len(ending) < n]
            for k, letter in enumerate(ending, 1):
                at = at[(codes[at + k] == ord(letter)) & ~document_start[at + k]]
            opens[at + 1] = False
            after = at + 1 + len(ending)
            after = after[after < n]
            opens[after[(kinds[after] == LETTER) & ~document_start[after]]] = True
        return np.flatnonzero(opens)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode distinct pre-tokens, given in the model's own byte alphabet, and keep their ids; returns their numbers."""
        tokenize, ids, lengths = self.tokenizer.model.tokenize, [], np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            pieces = tokenize(word)
            lengths[i] = len(pieces)
            ids.extend([p.id for p in pieces])
        first = self.words
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while first + len(words) > len(self.starts):
            self.starts, self.lengths = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.lengths))
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[first : first + len(words)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first : first + len(words)] = lengths
        self.used, self.words = self.used + len(ids), first + len(words)
        return np.arange(first, self.words)

    def encode(self, block: Block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents, one after another, and how many each has; ``end_id`` closes each."""
        text = block.data.tobytes().decode()
        if any(s in text for s in self.specials):
            return self._encode_whole(block, end_id)
        if self.used > _MAX_CACHED_IDS:
            self._forget()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        characters = np.zeros(len(block.data) + 1, np.int64)
        np.cumsum((block.data & 0xC0) != 0x80, out=characters[1:])
        offsets = characters[block.offsets]
        if not len(codes):
            return np.full(block.n, end_id, np.int32), np.ones(block.n, np.int64)
        starts = self.pre_tokens(codes, offsets)
        ends = np.append(starts[1:], len(codes))
        hashes = span_hashes(_random_values()[codes], starts, ends)
        bytes_at = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))

        def new_words(at: np.ndarray) -> np.ndarray:
            spelled = self.alphabet[block.data].tobytes().decode("utf-32-le")
            return self._learn([spelled[a:b] for a, b in zip(bytes_at[starts[at]].tolist(), bytes_at[ends[at]].tolist())])

        numbers = self.memo.lookup(hashes, new_words)
        lengths = self.lengths[numbers]
        before = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=before[1:])
        ids = self.ids[np.repeat(self.starts[numbers] - before[:-1], lengths) + np.arange(before[-1])]
        closes = before[np.searchsorted(starts, offsets)]
        return np.insert(ids, closes[1:], end_id), np.diff(closes) + 1

    def _encode_whole(self, block: Block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """For blocks in which a special token is spelled out: each text by the library alone."""
        raw, cuts = block.data.tobytes(), block.offsets.tolist()
        texts = [raw[a:b].decode() for a, b in zip(cuts, cuts[1:])]
        found = [[*self.tokenizer.encode(t, add_special_tokens=False).ids, end_id] for t in texts]
        return np.concatenate([np.array(x, np.int32) for x in found]), np.array([len(x) for x in found])


@lru_cache(maxsize=1)
def _random_values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> BlockEncoder:
    return BlockEncoder(tokenizer_file)


def encode_batch(texts: pa.Array, tokenizer_file: str, end_id: int) -> pa.Array:
    encoder = _encoder(tokenizer_file)
    parts = [encoder.encode(block, end_id) for block in blocks(texts)]
    ids = np.concatenate([np.zeros(0, np.int32), *(p[0] for p in parts)])
    lengths = np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """The ids of each whole text, closed by ``end_id``."""
    return F.arrow_udf(lambda texts: encode_batch(texts, tokenizer_file, end_id), "array<int>").asNondeterministic()(text)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()
) -> None:
    """Encode ``docs`` and write them to ``path`` in ascending order of ``doc_id``."""
    ordered = docs.select(doc_id, *carry, F.col(text).alias("_text")).repartitionByRange(F.col(doc_id)).sortWithinPartitions(doc_id)
    encoded = ordered.select(doc_id, *carry, token_ids(F.col("_text"), tokenizer_file, end_id).alias("tokens"))
    (
        encoded.select(doc_id, *carry, F.size("tokens").cast("bigint").alias("n_tokens"), "tokens")
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.enable.dictionary", "true")
        .option("compression", "zstd")
        .parquet(path)
    )


def _checksum(ids: pa.Array) -> pa.Array:
    from zlib import crc32

    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    values = memoryview(np.asarray(ids.values).astype("<u4", copy=False))
    cuts = np.asarray(ids.offsets).tolist()
    return pa.array([crc32(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())


def read_token_files(spark: SparkSession, path: str, doc_id: str = "doc_id") -> DataFrame:
    """Documents of the files with ``start``, the ids stored before each, and the CRC-32 of their ids.

    The files' totals are added up first; they are one small row per file.
    """
    stored = spark.read.parquet(path).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # Files hold ascending ranges of documents, as the numbers in their names tell; as text, part-100000 would stand before part-99999.
    totals = stored.groupBy("_file").agg(F.sum("n_tokens").alias("_total"))
    number = F.regexp_extract("_file", r"part-(\d+)[^/]*$", 1).cast("bigint")
    before = Window.orderBy(number, "_file").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(F.col("_file").alias("_of"), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    earlier = Window.partitionBy("_file").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    summed = stored.withColumn("ids_crc32", F.arrow_udf(_checksum, "bigint").asNondeterministic()(F.col("tokens"))).drop("tokens")
    return (
        summed.withColumn("_earlier", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
        .join(bases, F.col("_file") == F.col("_of"))
        .withColumn("start", F.col("_base") + F.col("_earlier"))
        .drop("_file", "_row", "_earlier", "_of", "_base")
    )
