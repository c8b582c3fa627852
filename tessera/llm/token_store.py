"""Token-id files with random access: one wavelet matrix per shard.

A shard keeps the ids of consecutive documents as bit planes, most significant
bit first.  Below each plane the ids are regrouped, those with a 0 bit before
those with a 1 bit, so counts of ones up to a position lead from plane to plane.
That answers access, counting and occurrence lookup from the stored bits.
Shards are rows of a Parquet table, which gives atomic commits on any store.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.byte_bpe import LONGEST_KEPT, STRETCH, Memory, kept_encoder
from tessera.llm.words import TEXT, slices

#: Tokens after which a shard is closed; a document is never split.
SHARD_TOKENS = 1 << 20
# Latin letters without the punctuation that follows them, which always starts a pre-token; else a whole stretch.
PART = re.compile(rf" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+(?![^\W\d_])|{STRETCH.pattern}")
# New words encoded as one text.
JOINED = 500
# Bits between stored counts of ones.
BLOCK = 512
SHARD_SCHEMA = ("part int, before long, n_tokens long, width int, zeros array<long>, planes binary, ranks binary, "
                "doc_ids array<long>, lengths array<long>")


class WaveletMatrix:
    """A sequence of ids as bit planes with constant-time counts of ones."""

    def __init__(self, n: int, width: int, zeros: list[int], planes: bytes, ranks: bytes) -> None:
        self.n, self.width, self.zeros = n, width, zeros
        self.planes = np.frombuffer(planes, np.uint8).reshape(width, -1)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(width, -1)

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        n, width = len(ids), max(1, int(ids.max(initial=0)).bit_length())
        if width <= 16:
            ids = ids.astype(np.uint16)  # half the memory to move
        row = (n // BLOCK + 1) * BLOCK // 8
        planes, ranks, zeros = np.zeros((width, row), np.uint8), [], []
        for level in range(width):
            ones = (ids >> (width - 1 - level) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[level, :len(packed)] = packed
            per_block = np.bitwise_count(planes[level].view("<u8")).reshape(-1, BLOCK // 64).sum(1, dtype=np.int64)
            ranks.append(np.r_[0, np.cumsum(per_block)].astype("<u4"))
            ids = np.concatenate([ids[~ones], ids[ones]])
            zeros.append(n - int(ones.sum()))
        return cls(n, width, zeros, planes.tobytes(), np.concatenate(ranks).tobytes())

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level, i >> 3]) >> (i & 7) & 1

    def _ones(self, level: int, i: int) -> int:
        """Ones before position i of a plane."""
        block = i // BLOCK
        inside = int.from_bytes(self.planes[level, block * BLOCK // 8:(i + 7) // 8].tobytes(), "little")
        return int(self.ranks[level, block]) + (inside & ((1 << (i - block * BLOCK)) - 1)).bit_count()

    def access(self, i: int) -> int:
        """The id at position i."""
        value = 0
        for level in range(self.width):
            bit, ones = self._bit(level, i), self._ones(level, i)
            value = 2 * value + bit
            i = self.zeros[level] + ones if bit else i - ones
        return value

    def _range(self, value: int, stop: int) -> tuple[int, int]:
        first = 0
        if value >> self.width:
            return 0, 0
        for level in range(self.width):
            a, b = self._ones(level, first), self._ones(level, stop)
            if value >> (self.width - 1 - level) & 1:
                first, stop = self.zeros[level] + a, self.zeros[level] + b
            else:
                first, stop = first - a, stop - b
        return first, stop

    def rank(self, value: int, stop: int) -> int:
        """How often an id occurs before position ``stop``."""
        first, last = self._range(value, stop)
        return last - first

    def select(self, value: int, k: int) -> int:
        """Position of the k-th occurrence of an id, counted from 0."""
        first, last = self._range(value, self.n)
        if not 0 <= k < last - first:
            raise IndexError(k)
        i = first + k
        for level in reversed(range(self.width)):
            one = value >> (self.width - 1 - level) & 1
            goal = i - self.zeros[level] if one else i
            low, high = 0, self.n
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > goal:
                    high = middle
                else:
                    low = middle + 1
            i = low
        return i

    def to_ids(self) -> np.ndarray:
        """All ids in order."""
        kind = np.uint16 if self.width <= 16 else np.uint32
        ids = np.zeros(self.n, kind)
        for level in reversed(range(self.width)):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").astype(bool)
            up = np.empty_like(ids)
            up[~ones], up[ones] = ids[:self.zeros[level]], ids[self.zeros[level]:]
            ids = up | ones.astype(kind) << kind(self.width - 1 - level)
        return ids


class LibraryEncoder(Memory):
    """Encodes texts with a tokenizer file; remembers the stretches it has met."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level tokens are spelled with one character for each byte.
        self.sizes = np.zeros(max(vocabulary.values(), default=-1) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def make(self, stretch: str) -> bytes:
        return array("I", self.tokenizer.encode(stretch, add_special_tokens=False).ids).tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode words that begin with a space as few long texts, and cut the ids by the bytes they stand for."""
        groups = [words[i:i + JOINED] for i in range(0, len(words), JOINED)]
        for group, made in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(made.ids, "<u4")
            ends, goals = np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in group])
            cuts = np.searchsorted(ends, goals)
            if cuts[-1] != len(ids) - 1 or (ends[cuts] != goals).any():
                # The tokenizer changes texts, so their bytes do not tell the words apart.
                for word in group:
                    self.put(word, self.make(word))
                continue
            data, first = ids.tobytes(), 0
            for word, stop in zip(group, (4 * cuts + 4).tolist()):
                self.put(word, data[first:stop])
                first = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian 32-bit numbers.  Pre-tokens never cross the borders of parts."""
        parts = [PART.findall(x) for x in texts]
        # The tokenizer is faster on many words at once than on each as it is met.
        self.learn([s for s in set().union(*parts) if s not in self and s not in self.older
                    and s[0] == " " and len(s) <= LONGEST_KEPT and not s.isspace()])
        return [b"".join(map(self.__getitem__, part)) for part in parts]


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_col: str = "doc_id",
                 text: str = "text") -> None:
    """Encode each text, append ``end_id`` and write the ids in ascending order of document id.

    ``folder`` must be new and on a store that all executors share.  A null or
    empty text has the end id only.  Rows with equal ids keep no particular
    order among themselves; null ids come first.  The tokenizer must split at
    white space as byte-level BPE does.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias(TEXT))
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = kept_encoder(tokenizer_path, lambda: LibraryEncoder(tokenizer_path))
        part, before = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        encoded: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            m = WaveletMatrix.build(np.frombuffer(b"".join(encoded), "<u4"))
            row = {"part": part, "before": before, "n_tokens": m.n, "width": m.width, "zeros": m.zeros,
                   "planes": m.planes.tobytes(), "ranks": m.ranks.tobytes(), "doc_ids": ids,
                   "lengths": [len(x) // 4 for x in encoded]}
            kinds = {"part": pa.int32(), "before": pa.int64(), "n_tokens": pa.int64(), "width": pa.int32(),
                     "planes": pa.binary(), "ranks": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, pa.list_(pa.int64()))) for k, v in row.items()],
                                              names=list(row))

        for batch in batches:
            for some in slices(batch, TEXT):
                ids += some.column(0).to_pylist()
                made = [x + end for x in encoder.encode(some.column(1).fill_null("").to_pylist())]
                encoded += made
                size += sum(map(len, made)) // 4
                if size >= SHARD_TOKENS:
                    yield close()
                    before += size
                    ids, encoded, size = [], [], 0
        if ids:
            yield close()

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(folder)


def _placed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The stored shards with ``part_start``, the ids of all partitions before theirs."""
    stored = spark.read.parquet(folder)
    # One row per written partition, however many documents there are.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return stored.join(F.broadcast(parts.select("part", before.alias("part_start"))), "part")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a token folder: doc_id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``token_ids`` as little-endian unsigned 32-bit numbers."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = WaveletMatrix(row["n_tokens"], row["width"], row["zeros"], row["planes"], row["ranks"]).to_ids()
                ends = np.cumsum([0, *row["lengths"]])
                data = ids.astype("<u4").tobytes()
                for first in range(0, len(row["lengths"]), 500):
                    some = range(first, min(first + 500, len(row["lengths"])))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["doc_ids"][k] for k in some], pa.int64()),
                         pa.array([row["part_start"] + row["before"] + int(ends[k]) for k in some], pa.int64()),
                         pa.array([row["lengths"][k] for k in some], pa.int64()),
                         pa.array([data[4 * ends[k]:4 * ends[k + 1]] for k in some], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "token_ids"])

    return _placed_shards(spark, folder).mapInArrow(
        documents, "doc_id long, start long, n_tokens long, token_ids binary")


def _ask_shards(shards: DataFrame, answer: Callable[[WaveletMatrix, int], Iterator[tuple[int, int]]], names: list[str]) -> DataFrame:
    """Pairs of numbers that ``answer`` gives for each shard's matrix and the position of its first id."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                pairs = answer(WaveletMatrix(row["n_tokens"], row["width"], row["zeros"], row["planes"], row["ranks"]), row["start"])
                while some := list(islice(pairs, 10_000)):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*some)], names=names)

    start = (F.col("part_start") + F.col("before")).alias("start")
    return shards.select(start, "n_tokens", "width", "zeros", "planes", "ranks").mapInArrow(ask, ", ".join(f"{n} long" for n in names))


def count_token(spark: SparkSession, folder: str, token_id: int) -> int:
    """How often an id occurs in a token folder."""
    counts = _ask_shards(_placed_shards(spark, folder), lambda m, start: iter([(start, m.rank(token_id, m.n))]), ["start", "n"])
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def find_token(spark: SparkSession, folder: str, token_id: int) -> DataFrame:
    """Each occurrence of an id: its ``position`` among all ids of a token folder, and ``token_id``."""
    def places(m: WaveletMatrix, start: int) -> Iterator[tuple[int, int]]:
        return ((start + m.select(token_id, k), token_id) for k in range(m.rank(token_id, m.n)))

    return _ask_shards(_placed_shards(spark, folder), places, ["position", "token_id"])


def tokens_between(spark: SparkSession, folder: str, first: int, stop: int) -> DataFrame:
    """``position`` and ``token_id`` from position ``first`` up to, not including, ``stop``."""
    def ids(m: WaveletMatrix, start: int) -> Iterator[tuple[int, int]]:
        return ((p, m.access(p - start)) for p in range(max(first, start), min(stop, start + m.n)))

    start = F.col("part_start") + F.col("before")
    asked = _placed_shards(spark, folder).where((start < stop) & (start + F.col("n_tokens") > first))
    return _ask_shards(asked, ids, ["position", "token_id"])
