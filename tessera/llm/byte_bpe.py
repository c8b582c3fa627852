"""Byte-level BPE encoding and decoding.

A text is cut into pre-tokens.  A minimal perfect hash over the vocabulary
resolves each pre-token that is itself a token with one probe.  Any other
pre-token is merged from its bytes: the bytes form a linked list, and a heap
yields the adjacent pair with the lowest rank, leftmost first.
"""

from __future__ import annotations

import base64
import heapq
import re
import uuid
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tessera.llm.words import annotate, carried

# Unicode white space, spelled out because Python's \s has four more characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Longer stretches on whose borders a pre-token always ends: a word with its space, or white space.
STRETCH = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Encoded stretches in each of a worker's two generations (see Memory).
CACHE_SIZE = 200_000
# Characters of the longest stretch that is remembered.
LONGEST_KEPT = 64
# The first prime above 2^32; displacements run through all its residues.
PRIME = 4_294_967_311


class PerfectHash:
    """Maps each of n distinct byte strings to its own slot of n, by hash and displace."""

    def __init__(self, tokens: dict[bytes, int]) -> None:
        self.size = len(tokens)
        self.shifts = [0] * max(1, self.size // 2)
        self.slots: list[tuple[bytes, int] | None] = [None] * self.size
        groups: dict[int, list[tuple[int, int, bytes]]] = {}
        for token in tokens:
            bucket, first, step = self._parts(token)
            groups.setdefault(bucket, []).append((first, step, token))
        free = iter(range(self.size))
        for bucket, members in sorted(groups.items(), key=lambda g: -len(g[1])):
            if len(members) == 1:
                # Alone in its bucket: any free slot will do, kept as a negative number.
                slot = next(i for i in free if self.slots[i] is None)
                self.shifts[bucket] = -1 - slot
                self.slots[slot] = members[0][2], tokens[members[0][2]]
                continue
            shift = 0
            while True:
                at = {(first + shift * step) % PRIME % self.size for first, step, _ in members}
                if len(at) == len(members) and all(self.slots[i] is None for i in at):
                    break
                shift += 1
            self.shifts[bucket] = shift
            for first, step, token in members:
                self.slots[(first + shift * step) % PRIME % self.size] = token, tokens[token]

    def _parts(self, token: bytes) -> tuple[int, int, int]:
        h = xxhash.xxh3_128_intdigest(token)
        return h % len(self.shifts), (h >> 32) & 0xFFFFFFFF, (h >> 64) % (PRIME - 1) + 1

    def get(self, token: bytes) -> int | None:
        if not self.size:
            return None
        bucket, first, step = self._parts(token)
        shift = self.shifts[bucket]
        held = self.slots[-1 - shift if shift < 0 else (first + shift * step) % PRIME % self.size]
        return held[1] if held and held[0] == token else None


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token, always joining the lowest-ranked adjacent pair."""
    n = len(piece)
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if middle == 0 or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(piece[i:end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if (p := before[i]) >= 0 and (rank := ranks.get(piece[p:stop])) is not None:
            heapq.heappush(heap, (rank, p, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class Memory(dict):
    """Encoded stretches in two generations, so that a full memory loses only those not met lately."""

    def __init__(self) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}

    def put(self, stretch: str, encoded: bytes) -> None:
        if len(self) >= CACHE_SIZE:
            self.older = dict(self)
            self.clear()
        self[stretch] = encoded

    def __missing__(self, stretch: str) -> bytes:
        encoded = self.older.get(stretch)
        if encoded is None:
            encoded = self.make(stretch)
        if len(stretch) <= LONGEST_KEPT:
            self.put(stretch, encoded)
        return encoded

    def make(self, stretch: str) -> bytes:
        raise NotImplementedError


class Encoder(Memory):
    """Encodes texts to little-endian 32-bit ids; remembers the stretches it has met."""

    def __init__(self, whole: PerfectHash, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.whole, self.ranks = whole, ranks

    def make(self, stretch: str) -> bytes:
        pieces = PRE_TOKEN.findall(stretch)
        if len(pieces) > 1:
            # A pre-token is a stretch of its own, so a word is merged once whatever punctuation follows it.
            return b"".join(map(self.__getitem__, pieces))
        data = stretch.encode()
        token = self.whole.get(data)
        return array("i", merge_bytes(data, self.ranks) if token is None else [token]).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, STRETCH.findall(text)))


_KEPT: dict[str, Memory] = {}


def kept_encoder(key: str, make: Callable[[], Memory]) -> Memory:
    """The encoder that this Python worker made for ``key``; its next tasks profit from what it remembers."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def id_lists(encoded: list[bytes]) -> pa.Array:
    """An Arrow list array from the ids of each text."""
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", name: str = "token_ids",
           carry: list[str] | None = None) -> DataFrame:
    """Add the token ids of each text; an empty text has none.

    The vocabulary is read once by the caller's process and broadcast; a
    vocabulary file has a fixed size.
    """
    ranks, key = read_ranks(ranks_path), uuid.uuid4().hex
    shared = docs.sparkSession.sparkContext.broadcast((PerfectHash(ranks), ranks))

    def prepare() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = kept_encoder(key, lambda: Encoder(*shared.value))
        return lambda texts: [id_lists([encoder.encode(x) for x in texts.to_pylist()])]

    return annotate(docs, text, [StructField(name, ArrayType(IntegerType()))], prepare, carry)


def decode(docs: DataFrame, ranks_path: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for; null for a null list.

    An id outside the vocabulary raises an error.
    """
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    sizes = np.array([len(x) for x in tokens], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), sizes))
    keep = carried(docs, [name])
    chosen = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{ids}`").alias("__ids"))
    schema = StructType([*chosen.schema.fields[:-1], StructField(name, BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, sizes = shared.value
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                lists = part.column(len(keep))
                lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                if len(flat) and (flat.min() < 0 or not sizes[flat].all()):
                    raise ValueError("a token id is not in the vocabulary")
                size = sizes[flat]
                ends = np.r_[0, np.cumsum(size)]
                text = data[np.repeat(starts[flat] - ends[:-1], size) + np.arange(ends[-1])]
                offsets = ends[np.r_[0, np.cumsum(lengths)].astype(np.int64)].astype(np.int32)
                made = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
                if lists.null_count:
                    made = pc.if_else(lists.is_valid(), made, pa.scalar(None, pa.binary()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], names=schema.names)

    return chosen.mapInArrow(run, schema)
