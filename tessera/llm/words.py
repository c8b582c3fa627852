"""Word tables over Arrow text columns, and the helper that adds result columns.

Words are located, lower-cased and hashed for a whole batch at a time on its
UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

TEXT = "__text"
# Bytes of text handled at once; a longer document is handled alone.
SLICE_BYTES = 1 << 20

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASE = 0x9E3779B97F4A7C15


def separators(chars: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SPACES = separators(WHITE_SPACE)
#: Upper-case ASCII letters to lower case, all other bytes unchanged.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)])
            inverse = pow(_BASE, -1, 1 << 64)
            self.down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, inverse, np.uint64)])
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """Words of several texts: byte ranges, and each text's range of words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def hashes(self, end: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash per word, or per beginning of a word up to ``end``; equal bytes have equal hashes."""
        end = self.end if end is None else end
        up, down = _POWERS.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[end] - sums[self.start]) * down[self.start])

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words where ``keep`` is true, joined by single spaces."""
    at = np.flatnonzero(keep)
    cuts = np.searchsorted(at, words.bounds)
    length = words.end[at] - words.start[at] + 1
    # No space after the last word of a text.
    last = cuts[1:][cuts[1:] > cuts[:-1]] - 1
    length[last] -= 1
    ends = np.r_[0, np.cumsum(length)]
    source = np.repeat(words.start[at] - ends[:-1], length) + np.arange(ends[-1])
    out = words.data.take(source, mode="clip")
    spaces = np.ones(len(at), bool)
    spaces[last] = False
    out[ends[1:][spaces] - 1] = 0x20
    offsets = pa.array(ends[cuts], pa.int64())
    return pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, offsets.buffers()[1], pa.py_buffer(out)]).cast(pa.string())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and each text's offsets."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at.astype(np.int64) - at[0]


def find_words(texts: pa.Array, gaps: np.ndarray = SPACES, fold: bool = False) -> Words:
    """Runs of bytes outside ``gaps``, in lower case (A-Z only) if ``fold``."""
    data, offsets = text_bytes(texts)
    if fold:
        data = LOWER[data]
    inside = ~gaps[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~inside[:-1] | ~inside[1:]
    edge[offsets] = True
    start = np.flatnonzero(inside & edge[:-1])
    end = np.flatnonzero(inside & edge[1:]) + 1
    if len(start) != len(end) or len(start) and (end < start).any():
        raise AssertionError("unpaired word edges")
    return Words(data, start, end, np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive entries."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for j in range(size):
        total = total * np.uint64(_BASE) + hashes[j:j + len(total)]
    return mix(total)


def runs(known: np.ndarray, bounds: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(document, first, end) of runs of at least ``least`` known words within a document."""
    edge = np.ones(len(known) + 1, bool)
    edge[1:-1] = known[1:] != known[:-1]
    edge[bounds] = True
    at = np.flatnonzero(edge)
    for i in np.flatnonzero(known[at[:-1]] & (np.diff(at) >= least)) if len(known) else ():
        yield int(np.searchsorted(bounds, at[i], "right")) - 1, int(at[i]), int(at[i + 1])


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part's texts have at most ``limit`` bytes, or one row."""
    lengths = batch.column(column).fill_null("")
    ends = text_bytes(lengths)[1]
    first, n = 0, batch.num_rows
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def carried(docs: DataFrame, results: list[str], carry: list[str] | None = None) -> list[str]:
    """Columns of ``docs`` that stay beside ``results``; of equal names the result wins."""
    taken = {name.lower() for name in results}
    return [c for c in (docs.columns if carry is None else carry) if c.lower() not in taken]


def annotate(docs: DataFrame, text: str, fields: list[StructField],
             prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]],
             carry: list[str] | None = None, limit: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from the texts, a slice of a batch at a time.

    A slice has at most ``limit`` bytes, or one text.  ``prepare`` runs once per task and returns the function that maps an array
    of texts (nulls already empty) to one array per field.  ``carry`` names the
    input columns to return; by default all.
    """
    keep = carried(docs, [f.name for f in fields], carry)
    chosen = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias(TEXT))
    schema = StructType([*chosen.schema.fields[:-1], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for part in slices(batch, TEXT, limit):
                made = work(part.column(TEXT).fill_null(""))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.names)

    return chosen.mapInArrow(run, schema)
