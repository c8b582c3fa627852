"""Remove lines that many documents repeat.

A pair of Bloom filters holds the hashes of lines seen at least once and at
least twice.  Every task fills its own pair; merging two tasks moves what both
have seen once into the second filter.  Only lines that the second filter knows
are shuffled, grouped by their text and counted exactly.  The filters can only
let too many lines through, never too few, so their size affects the amount of
shuffled data and not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.words import TEXT, WHITE_SPACE, carried, slices

PROBES = 4
CHUNK = 1 << 16
BITS_PER_DOCUMENT = 256
# Tasks among which the holders of one repeated line are dealt.
SALTS = 8


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The line without outer white space, A-Z in lower case; None if it is short."""
    key = line.strip(WHITE_SPACE)
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return key.lower()


def _keys(text: str | None, min_chars: int) -> set[bytes]:
    keys = {line_key(line, min_chars) for line in (text or "").encode().split(b"\n")}
    keys.discard(None)
    return keys


def _probes(keys: list[bytes], bits: int) -> np.ndarray:
    """Bit positions of each key, a row per key; ``bits`` is a power of two."""
    h = np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64, len(keys))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return ((h[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(bits - 1)).astype(np.int64)


def _holds(filter_: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((filter_[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool).all(axis=1)


def _put(filter_: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(filter_, at.ravel() >> 3, np.left_shift(1, at.ravel() & 7).astype(np.uint8))


def repeated_filter(docs: DataFrame, text: str, min_chars: int, bits: int) -> np.ndarray:
    """The filter of line hashes that at least two documents have (``bits`` / 8 bytes)."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for value in batch.column(0):
                if keys := list(_keys(value.as_py(), min_chars)):
                    at = _probes(keys, bits)
                    _put(twice, at[_holds(once, at)])
                    _put(once, at)
        for i in range(0, bits // 8, CHUNK):
            if once[i:i + CHUNK].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i]), pa.array([once[i:i + CHUNK].tobytes()]), pa.array([twice[i:i + CHUNK].tobytes()])],
                    names=["at", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at, *pair in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = (np.frombuffer(x, np.uint8) for x in pair)
                if at in merged:
                    known, known_twice = merged[at]
                    once, twice = known | once, known_twice | twice | (known & once)
                merged[at] = once, twice
        for at, (_, twice) in merged.items():
            if twice.any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([twice.tobytes()])], names=["at", "twice"])

    parts = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(fill, "at long, once binary, twice binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in parts.repartition("at").mapInArrow(merge, "at long, twice binary").toLocalIterator():
        out[row.at:row.at + len(row.twice)] = np.frombuffer(row.twice, np.uint8)
    return out


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5,
                max_filter_mb: int = 256, carry: list[str] | None = None) -> DataFrame:
    """Drop lines of at least ``min_chars`` that at least ``min_docs`` documents hold.

    Lines are compared without outer white space and without regard to the case
    of A-Z.  The document with the largest id keeps all its copies of a line.
    Returns the documents with the remaining lines as text, plus ``n_lines``
    (before) and ``n_dropped``.  A null or empty text is one empty line.  Rows
    with a null id are counted but keep their lines; rows that share an id count
    one by one and keep or lose a line together.

    The filter takes 32 bytes a document, at most ``max_filter_mb`` MB, and is
    broadcast.
    """
    wanted = max(1, docs.count()) * BITS_PER_DOCUMENT
    bits = min(1 << max(20, wanted.bit_length()), max_filter_mb << 23)
    bits = 1 << (bits.bit_length() - 1)
    known = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, text, min_chars, bits))
    source = docs.select(F.col(f"`{id_col}`").alias("__id"), F.col(f"`{text}`").cast("string").alias(TEXT))
    suspect_schema = StructType([source.schema["__id"], StructField("__key", StringType())])

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, value in enumerate(batch.column(1)):
                if keys := list(_keys(value.as_py(), min_chars)):
                    hit = [k.decode() for k, x in zip(keys, _holds(known.value, _probes(keys, bits))) if x]
                    rows += [i] * len(hit)
                    found += hit
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.string())],
                                             names=["__id", "__key"])

    held = source.mapInArrow(suspects, suspect_schema)
    repeated = (held.groupBy("__key").agg(F.count(F.lit(1)).alias("n"), F.max("__id").alias("keeper"))
                .where(F.col("n") >= min_docs)
                .select("__key", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("__salt")))
    salted = held.withColumn("__salt", F.pmod(F.xxhash64("__id"), F.lit(SALTS)).cast("int"))
    dropped = (salted.join(repeated, ["__key", "__salt"]).where(F.col("__id") != F.col("keeper"))
               .groupBy("__id").agg(F.collect_set("__key").alias("__dropped")))

    results = [text, "n_lines", "n_dropped"]
    keep = carried(docs, results, carry)
    rows = docs.select(F.col(f"`{id_col}`").alias("__id"), *[F.col(f"`{c}`") for c in keep],
                       F.col(f"`{text}`").cast("string").alias(TEXT))
    joined = rows.join(dropped, "__id", "left").drop("__id")
    schema = StructType([*joined.schema.fields[:len(keep)], StructField(text, StringType()),
                         StructField("n_lines", LongType()), StructField("n_dropped", LongType())])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, TEXT)):
            texts, total, lost = [], [], []
            for value, drop in zip(batch.column(len(keep)), batch.column(len(keep) + 1)):
                value, drop = value.as_py() or "", drop.as_py()
                lines = value.encode().split(b"\n")
                total.append(len(lines))
                if drop:
                    gone = {d.encode() for d in drop}
                    lines = [x for x in lines if line_key(x, min_chars) not in gone]
                    value = b"\n".join(lines).decode()
                texts.append(value)
                lost.append(total[-1] - len(lines))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.string()),
                                              pa.array(total, pa.int64()), pa.array(lost, pa.int64())], names=schema.names)

    return joined.mapInArrow(rewrite, schema)
