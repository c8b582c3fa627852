"""Remove passages that an earlier document already has.

A passage is made of windows of consecutive words.  Documents are dealt into
blocks of bounded size, and work on windows is sharded by their hash:

1. Each window is represented by the smallest hash among the short phrases in
   it, so equal windows have equal representatives.  Only representatives are
   sent out, one for about five words; each block learns which of its own recur.
2. Windows with a recurring representative are sent out in turn, and each block
   learns the first document that has the window.
3. Each block compiles the confirmed windows into Aho-Corasick automata of
   bounded size and streams its documents through them to locate every
   occurrence.

Blocks send each hash once however often it occurs in them, which keeps a very
common passage small.  Hashes have 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.llm.words import TEXT, Words, carried, find_words, joined, runs, slices, windows

PHRASE = 5
BLOCK_BYTES = 4 << 20
# Bytes of text whose hashes meet in one shard.
SHARD_BYTES = 32 << 20
# Windows per automaton, which bounds its memory.
AUTOMATON_WINDOWS = 60_000
_MESSAGE = "shard long, block long, hashes binary, docs binary"


def _representatives(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each window the smallest hash of the phrases inside it."""
    phrase = min(PHRASE, size)
    phrases = windows(hashes, phrase)
    n = len(hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    out = phrases[:n].copy()
    for j in range(1, size - phrase + 1):
        np.minimum(out, phrases[j:j + n], out=out)
    return out


def _scan(table: pa.Table, size: int) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """(number of documents before, words, their hashes, is a window's start) for each slice of a block."""
    done = 0
    for batch in table.combine_chunks().to_batches():
        for part in slices(batch, TEXT):
            words = find_words(part.column(TEXT).fill_null(""))
            hashes = words.hashes()
            starts = np.ones(max(0, len(hashes) - size + 1), bool)
            for end in words.bounds[1:]:
                starts[max(0, end - size + 1):end] = False
            yield done, words, hashes, starts
            done += part.num_rows


def _owners(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, at, "right") - 1


def _pack(block: int, hashes: np.ndarray, docs: np.ndarray, shards: int) -> pa.Table:
    """One message per shard with the block's hashes for it."""
    target = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    used, cuts = np.unique(target[order], return_index=True)
    rows = [(s, block, hashes[order[a:b]].tobytes(), docs[order[a:b]].tobytes())
            for s, a, b in zip(used.tolist(), cuts, np.r_[cuts[1:], len(order)])]
    columns = list(zip(*rows)) or [[], [], [], []]
    return pa.table({"shard": pa.array(columns[0], pa.int64()), "block": pa.array(columns[1], pa.int64()),
                     "hashes": pa.array(columns[2], pa.binary()), "docs": pa.array(columns[3], pa.binary())})


def _smallest(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with the smallest and the largest document of each."""
    order = np.argsort(hashes, kind="stable")
    hashes, docs = hashes[order], docs[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
    if not len(first):
        return hashes, docs, docs
    return hashes[first], np.minimum.reduceat(docs, first), np.maximum.reduceat(docs, first)


def _read(messages: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(messages.column(column).to_pylist()), kind)


def _answer(only_shared: bool):
    """The function that answers a shard's messages: which hashes several documents have, and the first of them."""

    def run(messages: pa.Table) -> pa.Table:
        hashes, docs = _read(messages, "hashes", np.uint64), _read(messages, "docs", np.int64)
        known, first, last = _smallest(hashes, docs)
        shared = first != last
        out, at = [], 0
        for block, sent in zip(messages.column("block").to_pylist(), messages.column("hashes").to_pylist()):
            own = slice(at, at := at + len(sent) // 8)
            place = np.searchsorted(known, hashes[own])
            back = shared[place]
            if back.any():
                out.append((0, block, hashes[own][back].tobytes(), b"" if only_shared else first[place][back].tobytes()))
        columns = list(zip(*out)) or [[], [], [], []]
        return pa.table({"shard": pa.array(columns[0], pa.int64()), "block": pa.array(columns[1], pa.int64()),
                         "hashes": pa.array(columns[2], pa.binary()), "docs": pa.array(columns[3], pa.binary())})

    return run


def _contains(sorted_: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_):
        return np.zeros(len(values), bool)
    return sorted_[np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)] == values


def _characters(codes: np.ndarray, width: int) -> str:
    """Two characters a word, from separate ranges of ``width`` characters each.

    An automaton's states list their successors, so the alphabet has to be small;
    separate ranges keep matches from starting inside a word.
    """
    return np.c_[codes // width + 1, codes % width + width + 1].astype("<u4").tobytes().decode("utf-32-le")


def _locate(words: Words, hashes: np.ndarray, at: np.ndarray, first: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """Marks the words inside windows whose first document is smaller than the one they are in.

    ``at`` are starts of distinct confirmed windows, ``first`` their first documents.
    """
    gone = np.zeros(len(hashes) + 1, np.int64)
    for low in range(0, len(at), AUTOMATON_WINDOWS):
        some = at[low:low + AUTOMATON_WINDOWS]
        parts = some[:, None] + np.arange(size)
        used = np.zeros(len(hashes), bool)
        used[parts] = True
        alphabet = np.unique(hashes[used])
        width = math.isqrt(len(alphabet)) + 1
        place = np.minimum(np.searchsorted(alphabet, hashes), len(alphabet) - 1)
        text = _characters(place[parts].ravel(), width)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, doc in enumerate(first[low:low + AUTOMATON_WINDOWS].tolist()):
            automaton.add_word(text[2 * i * size:2 * (i + 1) * size], doc)
        automaton.make_automaton()
        for doc, a, b in runs(alphabet[place] == hashes, words.bounds, size):
            found = [end for end, source in automaton.iter(_characters(place[a:b], width)) if source < ids[doc]]
            if found:
                ends = np.array(found) // 2 + a + 1
                gone[ends - size] += 1
                gone[ends] -= 1
    return np.cumsum(gone[:-1]) > 0


def dedup_substrings(docs: DataFrame, id_col: str = "doc_id", text: str = "text", window: int = 13,
                     carry: list[str] | None = None) -> DataFrame:
    """Remove every word inside a window that also starts in a document with a smaller id.

    Windows are judged on the input, not on what is left of it.  Returns the
    documents with the kept words, joined by single spaces, as text, plus
    ``n_words`` (before) and ``n_removed``.  Ids must be integers; rows with a
    null id come before all others, and of rows with equal ids none is earlier.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")))).first()[0] or 0
    blocks, shards = size // BLOCK_BYTES + 1, size // SHARD_BYTES + 1
    results = [text, "n_words", "n_removed"]
    keep = carried(docs, results, carry)
    number = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.pmod(F.xxhash64(number, F.lit(1)), F.lit(blocks)).alias("block"), number.alias("__id"),
                       *[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias(TEXT))
    # All passes group the same columns, so that Spark deals out the texts once.
    by_block = rows.groupBy("block")

    def phrases(table: pa.Table) -> pa.Table:
        ids, found = table.column("__id").to_numpy(), []
        for done, words, hashes, starts in _scan(table, window):
            codes = _representatives(hashes, window)
            # Once is enough for neighbouring windows of one document with the same representative.
            again = starts[1:] & starts[:-1] & (codes[1:] == codes[:-1])
            at = np.flatnonzero(starts & ~np.r_[False, again][:len(starts)])
            found.append((codes[at], ids[_owners(words, at) + done]))
        return _ends(table, found)

    def _ends(table: pa.Table, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        """Sends each hash with its smallest document and, if another one has it too, the largest."""
        hashes, first, last = _smallest(*(np.concatenate(x) for x in zip(*found)))
        more = first != last
        return _pack(table.column("block")[0].as_py(), np.r_[hashes, hashes[more]], np.r_[first, last[more]], shards)

    def suspects(replies: pa.Table, table: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _pack(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), shards)
        recurring = np.unique(_read(replies, "hashes", np.uint64))
        ids, found = table.column("__id").to_numpy(), []
        for done, words, hashes, starts in _scan(table, window):
            at = np.flatnonzero(starts & _contains(recurring, _representatives(hashes, window)))
            found.append((windows(hashes, window)[at], ids[_owners(words, at) + done]))
        return _ends(table, found)

    schema = StructType([*rows.schema.fields[2:-1], StructField(text, StringType()), StructField("n_words", LongType()),
                         StructField("n_removed", LongType())])

    def remove(replies: pa.Table, table: pa.Table) -> pa.Table:
        confirmed, first, _ = _smallest(_read(replies, "hashes", np.uint64), _read(replies, "docs", np.int64))
        ids, texts, total, lost = table.column("__id").to_numpy(), [], [], []
        for done, words, hashes, starts in _scan(table, window):
            own = ids[done:done + len(words.bounds) - 1]
            codes = windows(hashes, window)
            at = np.flatnonzero(starts & _contains(confirmed, codes))
            codes, where = np.unique(codes[at], return_index=True)
            source = first[np.searchsorted(confirmed, codes)]
            # Windows that only their first document has here need no search.
            later = source < own.max(initial=-(1 << 63))
            gone = _locate(words, hashes, at[where[later]], source[later], own, window)
            texts.append(joined(words, ~gone))
            total.append(np.diff(words.bounds))
            lost.append(np.diff(np.r_[0, np.cumsum(gone)][words.bounds]))
        return pa.table([*(table.column(i) for i in range(2, table.num_columns - 1)), pa.chunked_array(texts, pa.string()),
                         np.concatenate(total), np.concatenate(lost)], names=schema.names)

    recurring = by_block.applyInArrow(phrases, _MESSAGE).groupBy("shard").applyInArrow(_answer(True), _MESSAGE)
    sent = recurring.groupBy("block").cogroup(by_block).applyInArrow(suspects, _MESSAGE)
    confirmed = sent.groupBy("shard").applyInArrow(_answer(False), _MESSAGE)
    return confirmed.groupBy("block").cogroup(by_block).applyInArrow(remove, schema)
