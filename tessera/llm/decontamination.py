"""Find and remove passages of evaluation items in training documents.

The items are compiled into one generalised suffix automaton over words.  Each
document streams through it once; after every word the automaton knows the
longest run of words ending there that some item contains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tessera.llm.words import TEXT, carried, find_words, runs, separators, slices

#: Bytes that end a word: ASCII other than digits and letters (upper case is folded first).
GAPS = separators(bytes(c for c in range(128) if not chr(c).isalnum()))
# Words of items per automaton, which bounds what is broadcast at once.
BLOCK_WORDS = 200_000


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the items of each window."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary: dict[int, int] = {}
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        self.shortest = window

    def _state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, word: int) -> int:
        """The state for p's strings extended by ``word``, split off if it holds longer ones."""
        q = self.next[p][word]
        if self.length[p] + 1 == self.length[q]:
            return q
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary)))

    def holder(self, state: int, size: int) -> int:
        """The state of the last ``size`` words among those that ``state`` stands for."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def mark(self, item: str, words: list[int]) -> None:
        """Note which windows belong to ``item``; call after all items are added."""
        state, ids = 0, [self.vocabulary[w] for w in words]
        for n, word in enumerate(ids, 1):
            state = self.next[state][word]
            if n >= self.window:
                state = self.holder(state, self.window)
                self.items.setdefault(state, set()).add(item)
        if 0 < len(ids) < self.window:
            self.short.setdefault(self.holder(state, len(ids)), []).append((len(ids), item))
            self.shortest = min(self.shortest, len(ids))

    def scan(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end, items) for each occurrence of a window in known words."""
        state, length = 0, 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length >= self.window:
                yield at - self.window, at, self.items[self.holder(state, self.window)]
            if self.short:
                p = state
                while p > 0:
                    for n, item in self.short.get(p, ()):
                        if n <= length:
                            yield at - n, at, {item}
                    p = self.link[p]


def build_automaton(items: list[tuple[str, str]], window: int) -> ItemAutomaton:
    automaton = ItemAutomaton(window)
    table = find_words(pa.array([text for _, text in items], pa.string()), GAPS, fold=True)
    hashes, bounds = table.hashes().tolist(), table.bounds.tolist()
    parts = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
    for words in parts:
        automaton.add(words)
    for (item, _), words in zip(items, parts):
        automaton.mark(item, words)
    return automaton


def _blocks(items: DataFrame, item_col: str, text: str) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    rows = items.select(F.col(f"`{item_col}`").cast("string"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    for item, value in rows.where(F.col(f"`{item_col}`").isNotNull()).toLocalIterator():
        block.append((item, value))
        size += len(value) // 2 + 1
        if size > BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_col: str = "item_id",
               item_text: str = "text", window: int = 13, carry: list[str] | None = None) -> DataFrame:
    """Add what each document shares with the items.

    A word is a run of digits, ASCII letters (in lower case) and non-ASCII
    characters.  ``window`` consecutive words of an item, or all words of a
    shorter one, mark every word of a document that an occurrence covers.  Adds
    ``n_words``, ``n_hit``, ``items`` (ids as sorted strings) and ``spans``
    (pairs of first byte and end byte of the marked passages in the text).
    Texts without words have no hits, and items without an id or words match
    nothing.

    Items are compiled in blocks of bounded size, each broadcast on its own;
    the documents stream through one block after another.
    """
    results = ["n_words", "n_hit", "items", "spans"]
    keep = carried(docs, results, carry)
    sc = docs.sparkSession.sparkContext
    span_type = ArrayType(ArrayType(LongType()))
    out = docs.select(*[F.col(f"`{c}`") for c in keep], F.lit(0).cast("long").alias("n_words"),
                      F.array().cast(ArrayType(StringType())).alias("__items"),
                      F.array().cast(span_type).alias("__at"),
                      F.array().cast(span_type).alias("spans"), F.col(f"`{text}`").cast("string").alias(TEXT))
    schema = StructType(out.schema.fields)

    def search(shared) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton: ItemAutomaton = shared.value
            order = np.array(sorted(automaton.vocabulary), np.uint64)
            number = np.array([automaton.vocabulary[int(h)] for h in order], np.int64)
            for batch in batches:
                for part in slices(batch, TEXT):
                    yield match(part, automaton, order, number)
        return run

    def match(part, automaton, order, number):
        table = find_words(part.column(TEXT).fill_null(""), GAPS, fold=True)
        hashes = table.hashes()
        place = np.minimum(np.searchsorted(order, hashes), max(0, len(order) - 1))
        known = order[place] == hashes if len(order) else np.zeros(len(hashes), bool)
        found: dict[int, tuple[set, list]] = {}
        for doc, first, end in runs(known, table.bounds, automaton.shortest):
            for a, b, ids in automaton.scan(number[place[first:end]].tolist()):
                names, at = found.setdefault(doc, (set(), []))
                names |= ids
                at.append([int(first + a - table.bounds[doc]), int(first + b - table.bounds[doc])])
        names, words, spans = (part.column(c).to_pylist() for c in ("__items", "__at", "spans"))
        offset = np.r_[0, np.cumsum([len((x.as_py() or "").encode()) for x in part.column(TEXT)])] if found else None
        for doc, (ids, at) in found.items():
            names[doc] = sorted(ids | set(names[doc]))
            words[doc] = _union(at + words[doc])
            base = table.bounds[doc]
            spans[doc] = [[int(table.start[base + a] - offset[doc]), int(table.end[base + b - 1] - offset[doc])]
                          for a, b in words[doc]]
        columns = {"n_words": pa.array(np.diff(table.bounds)), "__items": pa.array(names, pa.list_(pa.string())),
                   "__at": pa.array(words, pa.list_(pa.list_(pa.int64()))),
                   "spans": pa.array(spans, pa.list_(pa.list_(pa.int64())))}
        return pa.RecordBatch.from_arrays([columns.get(c, part.column(i)) for i, c in enumerate(part.schema.names)],
                                          names=part.schema.names)

    blocks = _blocks(items, item_col, item_text)
    for block in chain([next(blocks, [])], blocks):
        out = out.mapInArrow(search(sc.broadcast(build_automaton(block, window))), schema)
    hit = F.aggregate("__at", F.lit(0).cast("long"), lambda n, x: n + x[1] - x[0])
    return out.select(*[F.col(f"`{c}`") for c in keep], "n_words", hit.alias("n_hit"), F.col("__items").alias("items"), "spans")


def _union(ranges: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def is_contaminated(words_per_hit: int = 20):
    """Column: some words are marked, at least one in ``words_per_hit`` of all words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))


def cut_spans(text: str = "text", spans: str = "spans"):
    """Column: the text without the marked passages."""
    data = F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s[1]))
    starts = F.concat(F.transform(spans, lambda s: s[0]), F.array(F.octet_length(data).cast("long")))
    kept = F.zip_with(ends, starts, lambda a, b: F.decode(F.substring(data, (a + 1).cast("int"), (b - a).cast("int")), "UTF-8"))
    return F.array_join(kept, "")
