"""Groups the spellings of a word: the words of a corpus that differ in a single letter.

A change of one letter leaves one half of a word as it is.  So each word is
searched for twice in a full-text index (FM-index) of the vocabulary: once its
first half is matched exactly and the match is extended to the right, once its
second half is matched and the match is extended to the left, each time with
one error.  Matches are intervals of ranks among the sorted suffixes of the
vocabulary, whose words are separated by a delimiter.

The index is built in shards, each of a range of the sorted vocabulary.  A word
visits the shards that hold words beginning with its exact half, one or two as a
rule.  For the leftward search, everything is spelled backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import job_folder, session_checkpoint_dir

#: Letters of western European languages, after A-Z were lower-cased; only runs long enough are counted.
LETTERS = "[a-zÀ-ÿ]"
MIN_LETTERS = 5
MIN_COUNT = 3
SHARD_WORDS = 1 << 15
# Words searched for at once, and different words counted before a task passes them on.
_QUERIES = 1 << 12
_COUNTED = 1 << 17


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """The words of all texts with their number of occurrences: ``word``, ``n``.

    Words are maximal runs of letters, with A-Z lower-cased, of at least
    ``MIN_LETTERS`` letters and ``MIN_COUNT`` occurrences.  Null texts have none.
    """
    pattern = re.compile(LETTERS + "{%d,}" % MIN_LETTERS)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for body in batch.column(0):
                if body.is_valid:
                    # Bytes are lower-cased in the ASCII range alone.
                    counts.update(pattern.findall(body.as_buffer().to_pybytes().lower().decode()))
                if len(counts) > _COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    found = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


class Index:
    """An FM-index of distinct words that finds words by extending a match to the right.

    The index holds the words spelled backwards: there, a letter to the right
    is a letter in front, which is the step that such an index can take.
    Delimiters are ranked by the word behind them, so the words' own ranks are
    the ranks of their delimiters.
    """

    def __init__(self, words: list[str]) -> None:
        self.words = [w[::-1] for w in sorted(w[::-1] for w in words)]
        text = np.frombuffer("".join("\0" + w[::-1] for w in self.words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.size = len(text)
        gaps = np.flatnonzero(text == 0)
        rank = text + len(gaps)
        rank[gaps] = np.arange(len(gaps))
        step = 1
        while True:
            # Ranks by the first ``step`` letters become ranks by twice as many.
            pairs = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
            order = np.argsort(pairs, kind="stable")
            new = np.empty(self.size, np.int64)
            new[order] = np.cumsum(np.r_[0, np.diff(pairs[order]) != 0])
            rank, step = new, 2 * step
            if rank[order[-1]] == self.size - 1:
                break
        before = text[order - 1]
        self.before = before
        self.letters = np.unique(text)[1:]
        at = np.argsort(before, kind="stable")
        self.steps = before[at] * (self.size + 1) + at

    def extend(self, first: np.ndarray, last: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The intervals [first, last) after one more letter; empty if no word continues so."""
        base = letter * (self.size + 1)
        return np.searchsorted(self.steps, base + first), np.searchsorted(self.steps, base + last)

    def continuations(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an interval's number and a letter that may come next; wide intervals try the whole alphabet."""
        width = last - first
        wide = np.flatnonzero(width > len(self.letters))
        narrow = np.flatnonzero(width <= len(self.letters))
        n = width[narrow]
        row = np.repeat(first[narrow] - np.cumsum(n) + n, n) + np.arange(n.sum())
        codes = np.repeat(narrow, n) << 21 | self.before[row]
        codes = np.unique(codes[self.before[row] > 0])
        return (np.r_[codes >> 21, np.repeat(wide, len(self.letters))],
                np.r_[codes & (1 << 21) - 1, np.tile(self.letters, len(wide))])

    def near(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) by number: the word begins with the query's first ``exact`` letters and has one error behind them."""
        size = np.array([len(q) for q in queries])
        start = np.cumsum(size + 1) - size - 1
        text = np.frombuffer("".join(q + "\0" for q in queries).encode("utf-32-le"), np.uint32).astype(np.int64)
        query = np.arange(len(queries))
        first, last = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.words))
        changed: list[tuple[np.ndarray, ...]] = []
        at = 0
        while len(query):
            letter = text[start[query] + at]
            open_ = np.flatnonzero(exact[query] <= at)
            if len(open_):
                q, a, b, own = query[open_], first[open_], last[open_], letter[open_]
                i, other = self.continuations(a, b)
                # A letter put before an equal one could as well be put behind it, and is found there.
                i, other = i[other != own[i]], other[other != own[i]]
                c, d = self.extend(a[i], b[i], other)
                inside = own[i] > 0
                changed.append((q[i], np.full(len(i), at), c, d))
                changed.append((q[i][inside], np.full(inside.sum(), at + 1), c[inside], d[inside]))
                # Of equal neighbours only the last is left out.
                gone = np.flatnonzero(own > 0)
                gone = gone[text[start[q[gone]] + at + 1] != own[gone]]
                changed.append((q[gone], np.full(len(gone), at + 1), a[gone], b[gone]))
            first, last = self.extend(first, last, letter)
            going = (first < last) & (letter > 0)
            query, first, last, at = query[going], first[going], last[going], at + 1
        query, place, first, last = (np.concatenate(x) for x in zip(*changed)) if changed else (query, query, first, last)
        pairs = []
        while len(query):
            letter = text[start[query] + place]
            first, last = self.extend(first, last, letter)
            found = first < last
            done = found & (letter == 0)
            pairs.append((query[done], first[done]))
            going = found & (letter > 0)
            query, place, first, last = query[going], place[going] + 1, first[going], last[going]
        return (np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])) if pairs else (query, query)


def _search(backwards: bool):
    """For the words that visit a shard: how many near words it has, and the most frequent of them."""

    def search(shard: pd.DataFrame, visits: pd.DataFrame) -> pd.DataFrame:
        out = {"word": [], "n_near": [], "form_n": [], "form": []}
        if len(shard) and len(visits):
            index = Index(shard["key"].tolist())
            counts = dict(zip(shard["key"], shard["n"]))
            counts_by_rank = [int(counts[w]) for w in index.words]
            for begin in range(0, len(visits), _QUERIES):
                part = visits.iloc[begin:begin + _QUERIES]
                queries, exact = part["key"].tolist(), part["exact"].to_numpy()
                best: dict[int, tuple[int, int, str]] = {}
                for q, w in zip(*(x.tolist() for x in index.near(queries, exact))):
                    word, near = queries[q], index.words[w]
                    if backwards:
                        word, near = word[::-1], near[::-1]
                        # Words that share the first half too belong to the other search.
                        if near.startswith(word[:len(word) // 2]):
                            continue
                    n, *top = best.get(q, (0, 0, ""))
                    best[q] = (n + 1, *min(top if n else (1, ""), (-counts_by_rank[w], near), key=tuple))
                for q, (n, count, near) in best.items():
                    out["word"].append(queries[q][::-1] if backwards else queries[q])
                    out["n_near"].append(n)
                    out["form_n"].append(-count)
                    out["form"].append(near)
        return pd.DataFrame(out)

    return search


def _one_way(vocabulary: DataFrame, backwards: bool, shard_words: int) -> DataFrame:
    """Near words that share the first half, or else (``backwards``) only the second."""
    spark = vocabulary.sparkSession
    length = F.char_length("word")
    half = F.expr("char_length(word) div 2").cast("int")
    keyed = vocabulary.select(F.reverse("word").alias("key") if backwards else F.col("word").alias("key"), "n",
                              (length - half if backwards else half).alias("exact"))
    folder = job_folder(spark, "vocabulary")
    shards = max(1, -(-vocabulary.count() // shard_words))
    # Stored, because range bounds are sampled anew each time.
    keyed.repartitionByRange(shards, "key").withColumn("shard", F.spark_partition_id()).write.parquet(folder)
    placed = spark.read.parquet(folder)
    # One string per shard, in order: Python and Spark both compare by code point.
    firsts = sorted((r["first"], r["shard"]) for r in placed.groupBy("shard").agg(F.min("key").alias("first")).collect())
    bounds, numbers = [f for f, _ in firsts], [s for _, s in firsts]

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from bisect import bisect_right
        for frame in frames:
            begun = [k[:e] for k, e in zip(frame["key"], frame["exact"])]
            spans = [numbers[max(bisect_right(bounds, b) - 1, 0):bisect_right(bounds, b + "\U0010ffff")] for b in begun]
            yield frame[["key", "exact"]].assign(shard=spans).explode("shard").astype({"shard": "int32"})

    visits = placed.select("key", "exact").mapInPandas(visit, "key string, exact int, shard int")
    return placed.groupBy("shard").cogroup(visits.groupBy("shard")).applyInPandas(
        _search(backwards), "word string, n_near long, form_n long, form string")


def follow(forms: DataFrame) -> DataFrame:
    """The last word (``root``) that each ``word`` leads to by way of its ``form``; forms must not lead in circles.

    Every round doubles the distance covered, so few are needed.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("via"), F.col("root").alias("further"))
        joined = roots.join(ahead, F.col("root") == F.col("via"), "left").checkpoint()
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further IS NOT NULL").isEmpty():
            return roots


def variants(vocabulary: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """One row per word of ``vocabulary`` (``word``, ``n``): ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other; ``n_near`` counts a word's near words.  ``form`` is the most
    frequent of them (of equal ones the first in code-point order), if it
    is at least twice as frequent as the word.  ``root`` is where forms lead in the
    end, the word itself if it has no form.

    Words need at least two letters; shorter, empty and null ones are left out.
    Repeated words are added up.  Other columns are not returned.
    """
    spark = vocabulary.sparkSession
    session_checkpoint_dir(spark)
    folder = job_folder(spark, "words")
    (vocabulary.where(F.char_length("word") >= 2).groupBy("word").agg(F.sum("n").cast("long").alias("n")).write.parquet(folder))
    words = spark.read.parquet(folder)
    found = _one_way(words, False, shard_words).unionByName(_one_way(words, True, shard_words))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("top"))
    frequent = -F.col("top.col1") >= 2 * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("top.form")).alias("form"),
        F.when(frequent, -F.col("top.col1")).alias("form_n")).checkpoint()
    roots = follow(joined.where("form IS NOT NULL"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
