"""Toxicity by a weighted grammar over clauses.

Words fall into classes: insults, threats, targets, negations and verbs of
speech.  Small transducers read a clause word by word; each notes one thing
about the insults and threats that follow: that they are negated, reported, or
aimed at somebody.  Their composition gives every matched phrase one outcome and
the weight of its word, and a text's score is a logistic function of the weights
summed per outcome.  Further insults, as words and as stems of inflected words,
and all weights are learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from tessera.llm.words import Words, annotate, find_words, separators
from tessera.session import session_checkpoint_dir

INSULT, THREAT, TARGET, NEGATION, SPEECH = 1, 2, 3, 4, 5
#: Words of each class in English, German, French and Spanish.
LEXICON = {
    INSULT: "idiot moron stupid scum loser trash pathetic worthless dumm abschaum imbécile ordure estúpido basura",
    THREAT: "kill hurt destroy strangle töten umbringen tuer frapper matar golpear",
    TARGET: "you your he she they him her them du ihr sie tu vous ils tú usted ellos",
    NEGATION: "not no never nobody isn aren nicht kein nie pas jamais nunca jamás",
    SPEECH: "said says wrote called quoted sagte schrieb disait écrit dijo escribió",
}
GAPS = separators(bytes(c for c in range(128) if not chr(c).isalnum()))
CLAUSE_ENDS = separators(b".,;:!?\n()\"")
#: Labelled rows from which insults and weights are learned, about.
TRAINING_ROWS = 20_000
#: Lengths of learned stems in characters; which stems serve is learned from the labels.
STEMS = range(4, 9)
BUILT_IN_WEIGHT = 3.0
# Words after a negation that it still covers.
REACH = 3


@dataclass
class Transducer:
    """Reads word classes and reports a mark in force: set by one class, for some words or the rest of the clause.

    With ``both_ways`` the clause is read from its end too: the mark then also
    covers what stands before the word that sets it.
    """

    trigger: int
    reach: int | None = None
    both_ways: bool = False

    def read(self, classes: list[int]) -> list[bool]:
        marks, left = [], 0
        for word in classes:
            left = (self.reach or 1) if word == self.trigger else max(0, left - 1) if self.reach else left
            marks.append(left > 0)
        return marks

    def marks(self, classes: list[int]) -> list[bool]:
        forward = self.read(classes)
        return [a or b for a, b in zip(forward, self.read(classes[::-1])[::-1])] if self.both_ways else forward


#: Composed in this order; an outcome is the class and one bit for each transducer.
GRAMMAR = (Transducer(NEGATION, REACH + 1), Transducer(SPEECH), Transducer(TARGET, both_ways=True))
OUTCOMES = list(product((INSULT, THREAT), *((False, True) for _ in GRAMMAR)))


def read_clause(classes: list[int]) -> list[int]:
    """Numbers of the outcomes of a clause's insults and threats."""
    return [OUTCOMES.index((word, *marks)) for word, *marks in zip(classes, *(t.marks(classes) for t in GRAMMAR))
            if word in (INSULT, THREAT)]


def _outcomes(words: Words, lexicon: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], texts: int) -> np.ndarray:
    """Per text, the summed weights of each outcome, and of all outcomes per hundred words.

    ``lexicon`` has hashes in order, classes and weights of whole words (key 0)
    and of stems by their number of bytes; the longest match counts.
    """
    sums = np.zeros((texts, len(OUTCOMES) + 1))
    found, weight = np.zeros(len(words.start), np.int64), np.zeros(len(words.start))
    for size in sorted(lexicon, key=lambda n: n or 1 << 30):
        known, classes, weights = lexicon[size]
        longer = words.end - words.start > size
        hashes = words.hashes(np.where(longer, words.start + size, words.end) if size else None)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        match = (known[place] == hashes) & longer
        found[match], weight[match] = classes[place[match]], weights[place[match]]
    hits = np.flatnonzero((found == INSULT) | (found == THREAT))
    if not len(hits):
        return sums
    marks = np.r_[0, np.cumsum(CLAUSE_ENDS[words.data])]
    doc = np.searchsorted(words.bounds, np.arange(len(found)), "right") - 1
    clause = marks[words.start] + doc
    for c in np.unique(clause[hits]):
        a, b = np.searchsorted(clause, [c, c + 1])
        strong = weight[a:b][(found[a:b] == INSULT) | (found[a:b] == THREAT)]
        for outcome, value in zip(read_clause(found[a:b].tolist()), strong):
            sums[doc[a], outcome] += value
    sums[:, -1] = 100 * sums.sum(1) / np.maximum(1, np.diff(words.bounds))
    return np.log1p(sums)


@dataclass
class ToxicityModel:
    """Learned insults with their weights (stems end in ``*``) and the weights of outcomes."""

    insults: dict[str, float]
    bias: float = -3.0
    weights: np.ndarray = field(default_factory=lambda: np.array([1.0 if o[1] or o[2] else 3.0 for o in OUTCOMES] + [0.0]))

    def lexicon(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        entries = {w: (INSULT, x) for w, x in self.insults.items()}
        entries |= {w: (c, entries.get(w, (0, BUILT_IN_WEIGHT))[1]) for c, text in LEXICON.items() for w in text.split()}
        by_size: dict[int, list[tuple[str, int, float]]] = {0: []}
        for word, (kind, weight) in entries.items():
            stem = word.removesuffix("*")
            by_size.setdefault(len(stem.encode()) if stem != word else 0, []).append((stem, kind, weight))
        out = {}
        for size, some in by_size.items():
            hashes = find_words(pa.array([" ".join(w for w, _, _ in some)]), GAPS, fold=True).hashes()
            order = np.argsort(hashes)
            out[size] = hashes[order], np.array([k for _, k, _ in some])[order], np.array([x for *_, x in some])[order]
        return out


def _features(docs: DataFrame, model: ToxicityModel, text: str, name: str, carry: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model.lexicon())

    def prepare() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: [pa.array(list(_outcomes(find_words(texts, GAPS, fold=True), shared.value, len(texts))))]

    return annotate(docs, text, [StructField(name, ArrayType(DoubleType()))], prepare, carry)


def _stems(length: int) -> Column:
    """Column: the distinct beginnings of longer words in ``words``, marked with ``*``."""
    longer = F.filter("words", lambda word: F.length(word) > length)
    return F.array_distinct(F.transform(longer, lambda word: F.concat(F.substring(word, 1, length), F.lit("*"))))


def learn_insults(labelled: DataFrame, text: str, label: str, least_share: float = 0.05, ratio: float = 8.0) -> dict[str, float]:
    """The words and stems that mark toxic texts, with the logarithm of how much they do.

    At least ``least_share`` of the toxic texts have them, which bounds their
    number, and the share among the others is at least ``ratio`` times smaller.
    """
    every = labelled.agg(F.sum(label).alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    if not every.toxic or every.toxic == every.n:
        return {}
    words = F.array_distinct(F.split(F.lower(F.col(text)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    stems = [_stems(n) for n in STEMS]
    counts = (labelled.select(words.alias("words"), label).select(F.explode(F.concat("words", *stems)).alias("word"), label)
              .groupBy("word").agg(F.sum(label).alias("toxic"), F.count(F.lit(1)).alias("n")))
    odds = F.col("toxic") / every.toxic / ((F.col("n") - F.col("toxic") + 0.5) / (every.n - every.toxic))
    chosen = counts.where((F.col("word") != "") & (F.col("toxic") >= max(3, least_share * every.toxic)) & (odds >= ratio))
    return {r.word: r.weight for r in chosen.select("word", F.log(odds).alias("weight")).collect()}


def sample_labels(labels: DataFrame, id_col: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` of ``labels``, or all if there are fewer, chosen by a hash of the id before any text is read."""
    share = rows / max(rows, labels.count())
    return labels.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))


def fit_weights(x: np.ndarray, y: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Weights of a logistic function of the rows of ``x`` for the labels ``y``, with a pull towards ``prior``."""
    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ w).sum() - y @ (x @ w) + 0.25 * ((w - prior) ** 2).sum())

    w = prior.copy()
    for _ in range(100):
        p = np.exp(-np.logaddexp(0, -(x @ w)))
        gradient = x.T @ (p - y) + 0.5 * (w - prior)
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 0.5 * np.eye(len(w)), gradient)
        # Where the function is flat a whole Newton step leads far beyond the best weights, and never back.
        size, now = 1.0, loss(w)
        while size > 1e-9 and loss(w - size * step) > now - 1e-4 * size * (gradient @ step):
            size /= 2
        if size <= 1e-9:
            break
        w = w - size * step
        if np.abs(size * step).max() < 1e-10:
            break
    return w


def train(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from labelled texts, all of which are used: see :func:`sample_labels`.

    Rows without a text or label are left out.  Without examples of both labels
    the built-in words and weights are used.
    """
    session_checkpoint_dir(labelled.sparkSession)
    sample = labelled.select(F.col(text).cast("string").alias("text"), F.col(label).cast("int").alias("label")).dropna().checkpoint()
    model = ToxicityModel(learn_insults(sample, "text", "label"))
    data = _features(sample, model, "text", "outcomes", ["label"]).toArrow()
    y = data.column("label").to_numpy().astype(float)
    if not 0 < y.sum() < len(y):
        return model
    x = np.array(data.column("outcomes").to_pylist())
    w = fit_weights(np.c_[np.ones(len(x)), x], y, np.r_[model.bias, model.weights])
    model.bias, model.weights = float(w[0]), w[1:]
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic; an empty text gets the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast((model.lexicon(), model.bias, model.weights))

    def prepare() -> Callable[[pa.Array], list[pa.Array]]:
        lexicon, bias, weights = shared.value

        def work(texts: pa.Array) -> list[pa.Array]:
            outcomes = _outcomes(find_words(texts, GAPS, fold=True), lexicon, len(texts))
            return [pa.array(1 / (1 + np.exp(-(bias + outcomes @ weights))))]

        return work

    return annotate(docs, text, [StructField("score", DoubleType())], prepare, carry)
