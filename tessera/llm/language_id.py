"""Language identification by character language models.

One interpolated Kneser-Ney model per language is learned from labelled texts.
It sees a word as its characters between white space and predicts each from the
three before it.  A model is kept as sorted arrays of n-grams, 16 bits a
character, with the probabilities beside them.  A text gets the language whose
model has the lowest cross-entropy per character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from tessera.llm.words import TEXT, Words, annotate, find_words, separators, slices
from tessera.session import session_checkpoint_dir

ORDER = 4
UNKNOWN = "und"
GAPS = separators(bytes(c for c in range(128) if not chr(c).isalpha()))
SLICE = 2 << 20
#: N-grams of each order that a language's model stores at most, which bounds its memory.
#: The probability of rarer ones goes to the next lower order.
MOST_GRAMS = 400_000
# Characters after which a text's language counts as certain as its entropies differ.
FULL_WEIGHT = 40


def _types(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram and word number of each predicted character, word number of each word)."""
    _, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    text = "   " + "".join(words.word(i).decode() + "   " for i in first.tolist())
    units = np.frombuffer(text.encode("utf-16-le"), "<u2").astype(np.uint64)
    grams = np.zeros(max(0, len(units) - ORDER + 1), np.uint64)
    for j in range(ORDER):
        grams = grams << np.uint64(16) | units[j:j + len(grams)]
    last, before = units[ORDER - 1:], units[ORDER - 2:-1]
    predicted = ~((last == 32) & (before == 32))
    word = np.cumsum((before == 32) & (last != 32)) - 1
    return grams[predicted], word[predicted], which


def _sum(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, counts, len(keys)).astype(np.int64)


def count_grams(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """Counts (lang, gram, n) of all n-grams of the highest order over all rows with a language."""
    rows = labelled.where(F.col(f"`{lang}`").isNotNull()).select(
        F.col(f"`{lang}`").cast("string").alias("lang"), F.lower(F.col(f"`{text}`").cast("string")).alias(TEXT))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for name, (grams, n) in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                                                  pa.array(n)], names=["lang", "gram", "n"])
            sums.clear()

        for batch in batches:
            for name in batch.column(0).unique().to_pylist():
                for part in slices(batch.filter(pc.equal(batch.column(0), name)), TEXT, SLICE):
                    grams, word, which = _types(find_words(part.column(1).fill_null(""), GAPS))
                    old = sums.get(name, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
                    sums[name] = _sum(np.r_[old[0], grams], np.r_[old[1], np.bincount(which, minlength=1)[word] if len(word) else word])
            if sum(len(g) for g, _ in sums.values()) > 2_000_000:
                yield from flush()
        yield from flush()

    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class CharacterModel:
    """Per order from 1 up: sorted n-grams with their discounted probability, sorted
    contexts with the weight of the next lower order."""

    grams: list[np.ndarray]
    direct: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    floor: float

    @classmethod
    def fit(cls, orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, float]], characters: int) -> "CharacterModel":
        """From the stored n-grams of each order, their counts, the totals of their contexts over all n-grams, and the discount."""
        model = cls([], [], [], [], 1 / (characters + 1))
        for grams, counts, totals, discount in orders:
            order = np.argsort(grams)
            grams, counts, totals = grams[order], counts[order], totals[order]
            contexts, first, place = np.unique(grams >> np.uint64(16), return_index=True, return_inverse=True)
            model.grams.append(grams)
            model.direct.append((counts - discount) / totals)
            model.contexts.append(contexts)
            # The lower order gets what is discounted and what belongs to n-grams that are not stored.
            rest = totals[first] - np.bincount(place, counts, len(contexts)) + discount * np.bincount(place, minlength=len(contexts))
            model.weights.append(rest / totals[first])
        return model

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        p = np.full(len(grams), self.floor)
        for n in range(1, ORDER + 1):
            own = grams & np.uint64((1 << 16 * n) - 1)
            p = _look_up(self.grams[n - 1], self.direct[n - 1], own, 0.0) + p * _look_up(
                self.contexts[n - 1], self.weights[n - 1], own >> np.uint64(16), 1.0)
        return np.log(p)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), other)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], other)


def _all_orders(counts: DataFrame) -> DataFrame:
    """Counts (size, lang, gram, n) of the n-grams of every order.

    Lower orders count in how many contexts an n-gram occurs, not how often.
    """
    out = order = counts.select(F.lit(ORDER).alias("size"), "lang", "gram", "n")
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1))
        order = order.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n")).select(
            F.lit(size).alias("size"), "lang", "gram", "n")
        out = out.union(order)
    return out


def _fit_models(counts: DataFrame) -> dict[str, CharacterModel]:
    grams = _all_orders(counts).checkpoint()
    # Eight levels for each doubling of a count.
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = grams.groupBy("size", "lang", level.alias("level")).agg(
        F.count("*").alias("types"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
    discounts, least, types = {}, [], {}
    for key in sorted({(r["size"], r.lang) for r in levels}):
        own = sorted((r for r in levels if (r["size"], r.lang) == key), key=lambda r: -r.level)
        once, twice = sum(r.once for r in own), sum(r.twice for r in own)
        discounts[key] = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
        types[key] = sum(r.types for r in own)
        upto = np.cumsum([r.types for r in own])
        stored = int(np.searchsorted(upto, MOST_GRAMS, "right"))
        least.append((*key, own[stored - 1].level if stored else own[0].level + 1))
    if not least:
        return {}
    limits = grams.sparkSession.createDataFrame(least, "size int, lang string, least int")
    stored = F.when(level >= F.col("least"), F.struct("gram", "n"))
    table = (grams.join(F.broadcast(limits), ["size", "lang"])
             .groupBy("size", "lang", F.shiftrightunsigned("gram", 16).alias("context"))
             .agg(F.sum("n").alias("total"), F.collect_list(stored).alias("stored"))
             .select("size", "lang", "total", F.explode("stored").alias("g")).select("size", "lang", "g.gram", "g.n", "total").toArrow())
    models = {}
    for name in sorted({lang for _, lang in types}):
        mine, orders = table.filter(pc.equal(table.column("lang"), name)), []
        for size in range(1, ORDER + 1):
            part = mine.filter(pc.equal(mine.column("size"), size))
            gram, n, total = (part.column(c).to_numpy() for c in ("gram", "n", "total"))
            orders.append((gram.view(np.uint64), n, total, discounts[size, name]))
        models[name] = CharacterModel.fit(orders, types[1, name])
    return models


def _entropies(counts: DataFrame, models: dict[str, CharacterModel]) -> dict[str, dict[str, float]]:
    """Cross-entropy per character of each model on the texts of each language."""
    shared = counts.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, grams, n = batch.column(0), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy()
            for name, model in shared.value.items():
                loss = pa.array(-n * model.log_probability(grams))
                yield pa.RecordBatch.from_arrays([langs, pa.array([name] * len(n), pa.string()), loss, batch.column(2)],
                                                 names=["lang", "model", "loss", "n"])

    rows = counts.select("lang", "gram", "n").mapInArrow(measure, "lang string, model string, loss double, n long")
    out: dict[str, dict[str, float]] = {name: {} for name in models}
    for r in rows.groupBy("lang", "model").agg((F.sum("loss") / F.sum("n")).alias("entropy")).collect():
        out[r.model][r.lang] = r.entropy
    return out


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[CharacterModel, float]]:
    """A model for each language, with the highest cross-entropy at which it accepts a text.

    The limit lies halfway between the model's entropy on its own language's
    texts and on those of the nearest other language.
    """
    session_checkpoint_dir(labelled.sparkSession)
    counts = count_grams(labelled, text, lang).checkpoint()
    models = _fit_models(counts)
    out = {}
    for name, entropy in _entropies(counts, models).items():
        own = entropy.pop(name)
        out[name] = models[name], (own + min(entropy.values(), default=3 * own)) / 2
    return out


def identify(docs: DataFrame, models: dict[str, tuple[CharacterModel, float]], text: str = "text",
             carry: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    ``lang_pred`` is ``und`` with score 0 for texts without a letter and when
    there are no models.  ``accepted`` is false if the text fits even the chosen
    model badly, as text in a language without a model does.
    """
    names = list(models)
    shared = docs.sparkSession.sparkContext.broadcast([models[n] for n in names])

    def prepare() -> Callable[[pa.Array], list[pa.Array]]:
        fitted = shared.value
        limits = np.array([limit for _, limit in fitted])

        def work(texts: pa.Array) -> list[pa.Array]:
            words = find_words(pc.utf8_lower(texts), GAPS)
            filled = np.diff(words.bounds) > 0
            unsure = np.flatnonzero(filled)
            ascii_letter = pc.match_substring_regex(texts, "[A-Za-z]").to_numpy(zero_copy_only=False)
            for i in unsure[~ascii_letter[unsure]].tolist():
                filled[i] = any(map(str.isalpha, texts[i].as_py()))
            best, score, good = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts), bool)
            if names and len(words.start):
                grams, word, which = _types(words)
                grams, place = np.unique(grams, return_inverse=True)
                sums = np.zeros((len(names), len(texts)))
                ends = words.bounds
                length = np.r_[0, np.cumsum(np.bincount(word)[which])]
                length = np.maximum(1, length[ends[1:]] - length[ends[:-1]])
                for k, (model, _) in enumerate(fitted):
                    total = np.r_[0.0, np.cumsum(np.bincount(word, model.log_probability(grams)[place])[which])]
                    sums[k] = (total[ends[:-1]] - total[ends[1:]]) / length
                best = sums.argmin(0)
                low = sums.min(0)
                score = 1 / np.exp((low - sums) * np.minimum(length, FULL_WEIGHT)).sum(0)
                good = low <= limits[best]
            known = filled & bool(names)
            return [pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                    pa.array(np.where(known, score, 0.0)), pa.array(known & good)]

        return work

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())]
    return annotate(docs, text, fields, prepare, carry, SLICE)
