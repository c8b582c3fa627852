"""Document fingerprints by consistent weighted sampling of words.

A text is a set of words with their frequencies as weights.  Each of the
fingerprint's entries picks one word and a level of its weight, with random
numbers (two gamma, one uniform) that depend on the word and the entry alone.  So
two texts agree in an entry with a probability equal to their generalised Jaccard
similarity: shared weight over joint weight.

Everything is built from Spark's own functions.  The entries are minima over a
text's words, so they are combined inside each task before any shuffle.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\u000b\f\r"
ENTRIES = 32
# Bits of a word's hash behind each random number.
_BITS = 13


def word_weights(text: Column) -> Column:
    """Sorted 64-bit hashes of the words of a text, repeats included; without words, one hash of nothing."""
    trimmed = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(WHITE_SPACE))
    return F.sort_array(F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word)))


def _bits(code: Column, part: int) -> Column:
    """A number above 0 and below 2^13 from some bits of ``code``."""
    return F.shiftrightunsigned(code, part * _BITS).bitwiseAND(F.lit((1 << _BITS) - 1)) + 0.5


def _gamma(code: Column, part: int) -> Column:
    """A gamma variate of shape 2: the negative logarithm of a product of two uniform ones."""
    return F.lit(2 * _BITS * log(2)) - F.ln(_bits(code, part) * _bits(code, part + 1))


def _entry(word: Column, log_weight: Column, number: int) -> Column:
    """The value whose minimum over all words picks the sample: the logarithm of c / (y e^r).

    r and c are gamma variates, and y is the highest level of r's scale, shifted
    at random, that the weight reaches.  Words reach equal levels in texts where
    their weights are close, and the value depends on the level alone.
    """
    code = F.xxhash64(word.bitwiseXOR(F.lit(number)))
    r, c = _gamma(code, 0), _gamma(code, 2)
    shift = F.shiftrightunsigned(code, 4 * _BITS) * F.lit(2.0 ** (4 * _BITS - 64))
    return F.ln(c) - r * (F.floor(log_weight / r + shift) - shift + 1)


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text", entries: int = ENTRIES) -> DataFrame:
    """One row per distinct ``keys``, with ``entries`` numbers as ``samples array<double>``.

    Words are runs without ASCII white space, case and punctuation included.
    Equal texts have equal samples.  A null or empty text, or one of white space
    alone, counts as one empty word, so such texts are alike and unlike all others.
    Null keys are keys like any other; rows that share all keys are sampled
    as one text.  Other columns are not returned.
    """
    names = [F.col(f"`{k}`") for k in keys]
    hashed = docs.select(*names, word_weights(F.col(f"`{text}`")).alias("__words"))
    ends = F.filter(F.sequence(F.lit(0), F.size("__words") - 1),
                    lambda i: ~F.get("__words", i + 1).eqNullSafe(F.get("__words", i)))
    runs = hashed.select(*names, "__words", ends.alias("__ends"))
    weighted = F.transform("__ends", lambda end, i: F.struct(
        F.get("__words", end).alias("word"), F.ln(end - F.coalesce(F.get("__ends", i - 1), F.lit(-1))).alias("log_weight")))
    words = runs.select(*names, F.explode(weighted).alias("__w")).select(*names, "__w.word", "__w.log_weight")
    least = [F.min(_entry(F.col("word"), F.col("log_weight"), i)).alias(f"__s{i}") for i in range(entries)]
    return words.groupBy(*names).agg(*least).select(*names, F.array(*[f"__s{i}" for i in range(entries)]).alias("samples"))


def likeness(one: str | Column, other: str | Column) -> Column:
    """The share of equal entries: an estimate of the generalised Jaccard similarity."""
    same = F.zip_with(one, other, lambda a, b: (a == b).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.size(one)


def as_text(samples: str | Column) -> Column:
    """The fingerprint as text, eight hexadecimal digits per entry."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(F.shiftrightunsigned(F.xxhash64(x), 32))), 8, "0")), "")
