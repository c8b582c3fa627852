"""Batch model inference: descriptions, level scores and text vectors.

Models are supplied by the caller as *factories*: picklable callables that
build the model.  Each Arrow-batched UDF calls its factory once per task (the
iterator form of ``pandas_udf``), then feeds it many rows at a time, so an
expensive model is loaded once per executor task rather than per row.

The stand-in models below are deterministic and need no external service;
they exercise the pipeline and say nothing about model quality.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOKEN = re.compile(r"[^\W_]+", re.UNICODE)
# Rows that a model gets at once; their texts and results are what a worker holds beside the batch.
MODEL_ROWS = 1000
# Tokens whose places an embedder remembers.
KNOWN_TOKENS = 50_000


class HashingEmbedder:
    """Signed feature hashing of lower-cased word tokens, L2-normalised."""

    def __init__(self, dim: int = 32, salt: str = "tessera"):
        self.dim = dim
        self.salt = salt.encode()
        self.known: dict[str, tuple[int, float]] = {}

    def _bucket(self, token: str) -> tuple[int, float]:
        if (place := self.known.get(token)) is None:
            if len(self.known) >= KNOWN_TOKENS:
                self.known.clear()
            place = self.known[token] = self._place(token)
        return place

    def _place(self, token: str) -> tuple[int, float]:
        h = hashlib.blake2b(token.encode(), digest_size=8, key=self.salt).digest()
        v = int.from_bytes(h, "little")
        return v % self.dim, 1.0 if (v >> 63) & 1 else -1.0

    def embed(self, texts: list[str | None]) -> list[list[float] | None]:
        out: list[list[float] | None] = []
        for text in texts:
            if text is None or not text.strip():
                out.append(None)
                continue
            sums = [0.0] * self.dim
            for tok in _TOKEN.findall(text.lower()):
                i, s = self._bucket(tok)
                sums[i] += s
            vec = np.array(sums)
            n = np.linalg.norm(vec)
            out.append((vec / n).tolist() if n > 0 else vec.tolist())
        return out


class ExtractiveSummarizer:
    """Stand-in writer: the words of the prompt body, at most ``max_words`` of them if given."""

    def __init__(self, max_words: int | None = None):
        self.max_words = max_words

    def generate(self, prompts: list[str | None]) -> list[str | None]:
        out = []
        for p in prompts:
            if p is None:
                out.append(None)
                continue
            body = p.split("\n", 1)[-1]
            words = body.split()
            out.append(" ".join(words[: self.max_words]) if words else None)
        return out


class LengthLevelScorer:
    """Stand-in scorer replying with JSON levels derived from text length.

    ``kind='experience'`` replies ``{"experience_level": n}``;
    ``kind='difficulty'`` replies ``{"level_min": a, "level_max": b}``.
    """

    def __init__(self, kind: str):
        self.kind = kind

    def generate(self, prompts: list[str | None]) -> list[str | None]:
        out = []
        for p in prompts:
            if p is None:
                out.append(None)
                continue
            n = len(p.split())
            if self.kind == "experience":
                out.append(json.dumps({"experience_level": n % 11}))
            else:
                lo = n % 7
                out.append(json.dumps({"level_min": lo, "level_max": min(10, lo + n % 5)}))
        return out


def _call(model: Callable[[list], list], values: list) -> list:
    """The model's results; if the batch fails, one value at a time, with null for those that fail."""
    try:
        return model(values)
    except Exception:
        return [None] if len(values) == 1 else [x for v in values for x in _call(model, [v])]


def row_slices(batches: Iterator[pd.Series], rows: int = MODEL_ROWS) -> Iterator[pd.Series]:
    """The batches in parts of at most ``rows`` rows, so that memory does not follow the size of a batch."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.iloc[first:first + rows]


def _embed_udf(factory: Callable[[], object], dim: int | None) -> Callable[[Column], Column]:
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for texts in row_slices(batches):
            vecs = _call(model.embed, [None if t is None else str(t) for t in texts.tolist()])
            if dim is not None:
                vecs = [v if v is not None and len(v) == dim else None for v in vecs]
            yield pd.Series(vecs, dtype=object)

    return run


def embed(df: DataFrame, text_col: str, factory: Callable[[], object], out_col: str = "embedding",
          dim: int | None = None) -> DataFrame:
    """Add a vector column from ``text_col``; null when embedding fails or
    (with ``dim``) returns a vector of another length."""
    return df.withColumn(out_col, _embed_udf(factory, dim)(F.col(text_col)))


def _generate_udf(factory: Callable[[], object]) -> Callable[[Column], Column]:
    @F.pandas_udf(T.StringType())
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for prompts in row_slices(batches):
            replies = _call(model.generate, [None if p is None else str(p) for p in prompts.tolist()])
            yield pd.Series(replies, dtype=object)

    return run


def generate(df: DataFrame, prompt: Column, factory: Callable[[], object], out_col: str) -> DataFrame:
    """Add the model's reply to ``prompt`` (null on failure)."""
    return df.withColumn(out_col, _generate_udf(factory)(prompt))


def course_prompt(fields: dict[str, Column]) -> Column:
    """Prompt text from labelled fields; a missing field reads 'N/A'."""
    parts = [F.concat(F.lit(f"{label}: "), F.coalesce(c.cast("string"), F.lit("N/A"))) for label, c in fields.items()]
    return F.concat(F.lit("Describe the course in one paragraph.\n"), F.concat_ws("\n", *parts))


EXPERIENCE_SCHEMA = "experience_level int"
DIFFICULTY_SCHEMA = "level_min int, level_max int"


def parse_experience(reply: Column) -> Column:
    """Integer 0-10 from a JSON reply; anything else is null.

    ``from_json`` with an int field nulls ``"7"`` and ``7.0``.
    """
    v = F.from_json(reply, EXPERIENCE_SCHEMA)["experience_level"]
    return F.when(v.between(0, 10), v)


def parse_difficulty(reply: Column) -> Column:
    """(level_min, level_max) with ``0 <= min <= max <= 10``; else null."""
    s = F.from_json(reply, DIFFICULTY_SCHEMA)
    ok = (s["level_min"].isNotNull() & s["level_max"].isNotNull() & (s["level_min"] >= 0)
          & (s["level_min"] <= s["level_max"]) & (s["level_max"] <= 10))
    return F.when(ok, s)
