"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``RADIUS`` bits are found by covering locality-sensitive
hashing: bit i gets a non-zero vector m(i) of three bits, and table v keeps the
bits with an odd product of m(i) and v.  The vectors of any two bits leave some
v orthogonal to both, so two fingerprints that differ in at most two bits agree
in the key of at least one of the seven tables.  A fingerprint that is alone in
all seven has no neighbour.

The others are linked without forming pairs: two fingerprints are within two
bits exactly if some 64-bit value lies within one bit of both.  At most 65
fingerprints lie within one bit of a value, so these groups have a fixed bound.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tessera.llm.components import connected_components
from tessera.llm.words import annotate
from tessera.session import session_checkpoint_dir

RADIUS = 2
SEED = 42


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """64-bit SimHash over all word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for first in range(0, n, 1 << 16):
        part = words[first:first + (1 << 16) + shingle_words - 1]
        runs = zip(*(part[j:] for j in range(shingle_words))) if n > 1 else [part]
        codes = np.array([digest(b" ".join(run), SEED) for run in runs], "<u8")
        ones += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "fingerprint",
                      carry: list[str] | None = None) -> DataFrame:
    """Add the fingerprint as a long (two's complement of the 64 bits)."""

    def prepare() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: [pa.array(np.array([fingerprint(x, shingle_words) for x in texts.to_pylist()],
                                                np.uint64).view(np.int64))]

    return annotate(docs, text, [StructField(name, LongType())], prepare, carry)


def covering_masks() -> list[int]:
    """The seven bit masks, as signed 64-bit numbers."""
    masks = []
    for v in range(1, 1 << (RADIUS + 1)):
        bits = sum(1 << i for i in range(64) if ((i % 7 + 1) & v).bit_count() % 2)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def fingerprint_links(fingerprints: DataFrame, name: str = "fingerprint") -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within two bits of each other."""
    fp = F.col("fp")
    values = fingerprints.select(F.col(name).alias("fp")).distinct()
    keys = values.select("fp", F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m)) for m in covering_masks()])).alias("table", "key"))
    shared = keys.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("table", "key")
    near = keys.join(shared, ["table", "key"], "left_semi").select("fp").distinct()
    flips = [fp] + [fp.bitwiseXOR(F.lit((1 << i) - (1 << 64) if i == 63 else 1 << i)) for i in range(64)]
    groups = (near.select("fp", F.explode(F.array(*flips)).alias("centre")).groupBy("centre")
              .agg(F.sort_array(F.collect_set("fp")).alias("fps")).where(F.size("fps") > 1))
    return groups.select(F.explode(F.slice("fps", 2, 64)).alias("a"), F.col("fps")[0].alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most two bits are linked; the
    component id is the smallest id that links reach.  Texts without words share
    fingerprint 0 and are linked like any others.  Null ids never become a
    component id unless no document of the component has an id.
    """
    session_checkpoint_dir(docs.sparkSession)
    marked = with_fingerprints(docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text}`").alias("__body")),
                               "__body", shingle_words, carry=[id_col]).checkpoint()
    copies = marked.groupBy("fingerprint").agg(F.min(id_col).alias("smallest"))
    roots = connected_components(fingerprint_links(copies))
    labelled = copies.join(roots, F.col("fingerprint") == F.col("node"), "left")
    root = F.coalesce("root", "fingerprint")
    smallest = labelled.groupBy(root.alias("root")).agg(F.min("smallest").alias("component_id"))
    class_of = (labelled.select("fingerprint", root.alias("root")).join(smallest, "root")
                .select("fingerprint", "component_id"))
    return marked.join(class_of, "fingerprint").select(id_col, "fingerprint", "component_id")
