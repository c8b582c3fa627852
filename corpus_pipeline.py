"""Prepares a document table for language-model training, stage by stage.

Every stage reads what the one before has kept, as Parquet, and decides on that
alone.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from tessera.session import job_folder
from tessera.sources.tables import read_table


ROW = "__row"


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The text and the ``needed`` columns, with all others in one, where no operator's result can replace them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*rest).alias(ROW), "text", *needed)


def _unpacked(docs: DataFrame, after: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the new texts and their character counts."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return after.select(*[new.get(c, F.col(f"{ROW}.`{c}`")).alias(c) for c in docs.columns])


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules for themselves and their hosts."""
    verdicts = quality_rules.judge(_packed(docs, "source"), carry=[ROW, "text"])
    return verdicts.where("kept").select(*[F.col("text" if c == "text" else f"{ROW}.`{c}`") for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat."""
    return _unpacked(docs, line_dedup.dedup_lines(_packed(docs, "doc_id"), carry=[ROW]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, since ids may be missing or
    shared.  It is stored, so that it stays the same whenever the rows are read.
    """
    folder = job_folder(spark, "numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    # Structs are ordered by their first field, then the next: rows without an id come last.
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "__row")
    later = (simhash.near_duplicates(numbered.select(key.alias("key"), "text"), "key")
             .where(F.col("key.__row") != F.col("component_id.__row")).select("key.__row"))
    return numbered.join(later, "__row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no more than a small part of their words with evaluation items, without that part."""
    found = decontamination.find_items(_packed(docs), read_table(spark, sf_dir, "benchmark"), carry=[ROW, "text"])
    clean = F.when(F.size("spans") > 0, decontamination.cut_spans()).otherwise(F.col("text"))
    return _unpacked(docs, found.where(~decontamination.is_contaminated()).withColumn("text", clean))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document, checked to decode to the document's text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode(docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256)), ranks, carry=["doc_id", "digest"])
    exact = F.sha2("decoded", 256) == F.col("digest")
    return byte_bpe.decode(coded, ranks).select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                                                exact.alias("exact"))


STAGES = [
    ("quality rules", drop_poor),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
