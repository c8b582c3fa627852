"""Corpus jobs: each applies one operator to the whole ``documents`` table under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (byte_bpe, decontamination, language_id, license_scan, line_dedup, quality_rules, simhash,
                         substring_dedup, token_store, toxicity)
from tessera.session import job_folder
from tessera.sources.tables import read_table

# Fixed by the vocabulary files: the id that ends a document in stored token files.
END_ID = 2


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def _tokenizer(file: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def _sha256(text: str):
    return F.sha2(F.col(text), 256)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded bytes per document."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers)
    ids = byte_bpe.encode(_documents(spark, root), ranks, carry=["doc_id"])
    return byte_bpe.decode(ids, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and give each document's place and checksum."""
    folder = job_folder(spark, "tokens")
    token_store.write_tokens(_documents(spark, root), _tokenizer("byte_bpe_50k.json", tokenizers), folder, END_ID)
    return token_store.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before, lines dropped and a digest of the remaining text per document."""
    kept = line_dedup.dedup_lines(_documents(spark, root))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document shares with evaluation items, and the verdict."""
    found = decontamination.find_items(_documents(spark, root), read_table(spark, root, "benchmark"), carry=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(_documents(spark, root))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def judged_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures, each document's own verdict, and the verdict with its host's record."""
    judged = quality_rules.judge(read_table(spark, root, "documents"), carry=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_rate")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words before, words removed and a digest of the kept words per document."""
    kept = substring_dedup.dedup_substrings(_documents(spark, root), carry=["doc_id"])
    return kept.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def _remainder(n: int):
    """Remainder of the checksum of the id's digits, which splits documents for training and testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four fifths of the ids."""
    docs = _documents(spark, root)
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(_remainder(5) != 0)
    # A bounded number of ids, so only the texts of the sample leave the scan.
    model = toxicity.train(docs.join(F.broadcast(toxicity.sample_labels(labels)), "doc_id"))
    return toxicity.score(docs, model, carry=["doc_id"]).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from the known languages of two thirds of the ids."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    models = language_id.train(docs.where(_remainder(3) != 1))
    return language_id.identify(docs, models, carry=["doc_id"]).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of each document, with a sorted list of the licences they name."""
    found = license_scan.scan_licenses(_documents(spark, root), carry=["doc_id"])
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
