"""Relational reports over the order, customer, part and supplier tables,
plus word counts over the document collection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Token separator: any run of characters that are not letters, digits or
# underscore, in any script.
NON_WORD = r"[^\p{L}\p{N}_]+"


def returned_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Returned orders (status 'F') with customer and every payment line."""
    orders = read_table(spark, root, "orders").where(F.col("o_orderstatus") == "F")
    lines = read_table(spark, root, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_returnflag", "l_linestatus", "l_extendedprice")
    customers = read_table(spark, root, "customer").select("c_custkey", "c_name")
    joined = (orders.join(lines, orders["o_orderkey"] == lines["l_orderkey"], "left")
              .join(customers, orders["o_custkey"] == customers["c_custkey"], "left"))
    return joined.select(
        F.col("o_orderkey").alias("order_id"), F.col("c_custkey").alias("customer_id"),
        F.col("c_name").alias("customer_name"), F.col("o_orderdate").alias("order_date"),
        F.col("o_orderstatus").alias("status"), F.col("l_linenumber").alias("payment_line"),
        F.col("l_returnflag").alias("payment_method"), F.col("l_linestatus").alias("payment_status"),
        F.col("l_extendedprice").alias("amount"))


def payment_method_status(spark: SparkSession, root: str) -> DataFrame:
    """Successful ('F') and failed ('O') payments per method; absent is 0."""
    lines = read_table(spark, root, "lineitem")
    return lines.groupBy(F.col("l_returnflag").alias("payment_method")).agg(
        F.count_if(F.col("l_linestatus") == "F").alias("successful"),
        F.count_if(F.col("l_linestatus") == "O").alias("failed"))


def bridge_counts(spark: SparkSession, root: str, above: int = 5) -> DataFrame:
    """Parts linked to more than ``above`` distinct existing suppliers."""
    lines = read_table(spark, root, "lineitem").select("l_partkey", "l_suppkey")
    suppliers = read_table(spark, root, "supplier").select(F.col("s_suppkey").alias("l_suppkey"))
    linked = lines.join(suppliers, "l_suppkey", "left_semi").distinct()
    partners = linked.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("partners")).where(F.col("partners") > above)
    parts = read_table(spark, root, "part").select("p_partkey", "p_name")
    return parts.join(partners, parts["p_partkey"] == partners["l_partkey"]).select("p_partkey", "p_name", "partners")


def break_even_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Rentals needed to cover the cost: ceil(cost / rate), null for rate 0."""
    part = read_table(spark, root, "part")
    return part.select("p_partkey", F.ceil(F.try_divide(F.col("p_retailprice"), F.col("p_size")))
                       .cast("bigint").alias("break_even"))


def english_stop_words() -> list[str]:
    """Spark ML's default English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords("english")


def word_counts(texts: DataFrame, text_col: str, stop_words: Iterable[str],
                distinct_only: bool = False) -> DataFrame:
    """Word occurrences after lower-casing and dropping stop words.

    Tokens are counted with a partial hash aggregate, so frequent words are
    combined inside each task before the shuffle.
    """
    words = (texts.select(F.explode(F.split(F.lower(F.col(text_col)), NON_WORD)).alias("word"))
             .where((F.col("word") != "") & ~F.col("word").isin(list(stop_words))))
    if distinct_only:
        return words.distinct().withColumn("count", F.lit(1).cast("bigint"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_frequency(spark: SparkSession, root: str, stop_words: Iterable[str] | None = None,
                   distinct_only: bool = False) -> DataFrame:
    docs = read_table(spark, root, "documents")
    stops = english_stop_words() if stop_words is None else stop_words
    return word_counts(docs, "text", stops, distinct_only)
