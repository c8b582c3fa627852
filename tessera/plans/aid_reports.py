"""Profiles of the aid message stream: city columns and need totals.

Every report is a single grouped aggregate with map-side combining, so the
hot city/need groups are pre-aggregated inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def aid_city_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-null count, distinct count and greatest value of ``city``."""
    msgs = read_table(spark, root, "aid_messages")
    return msgs.agg(F.count("city").alias("non_null"), F.count_distinct("city").alias("distinct_values"),
                    F.max("city").alias("max_value"))


def aid_city_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per non-null city, largest first."""
    msgs = read_table(spark, root, "aid_messages").where(F.col("city").isNotNull())
    return (msgs.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), "city"))


def aid_first_seen_cities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cities in order of their first message (published_at, id)."""
    msgs = read_table(spark, root, "aid_messages").where(F.col("city").isNotNull())
    first = msgs.groupBy("city").agg(F.min(F.struct("published_at", "message_id")).alias("_f"))
    w = Window.orderBy("_f.published_at", "_f.message_id")
    return first.select("city", F.row_number().over(w).cast("bigint").alias("position"),
                        F.col("_f.published_at").alias("first_published_at"),
                        F.col("_f.message_id").alias("first_message_id"))


def need_group_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per necessity: urgency sum, auto-generated count, and their total."""
    msgs = read_table(spark, root, "aid_messages")
    g = msgs.groupBy("necessity").agg(
        F.coalesce(F.sum("urgency"), F.lit(0)).cast("bigint").alias("urgency_sum"),
        F.count_if(F.col("is_auto_generated")).cast("bigint").alias("auto_sum"))
    return g.withColumn("total", F.col("urgency_sum") + F.col("auto_sum"))
