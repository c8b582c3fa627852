"""Streaming order chain: orders -> processed topic -> final topic.

Each stage is its own streaming query with its own checkpoint, reading and
writing JSON messages, so either stage can stop and resume without loss or
duplicates (file sinks commit each micro-batch atomically through their
metadata log).  The stage logic is shared with the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.plans.orders import keep_expensive, mark_processed
from tessera.session import job_folder
from tessera.sources.tables import stream_table

ORDER_SCHEMA = T.StructType([
    T.StructField("record_offset", T.LongType()), T.StructField("order_id", T.IntegerType()),
    T.StructField("product", T.StringType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()), T.StructField("ts_seconds", T.DoubleType())])
PROCESSED_SCHEMA = T.StructType(ORDER_SCHEMA.fields + [T.StructField("status", T.StringType())])


def run_chain(spark: SparkSession, source: DataFrame, processed_dir: str, final_dir: str, checkpoints: str,
              min_quantity: int = 2, min_price: float = 100) -> None:
    """Run both stages until the available input is consumed."""
    s1 = (mark_processed(source, min_quantity).writeStream.format("json")
          .option("checkpointLocation", f"{checkpoints}/processed").trigger(availableNow=True)
          .start(processed_dir))
    s1.awaitTermination()
    processed = spark.readStream.schema(PROCESSED_SCHEMA).json(processed_dir)
    s2 = (keep_expensive(processed, min_price).writeStream.format("json")
          .option("checkpointLocation", f"{checkpoints}/final").trigger(availableNow=True)
          .start(final_dir))
    s2.awaitTermination()


def order_stream(spark: SparkSession, root: str, table: str = "shop_orders") -> DataFrame:
    """The order table read as a message stream with a declared schema."""
    return stream_table(spark, f"{root.rstrip('/')}/{table}.parquet", ORDER_SCHEMA)


def order_stream_chain(spark: SparkSession, root: str) -> DataFrame:
    """Run the chain over the order messages under ``root``; return the
    final topic's messages."""
    base = job_folder(spark, "order_stream_chain")
    run_chain(spark, order_stream(spark, root), f"{base}/processed", f"{base}/final", f"{base}/checkpoints")
    final_schema = T.StructType([f for f in PROCESSED_SCHEMA.fields if f.name != "ts_seconds"]
                                + [T.StructField("order_time", T.StringType())])
    return spark.read.schema(final_schema).json(f"{base}/final")
