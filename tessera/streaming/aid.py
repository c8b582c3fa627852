"""Streaming aid matching with retries and dead-lettering.

Spark's streaming state removes redelivered messages (same ``message_id`` within the
watermark delay).  Each micro-batch then settles the windows that are over, all keys
at once, with the joins of the batch jobs (:func:`tessera.plans.aid.settle`): records
are matched, dead-lettered after their last attempt, or wait for the next batch with
the attempts that they have left.  So the work of a batch is a few joins over its
messages and those still waiting, however many keys and windows they fall in.

Waiting records are stored beside the checkpoint, under the number of the batch that
left them.  Matches, failures and notifications (JSON messages) are stored in the same
way, so a batch that runs again after a stop starts from the same records and replaces
its output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.aid import (KEY, format_failures, format_matches, format_notifications, match_records, prepare_records,
                               settle, window_index)
from tessera.session import materialise
from tessera.sources.tables import stream_table

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("published_at", T.TimestampType()),
    T.StructField("side", T.StringType()), T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("contact", T.StringType()), T.StructField("necessity", T.StringType()),
    T.StructField("specific_need", T.StringType()), T.StructField("urgency", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("location", T.StructType([T.StructField("latitude", T.DoubleType()),
                                            T.StructField("longitude", T.DoubleType())])),
    T.StructField("date", T.StringType()), T.StructField("retry_count", T.IntegerType()),
    T.StructField("is_auto_generated", T.BooleanType())])

SIDES = ("affected", "volunteer")
COLUMNS = ("message_id", "published_at", "side", "id", "name", *KEY, "urgency", "location", "retry_count", "is_auto_generated")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def last_closed(messages: DataFrame, delay: str) -> int | None:
    """The last window that is over once ``messages`` have arrived; None without any."""
    watermark = messages.agg((F.max("published_at") - F.expr(f"interval {delay}")).alias("watermark"))
    return watermark.select(window_index("watermark") - 1).first()[0]


def settle_closed(records: DataFrame, closed: int) -> DataFrame:
    """The records when window ``closed`` is over: ``known`` tells whether their fate is.

    The others wait on.  One that has entered a closed window enters the next one, where its remaining attempts begin.
    """
    over = F.col("w") <= closed
    fate = settle(records.where(over)).unionByName(records.where(~over), allowMissingColumns=True)
    return fate.withColumn("known", F.col("m").isNotNull() | (F.col("expiry") <= closed)).withColumn(
        "w", F.when(F.col("known"), F.col("w")).otherwise(F.greatest("w", F.lit(closed + 1))))


def run_match_stream(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str,
                     delay: str = "10 minutes") -> None:
    """Run the matcher until the available input is consumed, appending to
    ``out_dir``/matches, /failures and /notifications (JSON messages)."""

    def sink(batch: DataFrame, number: int) -> None:
        # Stored, because reading the batch again would go through the streaming state again.
        arrived = materialise(prepare_records(batch))
        records = arrived.where(F.col("side").isin(*SIDES)).drop("published_at", "retry_count")
        closed = last_closed(arrived, delay)
        if number:
            before = spark.read.parquet(f"{checkpoint}/closed/batch={number - 1}").first()[0]
            closed = max((w for w in (before, closed) if w is not None), default=None)
            records = records.unionByName(spark.read.schema(records.schema).parquet(f"{checkpoint}/waiting/batch={number - 1}"))
        fate = materialise(settle_closed(records, -1 if closed is None else closed))
        pairs = match_records(fate.where(F.col("m").isNotNull()))
        path = f"batch={number}"
        format_matches(pairs).write.mode("overwrite").parquet(f"{out_dir}/matches/{path}")
        format_failures(fate.where(F.col("known") & F.col("m").isNull())).write.mode("overwrite").parquet(f"{out_dir}/failures/{path}")
        notes = format_notifications(pairs)
        notes.select(F.to_json(F.struct(*notes.columns)).alias("value")).write.mode("overwrite").text(
            f"{out_dir}/notifications/{path}")
        fate.where(~F.col("known")).drop("m", "known").write.mode("overwrite").parquet(f"{checkpoint}/waiting/{path}")
        spark.createDataFrame([(closed,)], "w long").coalesce(1).write.mode("overwrite").parquet(f"{checkpoint}/closed/{path}")

    once = stream.select(*COLUMNS).withWatermark("published_at", delay).dropDuplicatesWithinWatermark(["message_id"])
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        q = (once.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    q.awaitTermination()


def message_stream(spark: SparkSession, path: str) -> DataFrame:
    """Aid messages arriving in the Parquet file or folder ``path``."""
    return stream_table(spark, path, MESSAGE_SCHEMA)
