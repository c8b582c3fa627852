"""Aid requests and volunteers of one 30-second window, as a stream.

The stream forms of :func:`tessera.plans.aid.window_pairs` and
:func:`~tessera.plans.aid.window_unmatched` are one full outer join: requests meet
the volunteers of their key and window as soon as both have arrived, and whoever
is alone when the watermark passes the end of the window comes out without a
partner.  Only open windows are kept as state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.aid import KEY, WINDOW_SECONDS


def window_join(stream: DataFrame, delay: str = "10 minutes", seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Pairs and lone messages of ``stream``: ``window_start``, the ids of both sides (one null if alone) and the key.

    Redelivered messages count once.  Messages more than ``delay`` behind the latest one are dropped.
    """
    once = stream.withWatermark("published_at", delay).dropDuplicatesWithinWatermark(["message_id"])
    placed = once.select(F.window("published_at", f"{seconds} seconds").alias("window"), "side", "message_id", "id", *KEY)

    def side(name: str) -> DataFrame:
        return placed.where(F.col("side") == name).select(*[F.col(c).alias(f"{name}_{c}") for c in placed.columns if c != "side"])

    def either(column: str) -> Column:
        # Whoever is alone has its key on its own side; a null city is a value like any other.
        return F.when(F.col("affected_message_id").isNotNull(), F.col(f"affected_{column}")).otherwise(F.col(f"volunteer_{column}"))

    same = F.col("affected_window") == F.col("volunteer_window")
    for k in KEY:
        same &= F.col(f"affected_{k}").eqNullSafe(F.col(f"volunteer_{k}"))
    both = side("affected").join(side("volunteer"), same, "full_outer")
    return both.select(either("window")["start"].alias("window_start"), "affected_message_id", "volunteer_message_id",
                       "affected_id", "volunteer_id", *[either(k).alias(k) for k in KEY])


def split_joined(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs, and the lone messages of either side, in the columns of the batch forms."""
    request, volunteer = F.col("affected_message_id"), F.col("volunteer_message_id")
    pairs = joined.where(request.isNotNull() & volunteer.isNotNull())
    alone = joined.where(request.isNull() | volunteer.isNull()).select(
        F.coalesce(request, volunteer).alias("message_id"), "window_start",
        F.when(request.isNull(), "volunteer").otherwise("affected").alias("side"),
        F.coalesce("affected_id", "volunteer_id").alias("id"), *KEY)
    return pairs, alone


def run_window_stream(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str, delay: str = "10 minutes") -> None:
    """Consume the available messages, adding to ``out_dir``/pairs and ``out_dir``/unmatched.

    Each micro-batch has a folder of its own, so one that runs again after a stop replaces its rows.
    """

    def sink(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        for name, rows in zip(("pairs", "unmatched"), split_joined(batch)):
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={number}")
        batch.unpersist()

    q = (window_join(stream, delay).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
