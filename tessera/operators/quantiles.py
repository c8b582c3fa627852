"""Exact quantiles of columns of any size.

Equal values are counted first.  The counts are dealt out by ranges of values, and
the number of rows in each range tells which ranges hold the wanted ranks; only
those are sorted.  No task sees more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import session_checkpoint_dir


def exact_quantiles(values: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Interpolated quantiles of ``x`` for each ``name``; rows without a value do not count.

    Returns ``name``, ``probability`` and ``quantile``.  NaN is above all other numbers.
    """
    counts = values.where("x IS NOT NULL").groupBy("name", "x").agg(F.count(F.lit(1)).alias("n"))
    # Range borders are sampled anew each time, so the dealt rows are stored.
    session_checkpoint_dir(values.sparkSession)
    dealt = counts.repartitionByRange("name", "x").withColumn("part", F.spark_partition_id()).checkpoint()

    column = Window.partitionBy("name")
    before = F.sum("n").over(column.orderBy("part")) - F.col("n")
    parts = dealt.groupBy("name", "part").agg(F.sum("n").alias("n"))
    parts = parts.select("name", "part", "n", before.alias("before"), F.sum("n").over(column).alias("total"))
    place = F.col("probability") * (F.col("total") - 1)
    # At most two ranks per name and probability.
    ranks = (parts.withColumn("probability", F.explode(F.array(*map(F.lit, probabilities)))).withColumn("place", place)
             .withColumn("rank", F.explode(F.array_distinct(F.array(F.floor("place"), F.ceil("place")))))
             .where("rank >= before AND rank < before + n")
             .select("name", "part", "probability", "place", (F.col("rank") - F.col("before")).alias("rank")))

    searched = dealt.join(F.broadcast(ranks.select("name", "part").distinct()), ["name", "part"], "left_semi")
    upto = F.sum("n").over(Window.partitionBy("name", "part").orderBy("x"))
    found = (searched.withColumn("upto", upto).join(F.broadcast(ranks), ["name", "part"])
             .where("rank < upto AND rank >= upto - n"))
    low, high, share = F.min("x"), F.max("x"), F.first("place") - F.floor(F.first("place"))
    return found.groupBy("name", "probability").agg(
        F.when(low == high, low).otherwise((1 - share) * low + share * high).alias("quantile"))
