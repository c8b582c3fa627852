"""Order-topic jobs: the two-stage filter chain and order price reports.

The chain stages are plain column expressions, so the same functions serve a
batch DataFrame and a streaming one (see :mod:`tessera.streaming.orders`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles
from tessera.sources.tables import read_table

ORDER_COLUMNS = ("record_offset", "order_id", "product", "quantity", "price", "ts_seconds")


def mark_processed(orders: DataFrame, min_quantity: int = 2) -> DataFrame:
    """Stage one: keep ``quantity > min_quantity`` and set ``status``."""
    return (orders.select(*ORDER_COLUMNS).where(F.col("quantity") > min_quantity)
            .withColumn("status", F.lit("processed")))


def order_time(ts: str = "ts_seconds", unit: str = "seconds"):
    """Epoch time as UTC ``yyyy-MM-dd HH:mm:ss``, fraction dropped."""
    secs = F.col(ts) / 1000 if unit == "milliseconds" else F.col(ts)
    return F.date_format(F.timestamp_seconds(F.floor(secs)), "yyyy-MM-dd HH:mm:ss")


def keep_expensive(processed: DataFrame, min_price: float = 100, unit: str = "seconds") -> DataFrame:
    """Stage two: keep ``price > min_price`` and format the order time."""
    return (processed.where(F.col("price") > F.lit(min_price))
            .select("record_offset", "order_id", "product", "quantity", "price", "status",
                    order_time("ts_seconds", unit).alias("order_time")))


def processed_orders(spark: SparkSession, root: str, min_quantity: int = 2) -> DataFrame:
    return mark_processed(read_table(spark, root, "shop_orders"), min_quantity)


def final_orders(spark: SparkSession, root: str, min_quantity: int = 2, min_price: float = 100,
                 unit: str = "seconds") -> DataFrame:
    return keep_expensive(processed_orders(spark, root, min_quantity), min_price, unit)


def product_mean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per product, ranked highest first (ties by product).

    The ranking window runs over the per-product aggregate only.
    """
    means = read_table(spark, root, "shop_orders").groupBy("product").agg(F.avg("price").alias("mean_price"))
    w = Window.orderBy(F.col("mean_price").desc(), F.col("product").asc())
    return means.withColumn("position", F.row_number().over(w).cast("int"))


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles, one row per column.

    A column without values has a count of 0 and nulls.
    """
    # One null for each column gives a row to those without values.
    names = df.sparkSession.createDataFrame([(c, None) for c in columns], "name string, x double")
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("double").alias("x")) for c in columns])))
    stats = values.unionByName(names).groupBy("name").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"), F.min("x").alias("min"),
        F.max("x").alias("max"))
    quartiles = exact_quantiles(values, list(QUARTILES.values())).groupBy("name").agg(
        *[F.max(F.when(F.col("probability") == q, F.col("quantile"))).alias(label) for label, q in QUARTILES.items()])
    return stats.join(quartiles, "name", "left").select(
        F.col("name").alias("column"), "count", "mean", "stddev", "min", *QUARTILES, "max")


def order_price_describe(spark: SparkSession, root: str) -> DataFrame:
    return describe_columns(read_table(spark, root, "shop_orders"), ["price", "quantity"])


def top_priced_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most expensive order messages (ties by record_offset).

    ``orderBy().limit()`` plans as a per-partition top-n followed by one
    merge of ``n`` rows per partition.
    """
    top = (read_table(spark, root, "shop_orders")
           .select("record_offset", "order_id", "product", "price")
           .orderBy(F.col("price").desc(), F.col("record_offset").asc()).limit(n))
    w = Window.orderBy(F.col("price").desc(), F.col("record_offset").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "record_offset", "order_id", "product", "price")
