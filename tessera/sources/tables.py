"""Parquet table access and size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Column pruning and filter pushdown reach the scan because callers select
    and filter on the returned DataFrame lazily.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet file or folder ``path`` as a stream of rows.

    A stream takes a plain path for a folder; a pattern, here one that matches
    the path alone, may lead to either.
    """
    path = path.rstrip("/")
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def row_bound(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Runs ``limit(max_rows + 1).count()``, which stops reading as soon as the
    bound is exceeded, so the check costs little even on a huge input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven below ``max_rows``.

    Beyond the bound the frame is returned unchanged, so the join falls back
    to a shuffled (sort-merge or shuffled-hash) join planned by Spark.
    """
    return F.broadcast(df) if row_bound(df, max_rows) else df
