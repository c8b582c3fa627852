"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import session_checkpoint_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Per node ``u``, its neighbours ``v`` and the smallest of them and itself as ``m``.

    The minimum is combined inside each task before the shuffle, and the join
    back can be split, so a node with very many links is no bottleneck.
    """
    smallest = links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return links.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node of their component.

    ``links`` has two columns of one ordered type.  Returns (node, root); the
    smallest nodes themselves and nodes without links to others are absent.  Alternates two steps until nothing
    changes: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows.  Each round is checkpointed.
    """
    session_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        size = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1000003)).first()
        if size == before or size[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = size
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        edges = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(small.select("u", F.col("m").alias("v"))).where("u != v").distinct().checkpoint())
