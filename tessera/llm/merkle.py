"""Merkle manifest of a table: one digest for the whole, and a proof for every row.

Rows are leaves.  Each tree (such as one language) orders its leaves by id; as
long as several nodes remain, every eight neighbours become the digest of their
digests.  The trees' own digests are joined in the same way to the root, so a
row can be checked against the root with its siblings alone.

No tree is ever held whole.  Nodes are reduced in blocks of 512, three levels at
once; the few block digests are reduced likewise, up to the root.  On the way
back each block is cogrouped with the siblings of its own ancestors, which is all
that its rows need from outside: one call finishes the block's levels, joins the
two parts of each proof and folds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.keyed import assign_ids
from tessera.session import job_folder, session_checkpoint_dir
from tessera.sources.tables import maybe_broadcast

ARITY = 8
LEVELS = 3
BLOCK = ARITY ** LEVELS


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values, as lower-case hex.

    Each value is written as its length in UTF-8 bytes, a colon and its text; a
    null is ``-``.  So no two different rows are written alike.
    """
    parts = []
    for value in values:
        text = (F.col(f"`{value}`") if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest(nodes: str) -> str:
    return sha256(nodes.encode()).hexdigest()


def fold(leaf: str, before: list[str], after: list[str]) -> str:
    """The root that follows from a leaf and its siblings on both sides, level by level."""
    for left, right in zip(before, after):
        leaf = digest(left + leaf + right)
    return leaf


def _levels(nodes: list[str], size: int) -> Iterator[list[str]]:
    """The levels of a block that are to be reduced, then its result; ``size`` counts the nodes of the whole tree."""
    for _ in range(LEVELS):
        if size <= 1:
            break
        yield nodes
        nodes = [digest("".join(nodes[i:i + ARITY])) for i in range(0, len(nodes), ARITY)]
        size = -(-size // ARITY)
    yield nodes


def _siblings(nodes: list[str], i: int) -> tuple[str, str]:
    """The joined digests before and after node ``i`` among those it is reduced with."""
    first = i - i % ARITY
    return "".join(nodes[first:i]), "".join(nodes[i + 1:first + ARITY])


def _reduce(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("pos")
    top = block.iloc[0]
    *_, (node,) = _levels(block["node"].tolist(), top["size"])
    return pd.DataFrame({"tree": [top["tree"]], "pos": [top["pos"] // BLOCK], "size": [-(-top["size"] // BLOCK)], "node": [node]})


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"pos div {BLOCK}"))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, their block digests, those of the latter, and so on to one node per tree."""
    tiers = [nodes]
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        tiers.append(_blocks(tiers[-1]).applyInPandas(_reduce, "tree long, pos long, size long, node string").checkpoint())
        most = -(-most // BLOCK)
    return tiers


def _hand_down(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The siblings of every node of a block and of its ancestors."""
    block = block.sort_values("pos")
    *levels, _ = _levels(block["node"].tolist(), block["size"].iloc[0])
    above = outer.iloc[0]
    before, after = [], []
    for i in range(len(block)):
        pairs = [_siblings(nodes, i // ARITY ** level) for level, nodes in enumerate(levels)]
        before.append([left for left, _ in pairs] + list(above["before"]))
        after.append([right for _, right in pairs] + list(above["after"]))
    return block[["tree", "pos"]].assign(before=before, after=after)


def _paths(tiers: list[DataFrame], top: DataFrame) -> DataFrame:
    """Siblings up to the root for the lowest of ``tiers``, from those of the trees' own digests."""
    for tier in reversed(tiers):
        top = (_blocks(tier).cogroup(top.groupBy("tree", "pos"))
               .applyInPandas(_hand_down, "tree long, pos long, before array<string>, after array<string>"))
    return top


def _prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Finish a block of leaves: their proofs, and the root that each presented digest leads to."""
    block = block.sort_values("pos")
    *levels, _ = _levels(block["node"].tolist(), block["size"].iloc[0])
    above = outer.iloc[0]
    # The levels above the leaves are shared by up to eight leaves: prepare them once.
    shared: dict[int, tuple[list[str], list[str], str]] = {}
    before, after, proofs, folded = [], [], [], []
    for i, presented in enumerate(block["presented"]):
        family = i // ARITY
        if family not in shared:
            pairs = [_siblings(nodes, i // ARITY ** level) for level, nodes in enumerate(levels) if level]
            left, right = [p[0] for p in pairs] + list(above["before"]), [p[1] for p in pairs] + list(above["after"])
            shared[family] = left, right, "".join(a + b for a, b in zip(left, right))
        left, right, text = shared[family]
        if levels:
            own = _siblings(levels[0], i)
            left, right, text = [own[0], *left], [own[1], *right], own[0] + own[1] + text
        before.append(left)
        after.append(right)
        proofs.append(digest(text))
        folded.append(fold(presented, left, right))
    return pd.DataFrame({"id": block["id"], "leaf": block["node"], "subroot": above["subroot"], "root": above["root"],
                         "proof_sha256": proofs, "folded_root": folded, "before": before, "after": after})


def _prove_briefly(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    return _prove(block, outer).drop(columns=["before", "after"])


def prove(leaves: DataFrame, id_col: str = "doc_id", tree: str = "lang", leaf: str = "leaf",
          presented: str | None = None, siblings: bool = False) -> DataFrame:
    """One row per leaf: its id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``leaves`` has an id, the tree's name and a digest per row; other columns are
    not returned.  ``presented`` names a second digest, of the row as it was
    received: ``folded_root`` follows from it and the leaf's siblings, and
    ``verified`` tells whether that is the root.  Without it the leaves
    themselves are folded.  ``siblings`` adds the proof itself: the joined
    digests ``before`` and ``after`` the node at each level.

    Trees are ordered by name and leaves by id, nulls first.  Leaves with equal
    ids are ordered by digest; copies of a row are leaves like any others.
    A null digest counts as empty text.  An empty table gives no rows.
    """
    spark = leaves.sparkSession
    session_checkpoint_dir(spark)
    chosen = leaves.select(F.col(f"`{tree}`").alias("name"), F.col(f"`{id_col}`").alias("id"),
                           F.coalesce(F.col(f"`{leaf}`"), F.lit("")).alias("node"),
                           F.coalesce(F.col(f"`{presented or leaf}`"), F.lit("")).alias("presented"))
    # Stored, so that the rows behind the digests are read only once.
    folder = job_folder(spark, "leaves")
    chosen.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = assign_ids(spark.read.parquet(folder), ["name", "id", "node", "presented", "row"], 0, "no")
    trees = numbered.groupBy("name").agg(F.min("no").alias("first"), F.count(F.lit(1)).alias("size")).checkpoint()
    trees = assign_ids(trees, ["name"], 0, "tree")
    nodes = (numbered.join(maybe_broadcast(trees.withColumnRenamed("name", "tree_name")), F.col("name").eqNullSafe(F.col("tree_name")))
             .select("tree", (F.col("no") - F.col("first")).alias("pos"), "size", "node", "presented",
                     F.col("id").cast("string").alias("id")))

    tiers = _tiers(nodes.drop("presented", "id"))
    count = trees.count()
    subroots = tiers[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(count).cast("long").alias("size"), "node")
    forest = _tiers(subroots)
    nothing = F.array().cast("array<string>")
    top = forest[-1].select("tree", "pos", nothing.alias("before"), nothing.alias("after"))
    outer = _paths(forest[:-1], top).select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "before", "after")
    outer = _paths(tiers[1:-1], outer)
    root = forest[-1].first()
    roots = subroots.select(F.col("pos").alias("of"), F.col("node").alias("subroot"), F.lit(root and root["node"]).alias("root"))
    outer = outer.join(roots, F.col("tree") == F.col("of")).drop("of")

    schema = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    if siblings:
        schema += ", before array<string>, after array<string>"
    proved = _blocks(nodes).cogroup(outer.groupBy("tree", "pos")).applyInPandas(_prove if siblings else _prove_briefly, schema)
    rest = ["before", "after"] if siblings else []
    return proved.select(F.col("id").cast(leaves.schema[id_col].dataType).alias(id_col), "leaf", "subroot", "root", "proof_sha256",
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"), *rest)
