"""Exact cosine top-k search and maximal-marginal-relevance re-ranking.

Exact search compares every query with every item, so the work is arranged as
matrix products instead of a row-level cross join:

* queries are hashed into a bounded number of blocks, and every block meets all
  items in one task, so items are copied once per block and queries not at all;
* a task keeps the items of its block and lets the queries pass by in batches, so
  the size of a block does not matter.  Only beyond ``item_block`` items are the
  items dealt over shards, which each see all queries, and the best of each merged;
* products in single precision rule out, with their largest possible error allowed
  for, what cannot be among a query's best.  The few that remain are compared in
  double precision, so the result is exact;
* of items with equal vectors only the first ``k`` can be among the best, so the
  others are left out beforehand.

Optional ``group_cols`` restrict search to items of the same group (for example an
experience level), and vectors of different lengths never meet.

Ranking is by similarity rounded to 10 decimals, descending, then item id
ascending.  Similarity is ``a.b / (|a| |b|)``, 0 when either norm is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANK_DIGITS = 10
# Queries and items of one matrix product.
QUERY_TILE = 256
ITEM_TILE = 2048
TOWARDS = "towards"


class Vectors:
    """Vectors of one length as a matrix, with their norms and, in single precision, their directions."""

    def __init__(self, full: np.ndarray):
        self.full = full
        self.norms = np.linalg.norm(self.full, axis=1)
        scale = np.where(self.norms > 0, self.norms, 1.0)
        self.unit = (self.full / scale[:, None]).astype(np.float32)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def _similarities(queries: Vectors, rows: np.ndarray, items: Vectors, cols: np.ndarray) -> np.ndarray:
    dots = np.einsum("ij,ij->i", queries.full[rows], items.full[cols])
    norms = queries.norms[rows] * items.norms[cols]
    return np.divide(dots, norms, out=np.zeros_like(dots), where=norms > 0)


def _first_of_rows(rows: np.ndarray, n: int, keep: int) -> np.ndarray:
    """True for the first ``keep`` entries of each of ``n`` rows, whose numbers ascend."""
    return np.arange(len(rows)) - np.searchsorted(rows, np.arange(n))[rows] < keep


def nearest(queries: Vectors, first: int, last: int, items: Vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` items of the queries ``first`` to ``last``: row, item and similarity, in ranking order.

    Equally similar items rank in the order in which they are given.
    """
    unit, total = queries.unit[first:last], len(items.norms)
    n = len(unit)
    # Twice the largest error of a product of unit vectors in single precision, and what rounding may add.
    slack = np.float32(2 * (unit.shape[1] + 8) * 2.0 ** -23 + 10.0 ** -RANK_DIGITS)
    floor = np.full(n, -np.inf, dtype=np.float32)
    rows, cols, dots = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    waiting = 0
    # Used again for every tile, since new memory costs more time than the products.
    products, passed = np.empty(n * ITEM_TILE, np.float32), np.empty(n * ITEM_TILE, bool)
    for start in range(0, total, ITEM_TILE):
        tile = items.unit[start:start + ITEM_TILE]
        width = len(tile)
        near = np.matmul(unit, tile.T, out=products[:n * width].reshape(n, width))
        if start == 0 and width > k:
            some = near[:, :max(8 * k, 256)]
            floor = np.partition(some, -k, axis=1)[:, -k] - slack if some.shape[1] > k else floor
        close = np.flatnonzero(np.greater_equal(near, floor[:, None], out=passed[:n * width].reshape(n, width)))
        r = close // width
        found.append((r, close - r * width + start, products[close]))
        waiting += len(r)
        if waiting > n * k or start + width >= total:
            rows, cols, dots = (np.concatenate(x) for x in zip((rows, cols, dots), *found))
            found, waiting = [], 0
            # Similarities lie between -1 and 1, so rows stay apart.
            order = np.argsort(4.0 * rows - dots)
            ends = np.cumsum(np.bincount(rows, minlength=n))
            full = np.flatnonzero(np.diff(ends, prepend=0) >= k)
            last_kept = order[np.r_[0, ends][full] + k - 1]
            floor[full] = np.maximum(floor[full], dots[last_kept] - slack)
            keep = dots >= floor[rows]
            rows, cols, dots = rows[keep], cols[keep], dots[keep]
    sims = _similarities(queries, rows + first, items, cols)
    # Each row's items are still in the order given, in which a stable sort leaves ties.
    order = np.argsort(4.0 * rows - np.round(sims, RANK_DIGITS), kind="stable")
    order = order[_first_of_rows(rows[order], n, k)]
    return rows[order], cols[order], sims[order]


def _asked(part: pa.RecordBatch, towards: Sequence[tuple[str, list[float]]] | None) -> Iterator[tuple[pa.Array, Vectors]]:
    """The queries of ``part`` with their vectors; given ``towards``, once for each of its vectors of the same length."""
    names, own = part.column("_query"), _matrix(part.column("_vec"))
    if towards is None:
        yield names, Vectors(own)
        return
    for name, vector in towards:
        if len(vector) == own.shape[1]:
            fields = [*(f.name for f in names.type), TOWARDS]
            yield pa.StructArray.from_arrays([*names.flatten(), pa.array([name] * len(names), pa.string())], fields), Vectors(np.array(vector) - own)


def shares_value(item_values: Column, query_values: Column) -> Column:
    """The lists share a value, or the query's has none (null counts as none)."""
    return (F.size(F.coalesce(query_values, F.array())) == 0) | F.coalesce(
        F.arrays_overlap(item_values, query_values), F.lit(False))


def _value_bits(lists: pa.Array, values: pa.Array) -> np.ndarray:
    """Per list, one bit for each of ``values``: whether the list has it."""
    bits = np.zeros((len(lists), len(values) // 64 + 1), np.uint64)
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    codes = pc.index_in(lists.flatten(), value_set=values).fill_null(-1).to_numpy(zero_copy_only=False)
    rows, codes = rows[codes >= 0], codes[codes >= 0]
    np.bitwise_or.at(bits, (rows, codes // 64), np.uint64(1) << (codes % 64).astype(np.uint64))
    return bits


def _search(batches: Iterator[pa.RecordBatch], k: int, towards: Sequence[tuple[str, list[float]]] | None,
            shared: tuple[str, str] | None = None, keep: int | None = None) -> Iterator[pa.RecordBatch]:
    """Search the cells of one partition, in each of which the items come before the queries, in ranking order."""
    cell, parts, items, payload = None, [], None, None
    values = item_bits = None
    for batch in batches:
        cells = batch.column("_cell").to_numpy()
        is_query = batch.column("_is_query").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (is_query[1:] != is_query[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(cells)]):
            part = batch.slice(a, b - a)
            if cells[a] != cell:
                cell, parts, items = cells[a], [], None
            if not is_query[a]:
                parts.append(part.select(["_vec", "_item"]))
                continue
            if not parts and items is None:
                continue
            if items is None:
                table = pa.Table.from_batches(parts).combine_chunks()
                items, payload, parts = Vectors(_matrix(table["_vec"].chunk(0))), table["_item"].chunk(0), []
                del table
                if shared:
                    lists = payload.field(shared[1])
                    values = pc.unique(lists.flatten()).drop_null()
                    item_bits = _value_bits(lists, values)
            if shared:
                lists = part.column("_query").field(shared[0])
                any_value = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == 0
                query_bits = _value_bits(lists, values)
            for names, queries in _asked(part, towards):
                for first in range(0, len(part), QUERY_TILE):
                    some = names.slice(first, QUERY_TILE)
                    rows, cols, sims = nearest(queries, first, first + len(some), items, k)
                    if shared:
                        fit = any_value[first + rows] | (item_bits[cols] & query_bits[first + rows]).any(axis=1)
                        rows, cols, sims = rows[fit], cols[fit], sims[fit]
                    if keep is not None:
                        best = _first_of_rows(rows, len(some), keep)
                        rows, cols, sims = rows[best], cols[best], sims[best]
                    found = payload.take(pa.array(cols))
                    best = pa.StructArray.from_arrays([*found.flatten(), pa.array(sims)], [*(f.name for f in found.type), "similarity"])
                    ends = np.searchsorted(rows, np.arange(len(some) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([some, pa.ListArray.from_arrays(pa.array(ends), best)], ["_query", "_found"])


def top_k_lists(queries: DataFrame, items: DataFrame, k: int, query_cols: Sequence[str], qvec: str, iid: str, ivec: str,
                group_cols: Sequence[str] = (), item_cols: Sequence[str] = (), item_block: int = 1 << 19,
                query_block: int = 512, towards: Sequence[tuple[str, list[float]]] | None = None,
                shared: tuple[str, str] | None = None, keep: int | None = None) -> DataFrame:
    """The best ``k`` items of every query as one row: ``query_cols``, which tell the queries apart, and ``found``.

    ``found`` lists ``iid``, ``item_cols`` and ``similarity`` in ranking order.  Rows with a null vector take no
    part, and queries that meet no item are left out.

    Given ``towards``, a few named vectors, every query is asked once for each of them, with the way from its own
    vector to that one, and column ``towards`` has the name.  Only the queries themselves are moved between tasks.

    Given ``shared``, a list column of the queries and one of the items, ``found`` then loses the items that share no
    value with their query (see :func:`shares_value`).  Of what is left it has the first ``keep``, or all.
    """
    spark = queries.sparkSession
    query_cols, group_cols, item_cols = list(query_cols), list(group_cols), [iid, *item_cols]

    def sides(df: DataFrame, vec: str, cols: list[str], name: str) -> DataFrame:
        return (df.where(F.col(vec).isNotNull())
                .select(F.struct(*cols).alias(name), F.col(vec).cast("array<double>").alias("_vec"),
                        F.struct(*group_cols, F.size(vec).alias("_dim")).alias("_group")))

    q, it = sides(queries, qvec, query_cols, "_query"), sides(items, ivec, item_cols, "_item")
    group_items = it.groupBy("_group").count().agg(F.max("count")).first()[0] or 1
    groups, n_queries = q.groupBy("_group").count().agg(F.count("*"), F.sum("count")).first()
    shards = math.ceil(group_items / item_block)
    # Enough cells to keep all cores busy; more would only copy the items more often.
    cells = 4 * spark.sparkContext.defaultParallelism
    blocks = max(1, min(math.ceil(cells / max(groups, 1)), math.ceil((n_queries or 1) * max(len(towards or ()), 1) / query_block)))

    copies = Window.partitionBy("_group", "_vec").orderBy(f"_item.{iid}")
    it = it.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k)

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    q = q.withColumn("_block", F.pmod(F.xxhash64("_query"), F.lit(blocks)).cast("int")).withColumn("_shard", numbers(shards))
    it = it.withColumn("_shard", F.pmod(F.xxhash64(f"_item.{iid}"), F.lit(shards)).cast("int")).withColumn("_block", numbers(blocks))
    cell = F.xxhash64("_group", "_shard", "_block").alias("_cell")
    both = (it.select(cell, F.lit(False).alias("_is_query"), "_vec", "_item", F.lit(None).cast(q.schema["_query"].dataType).alias("_query"))
            .unionByName(q.select(cell, F.lit(True).alias("_is_query"), "_vec", F.lit(None).cast(it.schema["_item"].dataType).alias("_item"),
                                  "_query")))
    placed = both.repartition(4 * cells, "_cell").sortWithinPartitions("_cell", "_is_query", f"_item.{iid}")
    found = T.ArrayType(T.StructType([*it.schema["_item"].dataType.fields, T.StructField("similarity", T.DoubleType())]))
    asked = T.StructType([*q.schema["_query"].dataType.fields, *([T.StructField(TOWARDS, T.StringType())] if towards is not None else [])])
    schema = T.StructType([T.StructField("_query", asked), T.StructField("_found", found)])
    # The best of several shards have to be merged before any is left out.
    late = shards > 1
    best = placed.mapInArrow(lambda batches: _search(batches, k, towards, *(() if late else (shared, keep))), schema)
    if late:
        best = best.groupBy("_query").agg(F.flatten(F.collect_list("_found")).alias("_found"))
        ranked = F.array_sort(F.transform("_found", lambda x: F.struct((-F.round(x["similarity"], RANK_DIGITS)).alias("r"), x[iid].alias("i"), x.alias("x"))))
        best = best.select("_query", F.transform(F.slice(ranked, 1, k), lambda x: x["x"]).alias("_found"))
        if shared:
            best = best.withColumn("_found", F.filter("_found", lambda x: shares_value(x[shared[1]], F.col(f"_query.{shared[0]}"))))
        best = best.withColumn("_found", F.slice("_found", 1, keep or k))
    return best.select("_query.*", F.col("_found").alias("found"))


def exact_top_k(queries: DataFrame, items: DataFrame, k: int, qid_cols: Sequence[str], qvec: str, iid: str,
                ivec: str, group_cols: Sequence[str] = (), item_cols: Sequence[str] = (), item_block: int = 1 << 19,
                query_block: int = 512) -> DataFrame:
    """Top ``k`` items per query by cosine similarity.

    Returns ``qid_cols``, ``iid``, ``item_cols``, ``similarity`` and ``rank`` (1-based).
    Rows with a null vector take no part.
    """
    lists = top_k_lists(queries, items, k, qid_cols, qvec, iid, ivec, group_cols, item_cols, item_block, query_block)
    return lists.select(*qid_cols, F.posexplode("found").alias("rank", "_f")).select(
        *qid_cols, "_f.*", (F.col("rank") + 1).alias("rank"))


def _diverse_picks(vecs: np.ndarray, sims: np.ndarray, sizes: np.ndarray, lam: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The picks of several pools at once: positions among all candidates, pool by pool in the order picked, and ranks.

    The pools, of ``sizes`` candidates each, follow one another in ``vecs`` and ``sims``.
    """
    pools, places = np.arange(len(sizes)), np.arange(sizes.max())
    free = places < sizes[:, None]
    at = np.where(free, (np.cumsum(sizes) - sizes)[:, None] + places, 0)
    vectors, rel = vecs[at], (1 - lam) * sims[at]
    norms = np.linalg.norm(vecs, axis=1)[at]
    closest = np.full(at.shape, -np.inf)
    picked = np.full((len(sizes), min(k, len(places))), -1)
    pick = np.zeros(len(sizes), np.int64)
    for step in range(picked.shape[1]):
        if step:
            pick = np.argmax(np.where(free, rel - lam * closest, -np.inf), axis=1)
        picked[:, step] = np.where(free[pools, pick], at[pools, pick], -1)
        free[pools, pick] = False
        dots = np.einsum("pnd,pd->pn", vectors, vectors[pools, pick])
        both = norms * norms[pools, pick][:, None]
        closest = np.maximum(closest, np.divide(dots, both, out=np.zeros_like(dots), where=both > 0))
    rows, steps = np.nonzero(picked >= 0)
    return picked[rows, steps], steps + 1


def mmr_rerank(pool: DataFrame, qid: str, iid: str, vec: str, order_col: str | None, sim_col: str, lam: float,
               k: int) -> DataFrame:
    """Maximal marginal relevance over each query's candidate pool.

    The first pick is the pool's best; each next pick maximises
    ``(1 - lam) * sim - lam * max(cosine to picked)``, ties to the earlier
    candidate in ``order_col`` order.  Each pool is bounded (it is a top-n
    result), and the running maximum makes each step linear in the pool size.

    ``pool`` has one row per candidate.  With ``order_col`` None it has one row per
    query instead, whose list ``found`` holds the candidates in ranking order, as
    :func:`top_k_lists` returns them; then no candidate is moved between tasks.
    """
    if order_col is None:
        lists = pool.select(qid, "found")
    else:
        lists = pool.groupBy(qid).agg(F.array_sort(F.collect_list(F.struct(order_col, iid, vec, sim_col))).alias("found"))
    candidate = lists.schema["found"].dataType.elementType
    schema = T.StructType([lists.schema[qid], candidate[iid], T.StructField("rank", T.IntegerType()), candidate[sim_col]])

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, QUERY_TILE):
                part = batch.slice(first, QUERY_TILE)
                sizes = part.column(1).value_lengths().to_numpy(zero_copy_only=False)
                found = part.column(1).flatten()
                owner = np.repeat(np.arange(len(sizes)), sizes)
                lengths = found.field(vec).value_lengths().to_numpy(zero_copy_only=False)
                # Vectors of a pool have one length, which may differ from pool to pool.
                for length in np.unique(lengths):
                    own = np.flatnonzero(lengths == length)
                    vecs = _matrix(found.field(vec).take(pa.array(own)).cast(pa.list_(pa.float64())))
                    sims = found.field(sim_col).take(pa.array(own)).to_numpy(zero_copy_only=False).astype(np.float64)
                    picks, ranks = _diverse_picks(vecs, sims, np.unique(owner[own], return_counts=True)[1], lam, k)
                    chosen = found.take(pa.array(own[picks]))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(owner[own[picks]])), chosen.field(iid), pa.array(ranks, pa.int32()), chosen.field(sim_col)],
                        names=schema.names)

    return lists.mapInArrow(rerank, schema)
