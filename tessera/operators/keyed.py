"""Keyed table maintenance on immutable snapshots.

Plain Parquet tables cannot be updated in place, so the operators here take
the current snapshot and return the next one; ``sources.versions`` stores it as
a new version.  Picking one row per key is done with ``min``/``max`` over a struct
(the ordering columns first), which Spark computes as a partial hash
aggregate: each task combines its rows before the shuffle, so a key holding a
large share of the rows never lands whole in one task.  Struct ordering puts
nulls lowest.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import session_checkpoint_dir


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 latest: bool = False) -> DataFrame:
    """One row per key: the least (or, with ``latest``, greatest) by ``order``.

    ``order`` entries are column names or Column expressions compared left
    to right; nulls compare lowest.  Output columns keep ``df``'s order.
    """
    keys = _cols(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordering, *[F.col(f"`{c}`") for c in rest])
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_pick.`{c}`").alias(c)
                           for c in df.columns])


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition where null keys equal null keys."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in _cols(keys)])


def update_matched(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                   columns: Sequence[str], keep_blank: bool = False) -> tuple[DataFrame, DataFrame]:
    """Set ``columns`` of stored rows from ``changes`` by key; never insert.

    With ``keep_blank`` a null (or empty text) change keeps the stored value.
    Returns ``(next_snapshot, unmatched_change_keys)``.  ``changes`` must
    hold at most one row per key (use :func:`pick_per_key` first).
    """
    keys = _cols(keys)
    ch = (changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns])
          .withColumn("_matched", F.lit(True)))
    joined = target.join(ch, keys, "left")
    out = []
    for c in target.columns:
        if c in columns:
            new = F.col(f"_new_{c}")
            if keep_blank:
                keep_old = new.isNull() | (new.cast("string") == "")
            else:
                keep_old = F.col("_matched").isNull()
            out.append(F.when(keep_old, F.col(f"`{c}`")).otherwise(new).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    nxt = joined.select(*out)
    unmatched = changes.select(*keys).join(target.select(*keys), keys, "left_anti")
    return nxt, unmatched


def delete_keys(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove stored rows whose key appears in ``keys_df``."""
    keys = _cols(keys)
    return target.join(keys_df.select(*keys).distinct(), keys, "left_anti")


def insert_with_parent(batch: DataFrame, parent_keys: DataFrame, fk: str | Column,
                       parent_key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``batch`` into rows whose foreign key exists in ``parent_keys``
    and orphans (null keys are orphans).  Each input row lands in exactly one
    output."""
    fk_col = F.col(fk) if isinstance(fk, str) else fk
    keyed = batch.withColumn("_fk", fk_col)
    parents = parent_keys.select(F.col(parent_key).alias("_fk")).distinct()
    accepted = keyed.join(parents, "_fk", "left_semi")
    orphans = keyed.join(parents, "_fk", "left_anti")
    return accepted, orphans


def insert_unique(target: DataFrame, batch: DataFrame, unique_cols: Sequence[str],
                  order: Sequence[str | Column], required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Accept batch rows whose every unique column is free.

    A row is rejected when a required field is missing, when any unique column
    collides with a stored row, or when it collides with an earlier (by
    ``order``) batch row that was accepted; a rejected row blocks nobody.  Of
    identical rows one is accepted.  Null values never collide.
    Returns ``(accepted, rejects)`` with a ``reason`` column on rejects.

    Each round accepts the rows that come first for all their values and drops
    those that collide with them, so the number of rounds is the length of the
    longest chain of collisions.  The first row per value is a partial
    aggregate; a value that many rows share is settled in its first round.
    """
    session_checkpoint_dir(batch.sparkSession)
    unique_cols = list(unique_cols)
    missing = reduce(lambda a, x: a | x, [F.col(c).isNull() | (F.col(c).cast("string") == "") for c in required], F.lit(False))
    rows = batch.withColumn("reason", F.when(missing, F.lit("missing_field")))
    for c in unique_cols:
        taken = target.select(F.col(c).alias("_value")).where("_value IS NOT NULL").distinct().withColumn("_hit", F.lit(True))
        rows = (rows.join(taken, F.col(c) == F.col("_value"), "left")
                .withColumn("reason", F.coalesce("reason", F.when(F.col("_hit"), F.lit("taken")))).drop("_value", "_hit"))
    # Stored, because row numbers may differ when they are computed again.
    rows = rows.withColumn("_no", F.monotonically_increasing_id()).checkpoint()
    rank = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order], F.col("_no"))
    waiting = rows.where("reason IS NULL").select("_no", rank.alias("_rank"), *unique_cols)
    accepted = rows.select("_no").limit(0)
    while not waiting.isEmpty():
        first = waiting
        for c in unique_cols:
            leaders = (waiting.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("_value"))
                       .agg(F.min_by("_no", "_rank").alias("_leader")))
            first = (first.join(leaders, F.col(c) == F.col("_value"), "left")
                     .where("_leader IS NULL OR _leader = _no").drop("_value", "_leader"))
        first = first.checkpoint()
        accepted = accepted.union(first.select("_no"))
        waiting = waiting.join(first.select("_no"), "_no", "left_anti")
        for c in unique_cols:
            waiting = waiting.join(first.select(F.col(c).alias("_value")), F.col(c) == F.col("_value"), "left_anti")
        waiting = waiting.checkpoint()
    free = rows.where("reason IS NULL")
    late = free.join(accepted, "_no", "left_anti").withColumn("reason", F.lit("duplicate_in_batch"))
    rejects = rows.where("reason IS NOT NULL").unionByName(late)
    return free.join(accepted, "_no", "left_semi").select(*batch.columns), rejects.select(*batch.columns, "reason")


def assign_ids(df: DataFrame, order: Sequence[str], start: int = 1, id_col: str = "serial_id",
               partitions: int | None = None) -> DataFrame:
    """Gap-free surrogate keys in ``order``, like a SERIAL column.

    The rows are range-partitioned on ``order`` and sorted within each
    partition; ``monotonically_increasing_id`` then gives each row its
    position inside its partition, and a tiny per-partition count table
    (one row per partition) supplies the offsets.  No step moves all rows
    into one task.  ``order`` must identify rows uniquely for the numbering
    to be the same on every run.
    """
    order = list(order)
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(n), *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged.withColumn("_pid", F.shiftright(F.col("_mid"), 33))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << 33) - 1)))
    # Range bounds are sampled anew each time, so the numbered rows are stored before they are counted.
    session_checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return out.select((F.col("_off") + F.col("_local") + F.lit(start)).alias(id_col), *df.columns)


def check_load(df: DataFrame, required_cols: Sequence[str]) -> int:
    """Fail when a required column is missing or the table is empty.

    Returns the row count.
    """
    missing = [c for c in required_cols if c not in df.columns]
    if missing:
        raise ValueError(f"load lacks columns: {missing}")
    n = df.count()
    if n == 0:
        raise ValueError("load is empty")
    return n
