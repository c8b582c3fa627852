"""Aid matching: requests and volunteers paired per key in 30-second windows.

Batch forms of the streaming job (see :mod:`tessera.streaming.aid`):

* :func:`window_pairs` / :func:`window_unmatched` -- one window, no retries;
* :func:`retry_match` -- retries across windows with dead-lettering.

Retry semantics.  A record arriving in window ``w0`` with attempt count
``c0`` (null is 0) gains one attempt per window; unmatched, it carries while
below 3 attempts.  So it is alive exactly in windows ``w0 .. w0 + L - 1``
with ``L = max(1, 3 - c0)`` and, if never matched, is dead-lettered with
``c0 + L`` attempts.  Per key, windows are walked in order; in a window where
both sides are alive every alive request pairs with every alive volunteer
and both sides clear.

Distribution.  Matches can only happen in windows that receive fresh
records, and whether a side is alive in a window only depends on the latest
expiry among its unmatched records.  The walk therefore runs over a
pre-aggregate with one row per (key, window) -- never over messages -- and
is cut into independent segments wherever the state is provably empty (all
earlier records expired, or the previous window had fresh records on both
sides, which always matches).  Segments are walked in parallel with
``applyInPandas``.  Each record then finds the first match window in its
alive range with an equi-join over at most ``L`` exploded windows, and pairs
come from an equi-join on (key, match window), which spreads a hot key over
its windows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.keyed import null_safe_on
from tessera.sources.tables import read_table

WINDOW_SECONDS = 30
MAX_ATTEMPTS = 3
KEY = ("necessity", "specific_need", "city")
UNKNOWN = "UNKNOWN"


def window_index(ts: str = "published_at", seconds: int = WINDOW_SECONDS) -> Column:
    """Tumbling window number, aligned to the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def window_start(idx: Column, seconds: int = WINDOW_SECONDS) -> Column:
    return F.timestamp_micros(idx * F.lit(seconds * 1_000_000))


def distinct_messages(msgs: DataFrame) -> DataFrame:
    """One row per message_id (redelivered copies are identical rows)."""
    return msgs.dropDuplicates(["message_id"])


def messages(spark: SparkSession, root: str) -> DataFrame:
    return distinct_messages(read_table(spark, root, "aid_messages"))


# ------------------------------------------------------------ one window ---

def window_pairs(msgs: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every request with every volunteer of the same key and window."""
    m = msgs.withColumn("w", window_index("published_at", seconds))
    a = m.where(F.col("side") == "affected").select(*KEY, "w", F.col("message_id").alias("affected_message_id"),
                                                    F.col("id").alias("affected_id"))
    v = m.where(F.col("side") == "volunteer").select(*[F.col(k).alias(f"v_{k}") for k in KEY], F.col("w").alias("v_w"),
                                                     F.col("message_id").alias("volunteer_message_id"),
                                                     F.col("id").alias("volunteer_id"))
    cond = (a["w"] == v["v_w"])
    for k in KEY:
        cond = cond & a[k].eqNullSafe(v[f"v_{k}"])
    return a.join(v, cond).select(
        window_start(F.col("w"), seconds).alias("window_start"), "affected_message_id", "volunteer_message_id",
        "affected_id", "volunteer_id", *KEY)


def window_unmatched(msgs: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Messages whose (key, window) group has nobody on the other side."""
    m = msgs.withColumn("w", window_index("published_at", seconds))
    g = Window.partitionBy(*KEY, "w")
    sides = m.withColumn("_a", F.max((F.col("side") == "affected").cast("int")).over(g)) \
             .withColumn("_v", F.max((F.col("side") == "volunteer").cast("int")).over(g))
    alone = sides.where((F.col("_a") == 0) | (F.col("_v") == 0))
    return alone.select("message_id", window_start(F.col("w"), seconds).alias("window_start"), "side", "id", *KEY)


def aid_window_pairs(spark: SparkSession, root: str) -> DataFrame:
    return window_pairs(messages(spark, root))


def aid_window_unmatched(spark: SparkSession, root: str) -> DataFrame:
    return window_unmatched(messages(spark, root))


# --------------------------------------------------------------- retries ---

_NONE = np.iinfo(np.int64).min


def _walk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk the segments of one bucket: which windows match.

    Rows are sorted by key, segment and window; the state resets at each
    new segment, where it is known to be empty.
    """
    cols = ["necessity", "specific_need", "city", "segment"]
    pdf = pdf.sort_values(cols + ["w"], na_position="first", kind="stable")
    keys = list(zip(*(pdf[c].tolist() for c in cols)))
    ws, fas, fvs = pdf["w"].to_numpy(), pdf["exp_a"].to_numpy(), pdf["exp_v"].to_numpy()
    hit_rows, prev = [], None
    ea = ev = _NONE
    for i, k in enumerate(keys):
        if k != prev:
            ea = ev = _NONE
            prev = k
        w = ws[i]
        ea = max(ea if ea >= w else _NONE, fas[i])
        ev = max(ev if ev >= w else _NONE, fvs[i])
        if ea >= w and ev >= w:
            hit_rows.append(i)
            ea = ev = _NONE
    out = pdf.iloc[hit_rows]
    return pd.DataFrame({"necessity": out["necessity"].to_numpy(), "specific_need": out["specific_need"].to_numpy(),
                         "city": out["city"].to_numpy(), "w": out["w"].to_numpy(dtype=np.int64)})


def match_windows(records: DataFrame) -> DataFrame:
    """(key, window) pairs in which a match happens.

    ``records`` has the key, ``w`` (arrival window), ``side`` and ``expiry``
    (last alive window).
    """
    none = F.lit(_NONE).cast("bigint")
    per_window = records.groupBy(*KEY, "w").agg(
        F.coalesce(F.max(F.when(F.col("side") == "affected", F.col("expiry"))), none).alias("exp_a"),
        F.coalesce(F.max(F.when(F.col("side") == "volunteer", F.col("expiry"))), none).alias("exp_v"))
    order = Window.partitionBy(*KEY).orderBy("w")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_expiry = F.max(F.greatest("exp_a", "exp_v")).over(before)
    prev_both = F.lag((F.col("exp_a") > none) & (F.col("exp_v") > none)).over(order)
    starts = (prev_expiry.isNull() | (prev_expiry < F.col("w")) | F.coalesce(prev_both, F.lit(False))).cast("int")
    seg = per_window.withColumn("_start", starts).withColumn(
        "segment", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    schema = T.StructType([records.schema["necessity"], records.schema["specific_need"], records.schema["city"],
                           T.StructField("w", T.LongType())])
    # Many small segments share one Python call: segments are hashed into a
    # bounded number of buckets and each bucket is walked in one pass.
    buckets = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    seg = seg.withColumn("_bucket", F.pmod(F.xxhash64(*KEY, "segment"), F.lit(buckets)))
    return seg.groupBy("_bucket").applyInPandas(_walk, schema)


def prepare_records(msgs: DataFrame, seconds: int = WINDOW_SECONDS, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    c0 = F.coalesce(F.col("retry_count"), F.lit(0)).cast("bigint")
    life = F.greatest(F.lit(1).cast("bigint"), F.lit(max_attempts) - c0)
    return (msgs.withColumn("w", window_index("published_at", seconds))
            .withColumn("attempts", c0 + life).withColumn("expiry", F.col("w") + life - 1))


def settle(records: DataFrame) -> DataFrame:
    """Prepared records with the window ``m`` in which each is matched, null if it never is."""
    wins = match_windows(records).withColumnRenamed("w", "m")
    alive = records.select("message_id", *KEY, F.explode(F.sequence(F.col("w"), F.col("expiry"))).alias("m"))
    cond = null_safe_on(alive, wins, list(KEY)) & (alive["m"] == wins["m"])
    hits = alive.join(wins, cond, "left_semi").groupBy("message_id").agg(F.min("m").alias("m"))
    return records.join(hits, "message_id", "left")


def fates(msgs: DataFrame, seconds: int = WINDOW_SECONDS, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Every record with the window ``m`` in which it was matched, null if it never was."""
    return settle(prepare_records(msgs, seconds, max_attempts))


def retry_match(msgs: DataFrame, seconds: int = WINDOW_SECONDS,
                max_attempts: int = MAX_ATTEMPTS) -> tuple[DataFrame, DataFrame]:
    """Records with their fate: ``(matched, dead)``.

    ``matched`` holds every record with its match window ``m``; ``dead``
    every record never matched, with its final attempt count.
    """
    fate = fates(msgs, seconds, max_attempts)
    return fate.where(F.col("m").isNotNull()), fate.where(F.col("m").isNull())


def _coords(prefix: str) -> list[Column]:
    return [F.col("location.latitude").alias(f"{prefix}latitude"), F.col("location.longitude").alias(f"{prefix}longitude")]


def match_records(matched: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """One row per pair of records matched in the same key and window."""
    a = matched.where(F.col("side") == "affected").select(
        *KEY, "m", F.col("message_id").alias("affected_message_id"), F.col("id").alias("affected_id"),
        F.col("name").alias("affected_name"), F.col("urgency").alias("affected_urgency"),
        F.col("is_auto_generated").alias("affected_auto"), *_coords("affected_"))
    v = matched.where(F.col("side") == "volunteer").select(
        *[F.col(k).alias(f"v_{k}") for k in KEY], F.col("m").alias("v_m"),
        F.col("message_id").alias("volunteer_message_id"), F.col("id").alias("volunteer_id"),
        F.col("urgency").alias("volunteer_urgency"), *_coords("volunteer_"))
    cond = a["m"] == v["v_m"]
    for k in KEY:
        cond = cond & a[k].eqNullSafe(v[f"v_{k}"])
    return a.join(v, cond)


MATCH_COLUMNS = ("match_id", "affected_message_id", "volunteer_message_id", "affected_id", "volunteer_id",
                 "affected_necessity", "affected_specific_need", "volunteer_necessity", "volunteer_specific_need",
                 "city", "window_start", "match_date", "status", "affected_urgency", "volunteer_urgency",
                 "affected_latitude", "affected_longitude", "volunteer_latitude", "volunteer_longitude")


def format_matches(pairs: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    return pairs.select(
        F.concat_ws("-", "affected_id", "volunteer_id").alias("match_id"), "affected_message_id",
        "volunteer_message_id", "affected_id", "volunteer_id",
        F.col("necessity").alias("affected_necessity"), F.col("specific_need").alias("affected_specific_need"),
        F.col("v_necessity").alias("volunteer_necessity"), F.col("v_specific_need").alias("volunteer_specific_need"),
        F.coalesce(F.col("city"), F.lit(UNKNOWN)).alias("city"), window_start(F.col("m"), seconds).alias("window_start"),
        F.current_timestamp().alias("match_date"), F.lit("MATCHED").alias("status"),
        F.coalesce(F.col("affected_urgency"), F.lit(0)).cast("bigint").alias("affected_urgency"),
        F.coalesce(F.col("volunteer_urgency"), F.lit(0)).cast("bigint").alias("volunteer_urgency"),
        "affected_latitude", "affected_longitude", "volunteer_latitude", "volunteer_longitude")


def format_failures(dead: DataFrame) -> DataFrame:
    return dead.select(
        "message_id", "id", "side", *[F.coalesce(F.col(k), F.lit(UNKNOWN)).alias(k) for k in KEY],
        F.current_timestamp().alias("last_attempt_date"),
        F.col("attempts").alias("retry_count"),
        F.col("urgency").cast("bigint").alias("urgency"), *_coords(""))


def format_notifications(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("affected_auto").eqNullSafe(F.lit(False))).select(
        "affected_message_id", "volunteer_message_id", F.col("affected_id").alias("match_id"),
        F.coalesce(F.col("affected_name"), F.lit("")).alias("affected_name"),
        F.coalesce(F.col("city"), F.lit("")).alias("city"), "necessity")


def aid_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matched pairs under the retrying match, in the matches-table layout."""
    matched, _ = retry_match(messages(spark, root))
    return format_matches(match_records(matched))


def aid_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    _, dead = retry_match(messages(spark, root))
    return format_failures(dead)


def aid_match_notifications(spark: SparkSession, root: str) -> DataFrame:
    matched, _ = retry_match(messages(spark, root))
    return format_notifications(match_records(matched))


def aid_match_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Per match key: requests, volunteers, matched and unmet requests, pairs and the mean wait for a match.

    Pairs are counted per match window as requests times volunteers, so none is formed.
    """
    request, volunteer = F.col("side") == "affected", F.col("side") == "volunteer"
    per_window = fates(messages(spark, root)).groupBy(*KEY, "m").agg(
        F.count_if(request).alias("a"), F.count_if(volunteer).alias("v"),
        F.sum(F.when(request, F.col("m") - F.col("w"))).alias("waited"))
    matched = F.col("m").isNotNull()
    totals = per_window.groupBy(*KEY).agg(
        F.sum("a").alias("requests"), F.sum("v").alias("volunteers"),
        F.coalesce(F.sum(F.when(matched, F.col("a"))), F.lit(0)).alias("matched_requests"),
        F.coalesce(F.sum(F.when(matched, F.col("a") * F.col("v"))), F.lit(0)).alias("pairs"),
        F.sum("waited").alias("waited"))
    hit = F.col("matched_requests")
    return totals.select(
        *KEY, "requests", "volunteers", hit, (F.col("requests") - hit).alias("unmet_requests"), "pairs",
        F.when(F.col("requests") > 0, hit / F.col("requests")).alias("match_rate"),
        F.when(hit > 0, F.col("waited") * WINDOW_SECONDS / hit).alias("mean_wait_seconds"))
