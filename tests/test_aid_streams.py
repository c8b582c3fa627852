"""Streams of aid messages end with the rows of the batch jobs, also when they stop in between."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import aid
from tessera.streaming.aid import MESSAGE_SCHEMA, run_match_stream
from tessera.streaming.aid_windows import run_window_stream

from conftest import rows_of, sf_dir


@pytest.fixture(params=["sf0.001", "odd"])
def halves(spark, scratch, request):
    """The messages as two deliveries, and a made-up last message that closes all windows."""
    root = sf_dir(request.param)
    messages = spark.read.parquet(f"{root}/aid_messages.parquet")
    middle, last = messages.agg(F.percentile_approx("published_at", 0.5), F.max("published_at")).first()
    end = spark.createDataFrame([(-1, last + dt.timedelta(days=1), "end", *[None] * 11)], MESSAGE_SCHEMA)
    late = messages.where(F.col("published_at") > middle)

    def deliver(half: int):
        (messages.subtract(late) if half == 0 else late.unionByName(end)).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        return spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/in")

    return root, deliver


def test_window_stream_equals_batch(spark, scratch, halves):
    root, deliver = halves
    for half in (0, 1):
        run_window_stream(spark, deliver(half), f"{scratch}/out", f"{scratch}/state")
    pairs, alone = (spark.read.parquet(f"{scratch}/out/{name}").drop("batch") for name in ("pairs", "unmatched"))
    assert rows_of(pairs) == rows_of(aid.aid_window_pairs(spark, root))
    want = aid.aid_window_unmatched(spark, root)
    assert rows_of(alone.select(want.columns)) == rows_of(want) != []


def test_retrying_stream_equals_batch(spark, scratch, halves):
    root, deliver = halves
    for half in (0, 1):
        run_match_stream(spark, deliver(half), f"{scratch}/out", f"{scratch}/state")
    for name, job in (("matches", aid.aid_matches), ("failures", aid.aid_dead_letters)):
        want = job(spark, root).drop("match_date", "last_attempt_date")
        assert rows_of(spark.read.parquet(f"{scratch}/out/{name}").select(want.columns)) == rows_of(want)
