"""Aid matching against a record-by-record walk of every key's windows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from tessera.plans import aid as A

from conftest import rows_of, sf_dir

SCHEMA = ("message_id bigint, published_at timestamp, side string, id string, name string, necessity string, "
          "specific_need string, city string, urgency int, location struct<latitude:double,longitude:double>, "
          "retry_count int, is_auto_generated boolean")


def walk(pdf: pd.DataFrame, attempts: int = 3):
    """Direct simulation: carry records window by window, per key."""
    pdf = pdf.drop_duplicates("message_id").copy()
    pdf["w"] = pdf.published_at.map(lambda t: int(pd.Timestamp(t).timestamp() // 30))
    pairs, dead = set(), {}
    for _, g in pdf.groupby([pdf.necessity, pdf.specific_need, pdf.city.fillna("\0null")], dropna=False):
        fresh = defaultdict(list)
        for r in g.itertuples():
            fresh[r.w].append(r)
        carried = []
        w = min(fresh)
        last = max(fresh) + attempts + 1
        while w <= last:
            present = [(r, c + 1) for r, c in carried] + [
                (r, (0 if pd.isna(r.retry_count) else int(r.retry_count)) + 1) for r in fresh.get(w, [])]
            sides = {r.side for r, _ in present}
            if {"affected", "volunteer"} <= sides:
                for a, _ in present:
                    for v, _ in present:
                        if a.side == "affected" and v.side == "volunteer":
                            pairs.add((a.message_id, v.message_id))
                carried = []
            else:
                carried = [(r, c) for r, c in present if c < attempts]
                for r, c in present:
                    if c >= attempts:
                        dead[r.message_id] = c
            w += 1
    return pairs, dead


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_retry_match_equals_walk(spark, sf):
    root = sf_dir(sf)
    pdf = pd.read_parquet(f"{root}/aid_messages.parquet")
    pairs, dead = walk(pdf)
    got_pairs = {(r[0], r[1]) for r in A.aid_matches(spark, root)
                 .select("affected_message_id", "volunteer_message_id").collect()}
    got_dead = {r[0]: r[1] for r in A.aid_dead_letters(spark, root).select("message_id", "retry_count").collect()}
    assert got_pairs == pairs
    assert got_dead == dead


def _msgs(spark, rows):
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    full = [(i, base + dt.timedelta(seconds=s), side, f"{side[0].upper()}-{i}", "n", "Water", "Water bottle", city,
             None, None, None, auto) for i, s, side, city, auto in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_window_edges(spark):
    m = _msgs(spark, [(1, 0, "affected", "X", False), (2, 1, "affected", "X", None),
                      (3, 10, "volunteer", "X", True), (4, 11, "volunteer", "X", True),
                      (5, 12, "volunteer", "X", True), (6, 29.9, "affected", None, False),
                      (7, 30, "volunteer", None, True)])
    pairs = A.window_pairs(m)
    assert pairs.count() == 6
    unmatched = {r["message_id"] for r in A.window_unmatched(m).collect()}
    assert unmatched == {6, 7}


def test_retry_cases(spark):
    # request in window 0, volunteer in window 2 -> matched on attempt 3;
    # request in window 0, volunteer in window 3 -> dead with 3 attempts.
    m = _msgs(spark, [(1, 0, "affected", "A", False), (2, 60, "volunteer", "A", True),
                      (3, 0, "affected", "B", False), (4, 90, "volunteer", "B", True),
                      (5, 0, "affected", "C", False), (6, 1, "volunteer", "C", True),
                      (7, 30, "volunteer", "C", True)])
    matched, dead = A.retry_match(m)
    pairs = {(r["affected_message_id"], r["volunteer_message_id"]) for r in A.match_records(matched).collect()}
    assert pairs == {(1, 2), (5, 6)}
    assert {r["message_id"]: r["retry_count"] for r in A.format_failures(dead).collect()} == {3: 3, 4: 3, 7: 3}
    notes = A.format_notifications(A.match_records(matched)).collect()
    assert {r["match_id"] for r in notes} == {"A-1", "A-5"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_effectiveness_adds_up_the_walk(spark, sf):
    pdf = pd.read_parquet(f"{sf_dir(sf)}/aid_messages.parquet").drop_duplicates("message_id")
    pairs, dead = walk(pdf)
    partners = defaultdict(int)
    for request, _ in pairs:
        partners[request] += 1
    want = defaultdict(lambda: [0] * 5)
    for r in pdf.itertuples():
        row = want[r.necessity, r.specific_need, None if pd.isna(r.city) else r.city]
        row[r.side == "volunteer"] += 1
        if r.side == "affected":
            row[2] += r.message_id in partners
            row[3] += r.message_id in dead
            row[4] += partners[r.message_id]
    got = A.aid_match_effectiveness(spark, sf_dir(sf))
    assert rows_of(got.select(*A.KEY, "requests", "volunteers", "matched_requests", "unmet_requests", "pairs")) == sorted(
        [(*k, *v) for k, v in want.items()], key=repr)


def test_waiting_time_and_rates(spark, scratch):
    def message(i, second, side, need, attempts=None):
        when = dt.datetime(2026, 3, 1, 12, second // 60, second % 60)
        return i, when, side, f"x{i}", None, "Food", need, None, None, None, attempts, None

    rows = [message(1, 5, "affected", "rice"), message(2, 29, "affected", "rice"), message(3, 70, "volunteer", "rice"),
            message(4, 75, "affected", "rice"), message(5, 0, "affected", "oil", 2), message(6, 40, "volunteer", "oil"),
            message(7, 0, "volunteer", "salt"), message(7, 0, "volunteer", "salt")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/aid_messages.parquet")
    got = {r.specific_need: tuple(r)[3:] for r in A.aid_match_effectiveness(spark, scratch).collect()}
    assert got == {"rice": (3, 1, 3, 0, 3, 1.0, 40.0), "oil": (1, 1, 0, 1, 0, 0.0, None), "salt": (0, 1, 0, 0, 0, None, None)}
