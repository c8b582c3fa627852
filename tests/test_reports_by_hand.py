"""Price history, travel wishes, the JSON feed and place names on rows made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from tessera.plans.catalog import json_feed_from, write_json_feed
from tessera.plans.chat import preferences_from
from tessera.plans.districts import price_history_from
from tessera.plans.towns import geocode


def test_price_history(spark):
    def at(day, hour):
        return datetime(2026, 3, day, hour)

    prices = spark.createDataFrame([
        ("A", at(1, 8), 1, 1, 10.0), ("A", at(1, 9), 2, 2, 99.0), ("A", at(1, 9), 2, 1, 20.0), ("A", at(4, 9), 3, 1, 25.0),
        ("B", at(1, 8), 1, 2, 8.0), ("B", at(4, 9), 3, 2, 10.0), ("C", at(4, 9), 3, 3, 7.0), ("A", at(5, 9), 4, 1, None),
        ("Z", at(4, 9), 3, 4, 1.0)], "name_key string, fetched_at timestamp, page_id long, row_no int, price_m2 double")
    districts = spark.createDataFrame([(1, "\u00e1"), (2, "b"), (3, "c"), (3, "c")], "district_id long, name string")
    got = {(r.district_id, r.day.day): tuple(r)[3:] for r in price_history_from(prices, districts).collect()}
    assert got == {(1, 1): (20.0, None, None, None), (1, 4): (25.0, 20.0, 25.0, 1), (2, 1): (8.0, None, None, None),
                   (2, 4): (10.0, 8.0, 25.0, 1), (3, 4): (7.0, None, None, None)}


def test_travel_preferences(spark):
    def summary(place, wishes):
        return f"Destino Elegido: {place}\nIntereses Clave en Destino: {wishes}"

    rows = [("t1", 1, "u1", "assistant", summary("Roma", "vino")), ("t1", 3, "u1", "assistant", summary("ROMA", "Arte, arte,, Playa ")),
            ("t2", 1, "u1", "model", summary("Roma", "arte")), ("t3", 1, "u2", "model", summary("Roma", "")),
            ("t4", 1, "u2", "user", summary("Roma", "arte")), ("t5", 1, "u2", "model", summary("", "arte"))]
    msgs = spark.createDataFrame(rows, "thread_id string, turn int, user_id string, role string, content string")
    got = sorted(tuple(r) for r in preferences_from(msgs).collect())
    assert got == [("roma", "arte", 2, 1, 2 / 3), ("roma", "playa", 1, 1, 1 / 3)]


def test_json_feed_has_finite_numbers_only(spark, scratch):
    inf, nan = float("inf"), float("nan")
    rows = [("a", 1.5, [1.0, nan, -inf, None]), ("b", inf, []), ("c", nan, None), ("d", None, [2.0])]
    feed = json_feed_from(spark.createDataFrame(rows, "course_id string, hours double, embedding array<double>"))
    want = {"a": (1.5, [1.0, None, None, None]), "b": (None, []), "c": (None, None), "d": (None, [2.0])}
    assert {r.course_id: (r.hours, r.embedding) for r in feed.collect()} == want
    for _ in range(2):
        write_json_feed(feed, scratch + "/feed")
    stored = [json.loads(r.value) for r in spark.read.text(scratch + "/feed").collect()]
    assert len(stored) == 4 and {r["course_id"]: (r["hours"], r["embedding"]) for r in stored} == want


def test_places_of_locations_and_names(spark):
    places = spark.createDataFrame([
        (1, "Big", "city", 39.5, 0.0, 39.3, 39.7, -0.2, 0.2), (2, "Small", "village", 39.4, 0.1, 39.38, 39.42, 0.08, 0.12),
        (3, "Small", "village", 38.0, 1.0, 37.98, 38.02, 0.98, 1.02), (4, "Near", "village", 38.01, 1.0, 37.98, 38.03, 0.98, 1.02)],
        "place_id long, name string, kind string, latitude double, longitude double, lat_min double, lat_max double, lon_min double, lon_max double")
    messages = spark.createDataFrame([(1, "Small", (39.4, 0.1)), (2, "Big", (38.009, 1.0)), (3, "None", (10.0, 10.0)), (4, None, None)],
                                     "message_id long, city string, location struct<latitude double, longitude double>")
    got = {r.message_id: (r.place, r.kind, r.city_latitude) for r in geocode(messages, places).collect()}
    assert got == {1: ("Big", "city", 39.4), 2: ("Near", "village", 39.5), 3: (None, None, None), 4: (None, None, None)}
