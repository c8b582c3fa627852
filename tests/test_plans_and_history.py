"""Catalogue history, study plans and trip proposals on rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from tessera.plans.course_files import course_history, course_periods
from tessera.plans.recommend import study_plans
from tessera.plans.trips import propose_trips

from conftest import rows_of


def test_periods_of_a_course(spark):
    def line(day, course, title, file="a", no=2, hours=1.0):
        return date(2026, 3, day), file, no, course, title, "p", hours, None, "true"

    nan = float("nan")
    rows = [line(1, "x", "T"), line(2, "x", "T"), line(5, "x", "T"), line(6, "x", "U"), line(7, "y", "Y"), line(8, "x", "U"),
            line(8, "x", "old", no=1), line(8, "x", "older", file="A", no=9), line(1, "y", "Y"), line(9, "", "none"), line(2, None, "none"),
            line(8, "z", "Z", hours=nan), line(9, "z", "Z", hours=nan)]
    lines = spark.createDataFrame(rows, "day date, file_name string, line_no long, training_object_id string, training_title string, "
                                        "training_provider string, training_hours double, language string, training_active string")
    got = sorted((r.course_id, r.valid_from.day, r.valid_to.day, r.catalogue_days, r.change, r.is_current, r.training_title)
                 for r in course_periods(lines).collect())
    assert got == [("x", 1, 5, 3, "new", False, "T"), ("x", 6, 6, 1, "changed", False, "U"), ("x", 8, 8, 1, "returned", False, "U"),
                   ("y", 1, 1, 1, "new", False, "Y"), ("y", 7, 7, 1, "returned", False, "Y"), ("z", 8, 9, 2, "new", True, "Z")]


def test_study_plans(spark):
    def courses(employee, budget, *hours):
        return [(employee, budget, rank, f"c{rank}", f"t{rank}", h) for rank, h in enumerate(hours, 1)]

    inf, nan = float("inf"), float("nan")
    rows = [*courses(1, 10, 8.0, 4.0, 2.0), *courses(2, None, 1.0, 0.0), *courses(3, -5, 0.0), *courses(4, 3, 4.0),
            *courses(5, 9, inf, nan, None, -1.0, 2.5)]
    candidates = spark.createDataFrame(rows[::-1], "employee_id long, available_hours long, pool_rank int, course_id string, title string, hours double")
    got = sorted(map(tuple, study_plans(candidates).collect()))
    assert got == [(1, 1, "c1", "t1", 8.0, 2.0), (1, 2, "c3", "t3", 2.0, 0.0), (2, 1, "c2", "t2", 0.0, 0.0), (3, 1, "c1", "t1", 0.0, 0.0),
                   (5, 1, "c5", "t5", 2.5, 6.5)]


def test_trip_proposals(spark):
    def summary(place):
        return f"Destino Elegido: {place}\nIntereses Clave en Destino: arte"

    chat = [("t1", 1, "assistant", summary("Roma"), 1), ("t1", 2, "assistant", summary(" ROMA"), 2), ("t1", 3, "user", "ok", 3),
            ("t2", 1, "model", summary("Roma"), 9), ("t3", 1, "model", summary("Oslo"), 1), ("t4", 1, "model", "hello", 1),
            ("t5", 1, "model", summary("Rom\u00e1"), 1)]
    messages = spark.createDataFrame([(t, n, r, c, datetime(2026, 3, d, 23, 59)) for t, n, r, c, d in [*chat, chat[0]]],
                                     "thread_id string, turn int, role string, content string, sent_at timestamp")
    trips = spark.createDataFrame([
        ("Roma", date(2026, 3, 3), 1, 1.0, 1.0), ("Roma", date(2026, 3, 4), 5, None, None), ("roma ", date(2026, 3, 5), 50, 20.004, None),
        ("Roma", date(2026, 3, 6), None, 20.0, 50.0), ("Roma", date(2026, 3, 10), 90, None, None), (None, date(2026, 3, 9), 1, 1.0, 1.0)],
        "city string, depart date, cheapest_flight long, cheapest_hotel double, cheapest_car double")
    assert rows_of(propose_trips(messages, trips)) == rows_of(spark.createDataFrame([
        ("t1", "ROMA", 4, "roma ", date(2026, 3, 5), 50, 20.004, None, 70.004), ("t2", "Roma", 1, "Roma", date(2026, 3, 10), 90, None, None, 90.0),
        ("t3", "Oslo", 0, *[None] * 6), ("t5", "Rom\u00e1", 0, *[None] * 6)],
        "a string, b string, c long, d string, e date, f long, g double, h double, i double"))
