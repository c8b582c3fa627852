"""Requests to the applications and arriving files; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.plans import accounts, recommend

from conftest import rows_of, sf_dir

REQUEST = ("request_id long, received_at timestamp, kind string, user_id string, username string, email string, password_hash string, "
           "employee_id long, description string, embedding array<double>, experience_level long, processed_at string")


def requests(spark, folder, *rows):
    rows = [(i, dt.datetime(2026, 3, 1, 0, i), *(r.get(c.split()[0]) for c in REQUEST.split(", ")[2:])) for i, r in enumerate(rows)]
    spark.createDataFrame(rows, REQUEST).write.parquet(f"{folder}/app_requests.parquet")


def test_sign_ups_must_be_new(spark, scratch):
    def person(kind, user_id, username, email):
        return {"kind": kind, "user_id": user_id, "username": username, "email": email}

    requests(spark, scratch, person("user", "1", "ana", "ana@x.test"), person("signup", "2", "eva", "ANA@x.test"),
             person("signup", "2", "eva", "eva@x.test"), person("signup", "3", "eva", "leo@x.test"),
             person("signup", "4", "leo", "leo@x.test"), person("signup", None, "max", "max@x.test"))
    assert sorted(r.request_id for r in accounts.registration_unique(spark, scratch).collect()) == [2, 4]


def test_profile_changes_keep_what_they_do_not_name(spark, scratch):
    def change(employee, text, level=None):
        return {"kind": "profile_change", "employee_id": employee, "description": text, "experience_level": level}

    requests(spark, scratch, change(1, "older", 9), change(1, "newer"), change(2, ""), change(7, "nobody"))
    (spark.createDataFrame([(1, "a", [0.5], 3, "then"), (2, "b", None, 4, "then")],
                           "employee_id long, description string, embedding array<double>, experience_level long, processed_at string")
     .write.parquet(f"{scratch}/employees.parquet"))
    assert rows_of(accounts.employee_profile_update(spark, scratch)) == [(1, "newer", (0.5,), 3, "then"), (2, "b", None, 4, "then")]
    assert rows_of(accounts.profile_update_unmatched(spark, scratch)) == [(7,)]


def test_a_search_for_a_course_text_finds_that_course(spark):
    courses = spark.read.parquet(f"{sf_dir('sf0.001')}/courses.parquet")
    texts = courses.where("level_min IS NOT NULL").select(F.col("course_id").alias("query_id"), F.col("description").alias("text"), F.col("level_min").alias("level"))
    odd = spark.createDataFrame([("blank", "  ", 3), ("level", "text", 12)], "query_id string, text string, level int")
    found, rejects = recommend.search_courses(texts.unionByName(odd), courses)
    best = found.groupBy("query_id").agg(F.max("similarity").alias("best"), F.max(F.when(F.col("query_id") == F.col("course_id"), F.col("similarity"))).alias("own"))
    assert best.count() == texts.count() and best.where("own IS NULL OR own < best").isEmpty()
    assert sorted((r.query_id, r.reason) for r in rejects.collect()) == [("blank", "blank_text"), ("level", "unknown_level")]
