"""Requests that change stored people: sign-ups of travellers and enriched profiles of employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keyed import insert_unique, pick_per_key, update_matched
from tessera.sources.tables import read_table

ACCOUNT = ("user_id", "username", "email")
PROFILE = ("description", "embedding", "experience_level", "processed_at")
ARRIVAL = ("received_at", "request_id")


def requests(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_table(spark, root, "app_requests").where(F.col("kind") == kind)


def registration_unique(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups, in order of arrival, whose id, name and email are all given and not taken yet.

    An email is taken in any case of its letters.
    """
    def keyed(kind: str) -> DataFrame:
        return requests(spark, root, kind).select(*ARRIVAL, *ACCOUNT, "password_hash", F.lower("email").alias("_email"))

    accepted, _ = insert_unique(keyed("user"), keyed("signup"), ["user_id", "username", "_email"], ARRIVAL, required=ACCOUNT)
    return accepted.select("request_id", "received_at", *ACCOUNT, "password_hash")


def profile_updates(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The employees with their latest profile change applied, and the ids of changes that match nobody.

    A change leaves out what it does not know: null or empty fields keep the stored value.
    """
    changes = requests(spark, root, "profile_change").select("employee_id", *ARRIVAL, *PROFILE)
    latest = pick_per_key(changes, ["employee_id"], ARRIVAL, latest=True)
    return update_matched(read_table(spark, root, "employees"), latest, ["employee_id"], PROFILE, keep_blank=True)


def employee_profile_update(spark: SparkSession, root: str) -> DataFrame:
    """All employees after the profile changes; none is inserted."""
    return profile_updates(spark, root)[0]


def profile_update_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Ids of profile changes that match no employee."""
    return profile_updates(spark, root)[1]
