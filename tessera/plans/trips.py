"""Trips on offer for the destinations that travellers settled on."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import strip_ws
from tessera.plans.chat import summary_fields
from tessera.plans.offers import trip_cost_calendar
from tessera.sources.tables import read_table

PRICES = ("cheapest_flight", "cheapest_hotel", "cheapest_car")


def _place(name: str) -> Column:
    return F.lower(strip_ws(name))


def propose_trips(messages: DataFrame, trips: DataFrame) -> DataFrame:
    """Per conversation with a final summary, the best-value trip to its destination that starts after its last day.

    Trips that offer more of flight, hotel and car come first, then cheaper ones, then
    earlier ones.  Conversations that ask for the same place on the same day share one
    search, so a popular destination costs no more than its days.
    """
    settled = summary_fields(messages).where("is_final").groupBy("thread_id").agg(F.max_by("destination", "turn").alias("destination"))
    # Days are counted in UTC, whatever the time zone of the session.
    ends = messages.groupBy("thread_id").agg(
        F.date_from_unix_date(F.floor(F.unix_seconds(F.max("sent_at")) / 86400).cast("int")).alias("asked"))
    wishes = settled.join(ends, "thread_id").withColumn("place", _place("destination"))

    total = reduce(add, [F.coalesce(F.col(p).cast("double"), F.lit(0.0)) for p in PRICES])
    kinds = reduce(add, [F.col(p).isNotNull().cast("int") for p in PRICES])
    priced = trips.select(_place("city").alias("place"), "city", "depart", *PRICES, total.alias("total"), kinds.alias("kinds"))
    rank = F.struct(-F.col("kinds"), F.round("total", 2), "depart", "city")
    best = (wishes.select("place", "asked").distinct().join(priced, "place").where("depart > asked").groupBy("place", "asked")
            .agg(F.count(F.lit(1)).alias("trips"), F.min_by(F.struct("city", "depart", *PRICES, "total"), rank).alias("trip")))
    return wishes.join(best, ["place", "asked"], "left").select(
        "thread_id", "destination", F.coalesce("trips", F.lit(0).cast("long")).alias("trips"), "trip.*")


def trip_proposals(spark: SparkSession, root: str) -> DataFrame:
    """The best-value trip for every conversation that settled on a destination."""
    return propose_trips(read_table(spark, root, "chat_messages"), trip_cost_calendar(spark, root))
