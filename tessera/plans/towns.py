"""Place names for message locations, and points for town names, from a gazetteer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import maybe_broadcast, read_table

# Degrees; places are looked up by the grid cells that their boxes touch.
CELL = 0.1
# A point in several boxes belongs to the first of these kinds.
KINDS = ("city", "town", "village")


def _cell(degrees: Column) -> Column:
    return F.floor(degrees / CELL)


def geocode_towns(spark: SparkSession, root: str) -> DataFrame:
    """Each aid message with the place that its location lies in and the point of the town it names."""
    messages = read_table(spark, root, "aid_messages").select("message_id", "city", "location")
    return geocode(messages.dropDuplicates(["message_id"]), read_table(spark, root, "gazetteer"))


def geocode(messages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``place`` and ``kind`` for the location, and ``city_latitude`` and ``city_longitude`` for the city's name.

    Of several boxes around a location the first kind of ``KINDS`` wins, then the
    nearest centre.  Of several places with one name the first kind wins, then the
    smallest id.  What the gazetteer does not know is null.
    """
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    places = gazetteer.where(F.col("kind").isin(*KINDS)).withColumn("order", order)
    boxes = (places.withColumn("row", F.explode(F.sequence(_cell(F.col("lat_min")), _cell(F.col("lat_max")))))
             .withColumn("column", F.explode(F.sequence(_cell(F.col("lon_min")), _cell(F.col("lon_max")))))
             .groupBy("row", "column").agg(F.collect_list(F.struct(*places.columns)).alias("boxes")))
    points = places.groupBy(F.col("name").alias("city")).agg(
        F.min_by(F.struct("latitude", "longitude"), F.struct("order", "place_id")).alias("point"))

    lat, lon = F.col("location.latitude"), F.col("location.longitude")
    around = F.filter("boxes", lambda p: lat.between(p["lat_min"], p["lat_max"]) & lon.between(p["lon_min"], p["lon_max"]))
    # A degree of longitude is shorter than one of latitude.
    best = F.array_min(F.transform(around, lambda p: F.struct(
        p["order"], F.hypot(lat - p["latitude"], (lon - p["longitude"]) * F.cos(F.radians(lat))), p["place_id"],
        p["name"].alias("name"), p["kind"].alias("kind"))))
    located = (messages.select("message_id", "city", "location", _cell(lat).alias("row"), _cell(lon).alias("column"))
               .join(maybe_broadcast(boxes), ["row", "column"], "left").withColumn("best", best))
    return located.join(maybe_broadcast(points), "city", "left").select(
        "message_id", "city", lat.alias("latitude"), lon.alias("longitude"), F.col("best.name").alias("place"),
        F.col("best.kind").alias("kind"), F.col("point.latitude").alias("city_latitude"),
        F.col("point.longitude").alias("city_longitude"))
