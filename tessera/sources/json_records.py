"""Records of JSON documents, whichever way a provider wraps them.

A document is a list of records, an object that lists them (a page of results), a
GeoJSON feature collection, or a single record.  All forms give the same records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import json_value


def _at(value: str | Column, path: str, kind: str) -> Column:
    return F.try_variant_get(value, path, kind)


def field_text(record: Column, *names: str) -> Column:
    """The first of some fields that is not null, as text."""
    return F.coalesce(*[_at(record, f"$.{name}", "string") for name in names])


def point(record: Column, geometry: Column, axis: int) -> Column:
    """Longitude (axis 0) or latitude (1), from the record's own point or from its geometry."""
    own = _at(record, f"$.geo_point_2d.{('lon', 'lat')[axis]}", "double")
    return F.coalesce(own, F.when(_at(geometry, "$.type", "string") == "Point", _at(geometry, f"$.coordinates[{axis}]", "double")))


def read_json_records(files: DataFrame, fields: dict[str, Callable[[Column, Column], Column]],
                      path: str = "$.results", total: str = "$.total_count", content: str = "content") -> DataFrame:
    """Parse each file's ``content`` (bytes) once into ``records``, a list in the file's order.

    ``fields`` says what to take from a record: functions of the record and its
    geometry, which is null outside feature collections.  ``path`` leads to the
    records of a page, ``total`` to the number of records that it states for all
    pages; that becomes ``stated``.  ``records`` is null where the file is not UTF-8
    text with exactly one JSON list or object.
    """
    text = F.col(f"`{content}`").cast("string")
    parsed = files.withColumn("__text", F.when(F.is_valid_utf8(text), text)).withColumn("__doc", json_value("__text"))
    is_object = _at("__doc", "$", "map<string,variant>").isNotNull()
    features = F.when(_at("__doc", "$.type", "string") == "FeatureCollection", _at("__doc", "$.features", "array<variant>"))
    items = F.coalesce(_at("__doc", "$", "array<variant>"), F.col("__features"), _at("__doc", path, "array<variant>"),
                       F.when(is_object, F.array("__doc")))
    parsed = parsed.withColumn("__features", features).withColumn("__items", items)

    def take(item: Column) -> Column:
        wrapped = F.col("__features").isNotNull()
        record = F.when(wrapped, _at(item, "$.properties", "variant")).otherwise(item)
        geometry = F.when(wrapped, _at(item, "$.geometry", "variant"))
        return F.struct(record.alias("record"), geometry.alias("geometry"))

    flat = F.transform(F.transform("__items", take), lambda r: F.struct(
        *[make(r["record"], r["geometry"]).alias(name) for name, make in fields.items()]))
    return parsed.withColumn("records", flat).withColumn("stated", _at("__doc", total, "long")).drop(
        "__text", "__doc", "__features", "__items")
