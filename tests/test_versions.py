"""Stored tables and the loads that write them; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

from tessera.plans import districts

from conftest import sf_dir

SCHEMA = "id int, day string, value string"


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def test_map_features_form_one_document(spark, scratch):
    rows = districts.district_map_features(spark, sf_dir("sf0.001"), folder=scratch)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{scratch}/features.geojson/part-*")))
    document = json.loads(text)
    assert document["type"] == "FeatureCollection"
    assert document["features"] == [json.loads(r.feature) for r in rows.orderBy("district_id").collect()]
