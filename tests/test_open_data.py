"""Facilities from JSON documents of every form, made up for the tests."""

from __future__ import annotations

import json

import pytest

from tessera.plans.open_data import load_facilities, open_data_load

from conftest import rows_of, sf_dir

LANDED = "file_id long, source string, dataset string, download_no int, content binary"
RECORDS = [{"nombre": "A", "coddistrit": 7, "geo_point_2d": {"lon": 1.5, "lat": 2}}, {"denominacion": " B ", "codpos": "007"}]


def test_all_forms_give_the_same_records(spark, scratch):
    features = [{"type": "Feature", "properties": {"nombre": "A", "coddistrit": "7"}, "geometry": {"type": "Point", "coordinates": [1.5, 2]}},
                {"type": "Feature", "properties": RECORDS[1], "geometry": None}]
    documents = [RECORDS, {"total_count": 2, "results": RECORDS}, {"type": "FeatureCollection", "features": features}]
    rows = [(i, f"p{i}", "schools", 1, json.dumps(d).encode()) for i, d in enumerate(documents)]
    rows.append((9, "single", "schools", 1, json.dumps(RECORDS[0]).encode()))
    got = load_facilities(spark, spark.createDataFrame(rows, LANDED), f"{scratch}/t")
    first, second = ("A", None, "7", None, None, None, 1.5, 2.0), (" B ", "007", None, None, None, None, None, None)
    want = [(i, n, f"p{i}", "schools", *r) for i in range(3) for n, r in enumerate((first, second))]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [*want, (9, 0, "single", "schools", *first)]


def _plain(files):
    """The same load in plain Python."""
    loads = {}
    for f in files:
        if f["dataset"] == "cv":
            continue
        try:
            doc = json.loads(f["content"].decode())
        except ValueError:
            doc = None
        stated, items = None, None
        if isinstance(doc, list):
            items = doc
        elif isinstance(doc, dict):
            stated = doc.get("total_count")
            items = doc["results"] if isinstance(doc.get("results"), list) else [doc]
            if doc.get("type") == "FeatureCollection":
                items = [{**x["properties"], "geo_point_2d": x["geometry"] and dict(zip(("lon", "lat"), x["geometry"]["coordinates"]))}
                         for x in doc["features"]]
        loads.setdefault((f["source"], f["dataset"]), {}).setdefault(f["download_no"], []).append((f["file_id"], stated, items))
    for (source, dataset), numbers in loads.items():
        for _, pages in sorted(numbers.items(), reverse=True):
            if all(i is not None for *_, i in pages) and all(s in (None, sum(len(i) for *_, i in pages)) for _, s, _ in pages):
                for file_id, _, items in pages:
                    for n, r in enumerate(items):
                        name = next((r[k] for k in ("dlibre", "nombre", "denominacion") if r.get(k) is not None), None)
                        texts = [None if r.get(k) is None else str(r[k]) for k in ("codpos", "coddistrit", "tipo", "financiaci", "regimen")]
                        where = r.get("geo_point_2d") or {}
                        yield file_id, n, source, dataset, name, *texts, where.get("lon"), where.get("lat")
                break


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_load_equals_a_plain_version(spark, size):
    root = sf_dir(size)
    files = [r.asDict() for r in spark.read.parquet(f"{root}/landed_files.parquet").collect()]
    assert rows_of(open_data_load(spark, root)) == sorted(_plain(files), key=repr) != []
