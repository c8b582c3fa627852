"""The district profile and the districts of metro entrances, on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from tessera.plans.districts import entrance_districts_from, profile_from


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


@pytest.fixture()
def districts(spark):
    # The first has a hole; the second overlaps the first's right edge.
    return spark.createDataFrame([
        (1, "Álamo", ["46001", "46002"], [[square(0.0, 0.0, 1.0, 1.0), square(0.25, 0.25, 0.5, 0.5)]], 900.0),
        (2, "Bosque", ["46002"], [[square(0.75, 0.0, 2.0, 1.0)]], None),
        (3, "Cumbre", [], None, 700.0)],
        "district_id long, name string, postcodes array<string>, shape array<array<array<array<double>>>>, rent_monthly double")


@pytest.fixture()
def places(spark):
    def entrance(no, x, y):
        return (no, "metro_entrances", f"m{no}", None, None, None, (x, y))

    def hospital(no, code, funding, kind="Hospital"):
        return (no, "hospitals", f"h{no}", code, funding, kind, None)

    return spark.createDataFrame([
        entrance(1, 0.1, 0.1), entrance(2, 0.3, 0.3), entrance(3, 0.875, 0.5), entrance(4, 1.5, 0.5), entrance(5, 9.0, 9.0),
        entrance(6, 0.0, 0.5), hospital(7, "1", "Privada"), hospital(8, "01", None), hospital(9, "1", "Privada"),
        hospital(10, "2", "Privada", "Centro"), hospital(11, None, "Privada")],
        "record_no long, dataset string, name string, district_code string, funding string, kind string, geo_point struct<lon:double,lat:double>")


def test_entrances_in_holes_on_edges_and_in_overlaps(districts, places):
    got = {r.record_no: r.district_id for r in entrance_districts_from(places, districts).collect()}
    assert got == {1: 1, 2: None, 3: 1, 4: 2, 5: None, 6: None}


def test_profile(spark, districts, places):
    early, late = datetime(2026, 3, 1), datetime(2026, 3, 2)
    schools = spark.createDataFrame([
        (1, "a", "46001", "PRIVADO", early), (1, "a", "46001", "PÚBLICO", late), (2, "b", " 46002 ", "CONCERTADO", early),
        (3, "c", "46002", "Público", early), (4, " ", "46001", "PÚBLICO", early), (5, "e", "99999", "PÚBLICO", early)],
        "school_id long, name string, postcode string, regime string, loaded_at timestamp")

    def page(no, at, change):
        cells = "".join(f"<td>{x}</td>" for x in ("Alamo", "10,5 €/m2", "1 %", "2 %", change, "12", "3"))
        return (no, at, f"<table><tr><th>Distrito</th></tr><tr>{cells}</tr></table>")

    pages = spark.createDataFrame([page(1, late, "+ 5,0 %"), page(2, early, "+ 9,0 %")], "page_id long, fetched_at timestamp, html string")
    want = [(1, "Álamo", 900.0, "+ 5,0 %", 3, "Privada, No especificado", 2, 1, 0, 1),
            (2, "Bosque", None, None, None, None, 1, 0, 0, 1),
            (3, "Cumbre", 700.0, None, None, None, 0, 0, 0, 0)]
    for register in (schools, schools.union(schools)):
        assert [tuple(r) for r in profile_from(districts, register, places, pages).orderBy("district_id").collect()] == want
