"""Quantiles against NumPy, on rows made for the tests."""

from __future__ import annotations

import math

import numpy as np

from tessera.operators.quantiles import exact_quantiles
from tessera.plans.orders import describe_columns


def test_quantiles_over_many_ranges(spark):
    rng = np.random.default_rng(3)
    columns = {"spread": rng.normal(size=5000), "ties": rng.integers(0, 3, 4001), "one": [7.0], "two": [1.0, 2.0],
               "constant": np.ones(999), "odd": [-math.inf, -0.0, 0.0, 5.0, math.inf]}
    rows = [(name, float(x)) for name, xs in columns.items() for x in xs] + [("ties", None), ("none", None)]
    wanted = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    got = {(r.name, r.probability): r.quantile for r in exact_quantiles(spark.createDataFrame(rows, "name string, x double"), wanted).collect()}
    assert len(got) == len(columns) * len(wanted)
    for (name, q), value in got.items():
        if name == "odd":
            assert value == {0.0: -math.inf, 0.1: -math.inf, 0.999: math.inf, 1.0: math.inf}.get(q, 0.0)
        else:
            assert math.isclose(value, np.quantile(columns[name], q), abs_tol=1e-12), (name, q)


def test_columns_without_values(spark):
    for rows in ([], [(None, 3), (None, 5)]):
        table = spark.createDataFrame(rows, "`a.b` double, name int")
        got = {r[0]: tuple(r)[1:] for r in describe_columns(table, ["a.b", "name"]).collect()}
        assert got["a.b"] == (0, *[None] * 7)
        assert got["name"] == ((2, 4.0, math.sqrt(2), 3.0, 3.5, 4.0, 4.5, 5.0) if rows else (0, *[None] * 7))
