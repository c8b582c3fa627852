"""Catalogue lines are parsed once, in parts of a bounded number of rows."""

from __future__ import annotations

import pandas as pd

from tessera.operators.inference import HashingEmbedder, embed, row_slices
from tessera.sources.csv_lines import COURSE_FIELDS, validate_lines


def test_accepted_lines_are_parsed_once(spark):
    line = ",".join("2.5" if name == "training_hours" else name for name in COURSE_FIELDS)
    lines = spark.createDataFrame([(n, "f.csv", n, line if n % 2 else "short") for n in range(1, 8)],
                                  "line_id long, file_name string, line_no long, line string")
    accepted, rejects = validate_lines(lines)
    assert [(r.line_no, r.training_hours) for r in accepted.orderBy("line_no").collect()] == [(3, 2.5), (5, 2.5), (7, 2.5)]
    assert [(r.line_no, r.reason) for r in rejects.orderBy("line_no").collect()] == [(n, "too_few_fields") for n in (2, 4, 6)]
    plan = accepted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_models_get_bounded_parts(spark):
    batches = [pd.Series(range(2500)), pd.Series([], dtype=int), pd.Series(range(3))]
    assert [len(x) for x in row_slices(iter(batches))] == [1000, 1000, 500, 3]

    class Counting(HashingEmbedder):
        def embed(self, texts):
            return [[float(len(texts))]] * len(texts)

    got = embed(spark.range(2500).coalesce(1).selectExpr("id", "cast(id as string) t"), "t", Counting).orderBy("id").collect()
    assert [r.embedding[0] for r in got] == [1000.0] * 2000 + [500.0] * 500
