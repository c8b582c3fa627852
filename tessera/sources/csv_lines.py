"""Catalogue CSV files stored as physical lines, and their validation.

Two readings of the same lines:

* line-based validation (:func:`validate_lines`): every physical line is one
  candidate record, parsed alone in an
  Arrow-batched UDF, then accepted or rejected with a reason;
* record-based reading (:func:`read_records`): each file's lines joined in
  order form one CSV text whose quoted fields may span lines.

Files are independent, so the record reader works one file per group.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.inference import row_slices

# The 17 catalogue fields, in file order.
COURSE_FIELDS = ("training_title", "training_provider", "training_object_id", "training_type", "training_active",
                 "training_description", "training_subject", "training_hours", "area_formacion", "subarea_formacion",
                 "keyword", "language", "tipo_formacion", "loadtime", "load_date", "date_processed",
                 "processing_timestamp")
HOURS = COURSE_FIELDS.index("training_hours")

DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
# One field with what ends it.  Only a quote at the field's start opens quoted text.
_FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)(?:"([^,\n]*)|\Z)|([^,\n]*))(,|\n|\Z)')


def split_records(text: str) -> Iterator[tuple[int, list[str]]]:
    """(offset, fields) of each CSV record.  A quote that is never closed runs to the end of the text."""
    start, fields, at = 0, [], 0
    while True:
        found = _FIELD.match(text, at)
        quoted, rest, plain, end = found.groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"') + (rest or ""))
        at = found.end()
        if end == ",":
            continue
        yield start, fields
        if not end or at >= len(text):
            return
        start, fields = at, []


def _parse_one(line: str | None) -> list[str | None]:
    """``[reason, hours, field_1 .. field_17]``; reason is null when the
    line is accepted, and hours is the parsed number as text."""
    text = (line or "").strip()
    if not text:
        return ["blank"]
    _, row = next(split_records(text))
    if len(row) < len(COURSE_FIELDS):
        return ["too_few_fields"]
    fields = [f.strip() for f in row[: len(COURSE_FIELDS)]]
    hours = fields[HOURS] or "0"
    if not re.fullmatch(DECIMAL, hours):
        return ["bad_hours"]
    return [None, repr(float(hours))] + fields


@F.pandas_udf(T.ArrayType(T.StringType()))
def parse_line(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Parse physical lines (see :func:`_parse_one`)."""
    for lines in row_slices(batches):
        yield pd.Series([_parse_one(x) for x in lines.tolist()], dtype=object)


def validate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(line_id, file_name, line_no, line)`` rows into accepted
    records and rejects.  Line 1 of each file (the header) is in neither."""
    # Spark copies a deterministic function into the filter below and would parse every line twice.
    body = lines.where(F.col("line_no") != 1).withColumn("_p", parse_line.asNondeterministic()(F.col("line")))
    reason = F.get(F.col("_p"), 0)
    accepted = body.where(reason.isNull()).select(
        "file_name", "line_no",
        *[(F.get(F.col("_p"), 1).cast("double") if i == HOURS else F.get(F.col("_p"), i + 2)).alias(name)
          for i, name in enumerate(COURSE_FIELDS)])
    rejects = body.where(reason.isNotNull()).select("line_id", "file_name", "line_no", reason.alias("reason"), "line")
    return accepted, rejects


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


RECORD_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("first_line_no", T.LongType())]
                             + [T.StructField(n, T.StringType()) for n in COURSE_FIELDS])


def _records_of_file(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("line_no")
    numbers, lines = pdf["line_no"].tolist(), pdf["line"].tolist()
    starts = list(accumulate((len(x) + 1 for x in lines), initial=0))
    header: list[str] | None = None
    rows = []
    for offset, fields in split_records("\n".join(lines)):
        if fields == [""] or len(fields) == 1 and not fields[0].strip():
            continue
        if header is None:
            header = [f.strip() for f in fields]
            continue
        named = dict(zip(header, fields))
        rows.append([pdf["file_name"].iloc[0], numbers[bisect_right(starts, offset) - 1], *map(named.get, COURSE_FIELDS)])
    return pd.DataFrame(rows, columns=[f.name for f in RECORD_SCHEMA.fields])


def read_records(lines: DataFrame) -> DataFrame:
    """CSV records of every file, with the physical line each starts on.

    ``training_hours`` is a double, null when empty or not a number; other
    fields stay untrimmed text.
    """
    recs = (lines.select("file_name", "line_no", "line").groupBy("file_name")
            .applyInPandas(_records_of_file, RECORD_SCHEMA))
    return recs.withColumn("training_hours", F.when(F.trim("training_hours").rlike(f"^{DECIMAL}$"),
                                                       F.trim("training_hours").cast("double")))
