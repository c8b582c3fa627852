"""CSV records, serial ids, model failures and order streams on rows built here."""

from __future__ import annotations

from tessera.operators.inference import embed
from tessera.operators.keyed import assign_ids
from tessera.sources.csv_lines import COURSE_FIELDS, read_records, validate_lines
from tessera.streaming.orders import order_stream_chain


def record(**fields: str) -> str:
    return ",".join(fields.get(name, "x") for name in COURSE_FIELDS)


def test_records_survive_long_fields_and_open_quotes(spark):
    lines = [",".join(COURSE_FIELDS), record(training_title='"a ""b"", c', training_hours="nan").replace(", c,", ", c"), 'd",' + "x," * 15 + "x",
             "", record(training_title="y" * 200_000, training_hours="2.5"), record(training_title='"open', training_hours="1"), "end"]
    table = spark.createDataFrame([(i, "f", i, x) for i, x in enumerate(lines, 1)], "line_id long, file_name string, line_no long, line string")
    got = read_records(table).orderBy("first_line_no").collect()
    assert [r.first_line_no for r in got] == [2, 5, 6]
    assert len(got[1].training_title) == 200_000 and got[1].training_hours == 2.5
    assert got[2].training_title.endswith("end")


def test_hours_must_be_decimal_numbers(spark):
    lines = ["head", *(record(training_hours=h) for h in ("", "3", "1.50", "nan", "1_000", "inf")), " ", "a,b"]
    table = spark.createDataFrame([(i, "f", i, x) for i, x in enumerate(lines, 1)], "line_id long, file_name string, line_no long, line string")
    accepted, rejects = validate_lines(table)
    assert [r.training_hours for r in accepted.orderBy("line_no").collect()] == [0.0, 3.0, 1.5]
    assert [r.reason for r in rejects.orderBy("line_no").collect()] == ["bad_hours"] * 3 + ["blank", "too_few_fields"]


def test_serial_ids_of_a_large_table(spark, scratch):
    rows = spark.range(1_000_000).selectExpr("id * 7919 % 1000003 AS k", "repeat(cast(id AS string), 5) AS payload")
    assign_ids(rows, ["k"]).write.parquet(scratch + "/ids")
    stored = spark.read.parquet(scratch + "/ids")
    stored.createOrReplaceTempView("numbered")
    wrong = spark.sql("SELECT count(*) n FROM (SELECT serial_id, row_number() OVER (ORDER BY k) r FROM numbered) WHERE serial_id <> r")
    assert stored.count() == 1_000_000 and wrong.first().n == 0


def test_a_failing_row_fails_alone(spark):
    class FailsOnOne:
        def embed(self, texts):
            if "bad" in texts:
                raise ValueError("bad")
            return [[1.0] for _ in texts]

    docs = spark.createDataFrame([("a",), ("bad",), ("b",)], "text string").coalesce(1)
    assert [r.embedding for r in embed(docs, "text", FailsOnOne).collect()] == [[1.0], None, [1.0]]


def test_order_stream_reads_files_and_folders(spark, scratch):
    row = [(1, 1234, "pen", 3, 200.0, 1772366400.5)]
    orders = spark.createDataFrame(row, "record_offset long, order_id int, product string, quantity int, price double, ts_seconds double")
    orders.write.parquet(scratch + "/shop_orders.parquet")
    assert order_stream_chain(spark, scratch).count() == 1
