"""Daily course catalogue files: validation, loads, counts and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.keyed import check_load, delete_keys, pick_per_key
from tessera.sources.csv_lines import COURSE_FIELDS, base_name, read_records, validate_lines
from tessera.sources.tables import read_table
from tessera.sources.versions import StoredTable, open_table

DEFAULT_DAY = dt.date(2026, 3, 2)


def course_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "course_lines")


def day_files(lines: DataFrame, run_date: dt.date) -> DataFrame:
    """Lines of the files named ``courses_<yyyyMMdd>.csv`` in any folder."""
    name = f"courses_{run_date:%Y%m%d}.csv"
    return lines.where(base_name(F.col("file_name")) == name)


def course_daily_load(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_DAY, table: str | None = None,
                      day_only: bool = False) -> DataFrame:
    """Load the run day's files into the course table and return the accepted records.

    Rejected lines go to ``<table>/rejects``, in place of those of an earlier run
    over the same files.  The load must have rows and all columns.  By default it
    replaces the whole table, with ``day_only`` just the load dates that it holds;
    the table is partitioned by load date.
    """
    accepted, rejects = validate_lines(day_files(course_lines(spark, root), run_date))
    stored = open_table(spark, table, "courses")
    StoredTable(spark, f"{stored.path}/rejects").replace_groups(rejects, ["file_name"])
    # The checked rows are those that are stored, so they are written before they are published.
    staged = StoredTable(spark, f"{stored.path}/staged")
    staged.replace(accepted)
    load = staged.read()
    check_load(load, COURSE_FIELDS)
    if day_only:
        stored.replace_groups(load, ["load_date"], ["load_date"])
    else:
        stored.replace(load, ["load_date"])
    return load


def course_csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected line of every file, with its reason."""
    return validate_lines(course_lines(spark, root))[1]


def course_csv_records(spark: SparkSession, root: str) -> DataFrame:
    """CSV records of every file; quoted fields may span lines."""
    return read_records(course_lines(spark, root))


def course_daily_counts(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Records whose load date is ``day``, with the overall record total."""
    recs = course_csv_records(spark, root)
    d = day.isoformat()
    return recs.agg(F.count_if(F.regexp_replace("load_date", r"(?U)^\s+|\s+$", "") == d).alias("day_rows"),
                    F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(day).alias("day"), "day_rows", "total_rows")


def day_export(records: DataFrame, run_date: dt.date, now: dt.datetime) -> DataFrame:
    stamp = now.isoformat()
    prefix = run_date.isoformat()
    day = records.where(F.regexp_replace("loadtime", r"(?U)^\s+|\s+$", "").startswith(prefix))
    return day.withColumn("date_processed", F.lit(prefix)).withColumn("processing_timestamp", F.lit(stamp))


def course_day_export(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_DAY,
                      now: dt.datetime = dt.datetime(2026, 3, 3, 6, 0, 0)) -> DataFrame:
    """One load date's records with processing stamps appended."""
    return day_export(course_csv_records(spark, root), run_date, now)


def write_day_export(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header (also when there are no rows)."""
    df.drop("file_name", "first_line_no").coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def course_load_date_filter(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Records whose load time falls on ``day``."""
    recs = course_csv_records(spark, root)
    t = F.regexp_replace("loadtime", r"(?U)^\s+|\s+$", "")
    derived = F.coalesce(F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))),
                         F.try_to_date(t, "yyyy-MM-dd"))
    return (recs.select("file_name", "first_line_no", "training_object_id", "loadtime",
                        derived.alias("derived_load_date"))
            .where(F.col("derived_load_date") == F.lit(day)))


def inactive_course_removal(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the next course table: courses minus those whose latest accepted line marks them inactive."""
    accepted, _ = validate_lines(course_lines(spark, root))
    latest = pick_per_key(accepted.select("training_object_id", "load_date", "file_name", "line_no", "training_active"),
                          ["training_object_id"], ["load_date", "file_name", "line_no"], latest=True)
    inactive = latest.where(F.lower(F.regexp_replace("training_active", r"(?U)^\s+|\s+$", "")) == "false") \
        .select(F.col("training_object_id").alias("course_id"))
    courses = read_table(spark, root, "courses").select("course_id", "title", "language", "hours", "level_min",
                                                        "level_max")
    stored = open_table(spark, table, "active_courses")
    stored.replace(delete_keys(courses, inactive, ["course_id"]))
    return stored.read()


OFFERED = ("training_title", "training_provider", "training_hours", "language", "training_active")


def course_periods(accepted: DataFrame) -> DataFrame:
    """The periods in which each course stood unchanged in the catalogue, from dated catalogue lines.

    ``accepted`` has a ``day``.  Days without a catalogue do not end a period, catalogue
    days without the course do.
    """
    # One row per day of the catalogue's life, so numbering them in one task is safe.
    days = accepted.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    values = F.struct(*OFFERED)
    daily = (accepted.where("training_object_id <> ''").groupBy(F.col("training_object_id").alias("course_id"), "day")
             .agg(F.max_by(values, F.struct("file_name", "line_no")).alias("offered")).join(F.broadcast(days), "day"))
    order = Window.partitionBy("course_id").orderBy("number")
    before = F.lag("number").over(order)
    change = (F.when(before.isNull(), "new").when(before < F.col("number") - 1, "returned")
              .when(~F.col("offered").eqNullSafe(F.lag("offered").over(order)), "changed"))
    runs = daily.withColumn("change", change).withColumn("period", F.count("change").over(order))
    periods = runs.groupBy("course_id", "period").agg(
        F.min("day").alias("valid_from"), F.max("day").alias("valid_to"), F.count(F.lit(1)).cast("int").alias("catalogue_days"),
        F.max("change").alias("change"), F.min_by("offered", "day").alias("offered"))
    last = days.agg(F.max("day").alias("last_day"))
    return periods.join(F.broadcast(last)).select(
        "course_id", "valid_from", "valid_to", "catalogue_days", "change", (F.col("valid_to") == F.col("last_day")).alias("is_current"),
        "offered.*")


def course_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the history of the course catalogue, and the rejected lines to ``<table>/rejects``."""
    day = F.try_to_date(F.regexp_extract(base_name(F.col("file_name")), r"^courses_([0-9]{8})\.csv$", 1), "yyyyMMdd")
    accepted, rejects = validate_lines(course_lines(spark, root).where(day.isNotNull()))
    stored = open_table(spark, table, "course_history")
    StoredTable(spark, f"{stored.path}/rejects").refresh(rejects)
    # Lines are parsed once for all steps that follow.
    staged = StoredTable(spark, f"{stored.path}/staged")
    staged.replace(accepted.select("file_name", "line_no", "training_object_id", *OFFERED, day.alias("day")))
    stored.refresh(course_periods(staged.read()))
    return stored.read()
