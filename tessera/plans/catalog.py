"""Course catalogue reports: per-language statistics, title search, paging
and a seeded display sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def language_groups(courses: DataFrame) -> DataFrame:
    return courses.groupBy("language").agg(
        F.count(F.lit(1)).alias("courses"), F.avg("hours").alias("_mean"),
        F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours"),
        F.min("level_min").alias("min_level"), F.max("level_max").alias("max_level"))


def course_language_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per language: courses, mean hours (2 decimals), hour and level ranges."""
    g = language_groups(read_table(spark, root, "courses"))
    return g.select("language", "courses", F.round("_mean", 2).alias("mean_hours"), "min_hours", "max_hours",
                    F.col("min_level").cast("int").alias("min_level"), F.col("max_level").cast("int").alias("max_level"))


def course_language_having(spark: SparkSession, root: str, min_courses: int = 200,
                           min_mean_hours: float = 12.0) -> DataFrame:
    """Languages with more than ``min_courses`` courses and an unrounded mean
    above ``min_mean_hours``."""
    g = language_groups(read_table(spark, root, "courses"))
    return (g.where((F.col("courses") > min_courses) & (F.col("_mean") > min_mean_hours))
            .select("language", "courses", F.col("_mean").alias("mean_hours")))


def title_filter(courses: DataFrame, pattern: str, mode: str = "like", negate: bool = False) -> DataFrame:
    """Filter by title: SQL LIKE, ILIKE, regex contains, or prefix."""
    title = F.col("title")
    if mode == "like":
        cond = title.like(pattern)
    elif mode == "ilike":
        cond = title.ilike(pattern)
    elif mode == "regex":
        cond = title.rlike(pattern)
    elif mode == "prefix":
        cond = title.startswith(pattern)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    keep = ~cond if negate else cond
    return courses.where(title.isNotNull() & keep).select("course_id", "title")


def course_title_patterns(spark: SparkSession, root: str, pattern: str = "Datos:%", mode: str = "like",
                          negate: bool = False) -> DataFrame:
    return title_filter(read_table(spark, root, "courses"), pattern, mode, negate)


def course_rows_by_position(spark: SparkSession, root: str, start: int = 10, stop: int = 20) -> DataFrame:
    """Courses at positions ``start <= index < stop`` in course_id order.

    Planned as a per-partition top-``stop`` and one small merge; the index is
    numbered over those few rows only.
    """
    n = max(stop - start, 0)
    page = (read_table(spark, root, "courses").select("course_id", "title")
            .orderBy("course_id").offset(start).limit(n))
    w = Window.orderBy("course_id")
    return page.select((F.row_number().over(w) - 1 + start).cast("bigint").alias("index"), "course_id", "title")


def course_sample(spark: SparkSession, root: str, n: int = 50, seed: int = 42) -> DataFrame:
    """Seeded sample of ``min(n, rows)`` courses.

    Rows are ranked by a hash of (course_id, seed): the same seed picks the
    same rows on any cluster size, and every course can be picked.
    """
    courses = read_table(spark, root, "courses").select("course_id", "title")
    return (courses.orderBy(F.xxhash64(F.col("course_id"), F.lit(seed)), "course_id").limit(n))


def finite(number: Column) -> Column:
    """Null for NaN and the infinities, which JSON cannot express."""
    return F.when(F.abs(number) < float("inf"), number)


def courses_json_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every course with finite numbers only, and the same values as one JSON ``record``."""
    return json_feed_from(read_table(spark, root, "courses"))


def json_feed_from(courses: DataFrame) -> DataFrame:
    clean = courses.withColumns({"hours": finite(F.col("hours")), "embedding": F.transform("embedding", finite)})
    return clean.withColumn("record", F.to_json(F.struct(*courses.columns), {"ignoreNullFields": "false"}))


def write_json_feed(feed: DataFrame, folder: str) -> None:
    """Write the records as JSON lines, in place of an earlier feed in ``folder``."""
    feed.select("record").write.mode("overwrite").text(folder)
