"""Model enrichment of courses and CV profiles, and the end-to-end job.

Each model step is an Arrow-batched UDF built from a caller-supplied model
factory (:mod:`tessera.operators.inference`).  Outputs of model calls are
materialised (checkpointed under the session's checkpoint folder) before
accepted and failed rows are split, so no model runs twice for one row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.inference import (ExtractiveSummarizer, HashingEmbedder, LengthLevelScorer, course_prompt,
                                         embed, generate, parse_difficulty, parse_experience)
from tessera.operators.keyed import pick_per_key, update_matched
from tessera.plans.course_files import course_lines, day_files
from tessera.plans.recommend import recommend
from tessera.sources.csv_lines import validate_lines
from tessera.session import materialise
from tessera.sources.tables import read_table

Factory = Callable[[], object]
PROCESSED_AT = dt.datetime(2026, 3, 31, 0, 0, 0)


def text_embedding(spark: SparkSession, root: str, embedder: Factory = HashingEmbedder) -> DataFrame:
    """Vectors of course descriptions and employee descriptions."""
    courses = read_table(spark, root, "courses").select(
        F.lit("course").alias("kind"), F.col("course_id").alias("item_id"), F.col("description").alias("text"))
    people = read_table(spark, root, "employees").select(
        F.lit("employee").alias("kind"), F.col("employee_id").cast("string").alias("item_id"),
        F.col("description").alias("text"))
    return embed(courses.unionByName(people), "text", embedder, "embedding").drop("text")


def course_fields_prompt(df: DataFrame) -> DataFrame:
    return df.withColumn("prompt", course_prompt({
        "Title": F.col("training_title"), "Provider": F.col("training_provider"),
        "Type": F.col("training_type"), "Description": F.col("training_description"),
        "Subject": F.col("training_subject"), "Area": F.col("area_formacion"), "Keywords": F.col("keyword")}))


def document_summaries(spark: SparkSession, root: str, writer: Factory = ExtractiveSummarizer) -> DataFrame:
    """A short description per accepted catalogue line and per CV text."""
    accepted, _ = validate_lines(course_lines(spark, root))
    courses = course_fields_prompt(accepted).select(
        F.lit("course").alias("kind"), F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("item_id"),
        "prompt")
    people = read_table(spark, root, "employees").select(
        F.lit("employee").alias("kind"), F.col("employee_id").cast("string").alias("item_id"),
        F.concat(F.lit("Summarise this CV.\n"), F.coalesce("description", F.lit(""))).alias("prompt"))
    return generate(courses.unionByName(people), F.col("prompt"), writer, "summary").drop("prompt")


def level_scores(spark: SparkSession, root: str, experience_model: Factory | None = None,
                 difficulty_model: Factory | None = None) -> DataFrame:
    """Experience level per employee and difficulty range per course from
    model replies; malformed replies give null."""
    exp_model = experience_model or (lambda: LengthLevelScorer("experience"))
    diff_model = difficulty_model or (lambda: LengthLevelScorer("difficulty"))
    people = generate(read_table(spark, root, "employees").select("employee_id", "description"),
                      F.col("description"), exp_model, "reply")
    people = people.select(F.lit("employee").alias("kind"), F.col("employee_id").cast("string").alias("item_id"),
                           parse_experience(F.col("reply")).alias("experience_level"),
                           F.lit(None).cast("int").alias("level_min"), F.lit(None).cast("int").alias("level_max"))
    courses = generate(read_table(spark, root, "courses").select("course_id", "description"),
                       F.col("description"), diff_model, "reply")
    rng = parse_difficulty(F.col("reply"))
    courses = courses.select(F.lit("course").alias("kind"), F.col("course_id").alias("item_id"),
                             F.lit(None).cast("int").alias("experience_level"),
                             rng["level_min"].alias("level_min"), rng["level_max"].alias("level_max"))
    return people.unionByName(courses)


def enrich_courses(records: DataFrame, writer: Factory = ExtractiveSummarizer,
                   scorer: Factory = lambda: LengthLevelScorer("difficulty"),
                   embedder: Factory = HashingEmbedder, stamp: dt.datetime = PROCESSED_AT
                   ) -> tuple[DataFrame, DataFrame]:
    """Description, difficulty range and vector per catalogue record.

    Returns ``(enriched, failed)``; a record fails when any step gives null.
    """
    staged = generate(course_fields_prompt(records), F.col("prompt"), writer, "description")
    staged = generate(staged, F.col("description"), scorer, "_reply")
    rng = parse_difficulty(F.col("_reply"))
    staged = staged.withColumn("level_min", rng["level_min"]).withColumn("level_max", rng["level_max"])
    staged = embed(staged, "description", embedder, "embedding")
    staged = materialise(staged)
    ok = F.col("description").isNotNull() & F.col("level_min").isNotNull() & F.col("embedding").isNotNull()
    out = staged.where(ok).select(
        F.col("training_object_id").alias("course_id"), F.col("training_title").alias("title"),
        F.col("language"), "description", F.col("training_hours").alias("hours"), "level_min", "level_max",
        "embedding", F.lit(stamp).alias("processed_at"), F.col("load_date"))
    failed = staged.where(~ok).select("file_name", "line_no", "training_object_id")
    return out, failed


def accepted_records(spark: SparkSession, root: str, run_date: dt.date | None) -> DataFrame:
    """Accepted catalogue records of one day's files, or of all files."""
    lines = course_lines(spark, root)
    return validate_lines(lines if run_date is None else day_files(lines, run_date))[0]


def course_enrichment(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Every day's accepted catalogue records, or one day's, enriched by the models."""
    return enrich_courses(accepted_records(spark, root, run_date))[0]


def enrich_profiles(documents: DataFrame, employees: DataFrame, writer: Factory = ExtractiveSummarizer,
                    scorer: Factory = lambda: LengthLevelScorer("experience"), embedder: Factory = HashingEmbedder,
                    stamp: dt.datetime = PROCESSED_AT) -> tuple[DataFrame, DataFrame]:
    """Description, experience level and vector per CV document, applied to
    the matching employee rows (never inserting).  A profile for which any
    model step fails keeps its stored row whole.

    ``documents`` has ``employee_id`` and ``text`` (the document's content).
    Returns ``(next_employee_snapshot, unmatched_ids)``.
    """
    staged = generate(documents, F.concat(F.lit("Summarise this CV.\n"), F.col("text")), writer, "description")
    staged = generate(staged, F.col("description"), scorer, "_reply")
    staged = staged.withColumn("experience_level", parse_experience(F.col("_reply")).cast("bigint"))
    staged = embed(staged, "description", embedder, "embedding")
    staged = materialise(staged)
    whole = staged.dropna(subset=["description", "experience_level", "embedding"])
    changes = whole.select("employee_id", "description", "experience_level", "embedding",
                            F.lit(stamp.isoformat(timespec="seconds")).alias("processed_at"))
    return update_matched(employees, changes, ["employee_id"],
                          ["description", "experience_level", "embedding", "processed_at"], keep_blank=True)


def course_recommendation_job(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Daily files -> validated records -> enriched courses -> ten course
    recommendations for every employee profile.  A course counts as last loaded."""
    enriched, _ = enrich_courses(accepted_records(spark, root, run_date))
    catalogue = read_table(spark, root, "courses").select("course_id", "course_langs")
    latest = pick_per_key(enriched, ["course_id"], ["load_date"], latest=True).join(catalogue, "course_id", "left")
    people = read_table(spark, root, "employees")
    people = embed(people.drop("embedding"), "description", HashingEmbedder, "embedding")
    return recommend(materialise(people), latest)
