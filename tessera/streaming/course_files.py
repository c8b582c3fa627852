"""Incremental ingestion of arriving catalogue files.

A file stream (``wholetext``: one row per file) picks up each new file once;
the checkpoint's file log makes that hold across restarts.  Each micro-batch
splits files into lines, validates them with the batch validator and puts the
accepted rows, the rejects and a record of every file into stored tables, in place
of what they hold of the same files.  So a batch that is repeated after a stop
changes nothing.  Spark moves the files of a batch to the archive when the next
batch begins, in the same run or a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.csv_lines import validate_lines
from tessera.sources.versions import StoredTable


def file_lines(files: DataFrame, landing: str) -> DataFrame:
    """Physical lines of whole-text file rows, numbered from 1."""
    rel = F.regexp_replace(F.col("path"), r"^.*?" + landing.rstrip("/").split("://")[-1] + "/", "")
    lines = files.select(rel.alias("file_name"),
                         F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line"))
    return lines.select(F.xxhash64("file_name", "pos").alias("line_id"), "file_name",
                        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def ingest_batch(lines: DataFrame, table: StoredTable, batch_id: int) -> None:
    """Load the files whose ``lines`` are given; ``<table>/files`` tells what became of each.

    A file without an accepted row fails its check: it is recorded as not ``passed`` and adds no rows.
    """
    lines = lines.persist()
    accepted, rejects = validate_lines(lines)
    counts = (lines.select("file_name", F.lit(0).alias("good"), F.lit(0).alias("bad"))
              .unionByName(accepted.select("file_name", F.lit(1).alias("good"), F.lit(0).alias("bad")))
              .unionByName(rejects.select("file_name", F.lit(0).alias("good"), F.lit(1).alias("bad")))
              .groupBy("file_name").agg(F.sum("good").alias("accepted"), F.sum("bad").alias("rejected")))
    table.replace_groups(accepted, ["file_name"])
    StoredTable(table.spark, f"{table.path}/rejects").replace_groups(rejects, ["file_name"])
    StoredTable(table.spark, f"{table.path}/files").replace_groups(
        counts.select("*", (F.col("accepted") > 0).alias("passed"), F.lit(batch_id).cast("long").alias("batch_id")), ["file_name"])
    lines.unpersist()


def run_ingest(spark: SparkSession, landing: str, archive: str, table: str, checkpoint: str,
               pattern: str = "courses_*.csv", files_per_batch: int = 1000) -> StoredTable:
    """Load all files that have arrived in ``landing`` since the last run with this checkpoint."""
    files = (spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch)
             .option("cleanSource", "archive").option("sourceArchiveDir", archive).load(landing)
             .withColumn("path", F.input_file_name()))
    stored = StoredTable(spark, table)
    q = (files.writeStream.foreachBatch(lambda batch, number: ingest_batch(file_lines(batch, landing), stored, number))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return stored
