"""Public facilities from the open-data portals' downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.json_records import field_text, point, read_json_records
from tessera.sources.tables import read_table
from tessera.sources.versions import StoredTable, open_table

DOWNLOAD = ("source", "dataset", "download_no")
# Portals name the same things differently.
FACILITY = {
    "name": lambda r, g: field_text(r, "dlibre", "nombre", "denominacion"),
    "postcode": lambda r, g: field_text(r, "codpos"),
    "district_code": lambda r, g: field_text(r, "coddistrit"),
    "kind": lambda r, g: field_text(r, "tipo"),
    "funding": lambda r, g: field_text(r, "financiaci"),
    "regime": lambda r, g: field_text(r, "regimen"),
    "lon": lambda r, g: point(r, g, 0),
    "lat": lambda r, g: point(r, g, 1),
}


def downloads(files: DataFrame) -> DataFrame:
    """One row per download: its files, unreadable files, records, the totals stated, and whether it is complete."""
    totals = files.groupBy(*DOWNLOAD).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("records").isNull()).alias("unreadable"),
        F.coalesce(F.sum(F.size("records")), F.lit(0)).alias("records"), F.min("stated").alias("least_stated"),
        F.max("stated").alias("most_stated"))
    agrees = [F.coalesce(F.col(c) == F.col("records"), F.lit(True)) for c in ("least_stated", "most_stated")]
    return totals.withColumn("complete", (F.col("unreadable") == 0) & agrees[0] & agrees[1])


def load_facilities(spark: SparkSession, landed: DataFrame, table: str | None = None) -> DataFrame:
    """Load the newest complete download of every portal's dataset and return the facility table.

    Beside the table, ``<table>/rejects`` gets the unreadable files and
    ``<table>/incomplete`` the downloads that lack records or have such files.  All
    three stay at their version if the same files are loaded again.
    """
    stored = open_table(spark, table, "facilities")
    files = landed.where(F.col("dataset") != "cv")
    # Documents are parsed once; what follows reads the columns that it needs.
    staged = StoredTable(spark, f"{stored.path}/staged")
    staged.replace(read_json_records(files, FACILITY).drop("content"))
    parsed = staged.read()
    unreadable = parsed.where(F.col("records").isNull()).select("file_id")
    StoredTable(spark, f"{stored.path}/rejects").refresh(files.join(unreadable, "file_id", "left_semi"))
    found = downloads(parsed)
    StoredTable(spark, f"{stored.path}/incomplete").refresh(found.where(~F.col("complete")).drop("complete"))
    newest = found.where("complete").groupBy("source", "dataset").agg(F.max("download_no").alias("download_no"))
    rows = parsed.join(newest, list(DOWNLOAD), "left_semi").select(
        "file_id", "source", "dataset", F.posexplode("records").alias("record_no", "r"))
    stored.refresh(rows.select("file_id", "record_no", "source", "dataset", "r.*"))
    return stored.read()


def open_data_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The public facilities in the newest complete downloads."""
    return load_facilities(spark, read_table(spark, root, "landed_files"), table)
