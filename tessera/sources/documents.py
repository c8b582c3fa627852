"""Binary documents (CV files) read from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``.pdf`` files in any letter case, with the id taken from the file
    name before its first dot.

    Returns ``employee_id`` (null when that part is not a number),
    ``file_name``, ``length`` and ``content`` (bytes).
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[pP][dD][fF]")
             .option("recursiveFileLookup", "true").load(folder))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.select(F.substring_index(name, ".", 1).try_cast("bigint").alias("employee_id"),
                        name.alias("file_name"), "length", "content")
