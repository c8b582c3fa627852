"""tessera: batch and streaming data jobs on Spark DataFrames.

The package is organised by role:

* ``sources``   -- readers and writers (Parquet tables, CSV lines, JSON bodies,
  HTML tables, workbooks, binary documents) and table sinks.
* ``functions`` -- Column-expression builders reused by many jobs (text
  cleaning, accent folding, date parsing, vector maths, geometry tests).
* ``operators`` -- DataFrame -> DataFrame operators: keyed table maintenance,
  ranking and vector search, spatial assignment, nested-JSON flattening.
* ``plans``     -- the jobs themselves, each a function of ``(spark, root)``
  that reads the tables under ``root`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming forms of the streaming jobs.
"""

__version__ = "0.1.0"
