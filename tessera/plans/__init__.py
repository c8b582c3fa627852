"""Jobs: each public function takes ``(spark, root)``, reads the tables stored
under ``root`` and returns a DataFrame.

Some jobs have a reference SQL statement beside them (``<job>.sql`` in this
folder), written for DuckDB over the same tables registered as views under
their names.  The test suite compares job and statement row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
