"""Named queries and jobs.

``batch`` holds the queries over the typed flight table, each a function of
``(spark, base)`` where ``base`` is the folder holding the Parquet tables.
``jobs`` holds the end-to-end jobs that take input and output paths.  Where a
query's result can be stated in SQL, a ``<name>.sql`` file beside this module
states it for tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text that states what query ``name`` returns (DuckDB dialect)."""
    return resources.files(__package__).joinpath(f"sql/{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
