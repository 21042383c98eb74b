"""End-to-end jobs over a folder of tables.

Each public function takes ``(spark, base)`` -- a session and the folder that
holds the Parquet tables -- and returns the job's result as a DataFrame.
``reference_sql(name)`` returns the DuckDB statement that states what a job
returns, used by the tests to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL of job ``name`` over tables registered under their names."""
    return resources.files("viewrank.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("viewrank.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
