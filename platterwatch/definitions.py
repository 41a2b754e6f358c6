"""Reference implementations of the jobs in plain DuckDB SQL.

A job's SQL definition, if it has one, lives in the ``sql`` directory of its package. The definitions
favor clear correctness over performance, and the tests compare each job's output against them.
"""

from collections.abc import Callable
from importlib import resources


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's SQL as one statement over views named after the input tables, or None if it has none."""
    job_sql_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    if not job_sql_file.is_file():
        return None
    shared_sql_file = resources.files(__package__) / "terms.sql"
    return f"{shared_sql_file.read_text(encoding='utf-8')}SELECT * FROM (\n{job_sql_file.read_text(encoding='utf-8')})"
