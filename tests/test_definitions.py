"""Check that every job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from platterwatch.definitions import get_sql_definition
from platterwatch.jobs import discover_jobs
from tests.support import assert_same_rows, run_sql

SQL_DEFINITIONS = {
    name: sql
    for name, job in discover_jobs().items()
    if (sql := get_sql_definition(job))
}


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_sql_definition(data_dir, result_of, name):
    columns, expected = run_sql(data_dir, SQL_DEFINITIONS[name])
    rows = result_of(name)
    assert_same_rows(rows, expected)
    assert all(list(row.asDict()) == columns for row in rows[:1])
