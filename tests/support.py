"""Helpers for building small test inputs and comparing results."""

import io
import math
import warnings
import zipfile
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

import platterwatch
from platterwatch.schema import SQL_TYPES


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def run_sql_with_ctes(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the shared CTEs, such as ``dated`` and ``lives``."""
    ctes = (Path(platterwatch.__file__).parent / "terms.sql").read_text()
    return run_sql(data_dir, f"{ctes} SELECT * FROM ({sql})")[1]


def make_drive_df(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame with a subset of the drive table's columns, given as a space-separated string."""
    return spark.createDataFrame(
        list(rows),
        ", ".join(
            f"{name} {SQL_TYPES.get(name, 'bigint')}" for name in columns.split()
        ),
    )


def zip_bytes(
    *members: tuple[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive with the given members, in order. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_files(folder: Path, contents: dict[str, bytes | str]) -> Path:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return folder


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            map(tuple, rows),
            key=lambda row: [
                f"{cell:.4g}" if isinstance(cell, float) else str(cell) for cell in row
            ],
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = sort_rows(expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"got {got}, wanted {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
