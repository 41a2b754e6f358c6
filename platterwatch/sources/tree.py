"""Restore a delivery stored as a table, one row per file, to a directory tree."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from platterwatch import files
from platterwatch.sources import tables
from platterwatch.workspace import new_output_location


def restore_files(files_df: DataFrame, folder: str) -> dict[str, int]:
    """Write each row's ``file_bytes`` to its ``file_path`` under a folder shared by all executors.

    Returns a mapping from each root of the delivery (the first path segment) to its ``root_no``.
    """
    contents = files_df.select("file_path", "root_no", "file_bytes")
    written = contents.mapInArrow(
        partial(_write_files, folder=folder), "file_path string, root_no int"
    )
    roots = (
        written.groupBy(substring_index("file_path", "/", 1)).min("root_no").collect()
    )
    return {f"{folder}/{name}": root_no for name, root_no in roots}


def restore_source_files(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Restore a data folder's ``source_files`` to a new output location and return the roots."""
    return restore_files(
        tables.source_files(spark, data_dir), new_output_location(spark, "delivery")
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_path, content in zip(
            batch["file_path"].to_pylist(), batch["file_bytes"]
        ):
            if {"", ".", ".."} & set(file_path.split("/")):
                raise ValueError(f"{file_path!r} is not a plain relative path")
            files.write_bytes(f"{folder}/{file_path}", content.as_buffer())
        yield batch.drop_columns("file_bytes")
