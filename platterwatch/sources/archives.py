"""Expand source files into load units. A unit is a standalone CSV file or a CSV member of a ZIP archive."""

import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr

from platterwatch import files
from platterwatch.sources.discovery import RESOURCE_FORK_DIR, source_kind

# Exceptions that zipfile and its codecs raise for corrupt archives or unsupported formats.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    NotImplementedError,
    UnicodeDecodeError,
    files.SeekOutOfBoundsError,
)
_ENCRYPTED_FLAG = 1


def describe_archive_error(error: Exception) -> str:
    """Return an error message for a corrupt or unsupported archive; re-raise possible storage errors.

    Re-raising fails the task so Spark retries it. A timeout or missing mount must never be reported as a bad file.
    """
    # zipfile reports any failure to read the end of an archive as "not a zip file", so check the underlying error.
    cause = error.__context__ if isinstance(error.__context__, OSError) else error
    is_bad_bzip2 = isinstance(cause, OSError) and str(cause) == "Invalid data stream"
    if is_bad_bzip2 or type(cause) in _CORRUPT_ARCHIVE_ERRORS:
        return f"{type(error).__name__}: {error}"
    raise cause


@contextmanager
def open_archive(location: str) -> Iterator[zipfile.ZipFile]:
    """Open an archive in place, reading only its central directory and the requested members."""
    with files.open_stream(location) as file, zipfile.ZipFile(file) as archive:
        yield archive


def open_member(archive: zipfile.ZipFile, member_no: int) -> zipfile.ZipExtFile:
    entry = archive.infolist()[member_no - 1]
    if entry.flag_bits & _ENCRYPTED_FLAG:
        raise NotImplementedError("the member is encrypted")
    return archive.open(entry)


def list_units(sources_df: DataFrame, file_sort_key: Column) -> DataFrame:
    """Return one row per unit, adding ``member_no``, ``member_name``, ``text_bytes`` and ``unit_id``.

    ``member_no`` is the 1-based index among all archive entries. It is 0 for a standalone file and for an
    archive that cannot be opened, which also gets a ``read_error``. Nested archives are not expanded.
    ``unit_id`` is a string that sorts units by ``file_sort_key``, then by ``member_no``.
    """
    files_df = sources_df.selectExpr(
        "*",
        "0 AS member_no",
        "string(NULL) AS member_name",
        "size_bytes AS text_bytes",
        "string(NULL) AS read_error",
    )
    archives_df = files_df.filter("kind = 'zip'").repartition(
        sources_df.sparkSession.sparkContext.defaultParallelism
    )
    units_df = files_df.filter("kind = 'csv'").union(
        archives_df.mapInArrow(_list_members, files_df.schema)
    )
    return units_df.withColumn(
        "unit_id", concat(file_sort_key, expr("lpad(string(member_no), 10, '0')"))
    )


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(
                [
                    source | member
                    for member in _read_member_metadata(source["location"])
                ],
                batch.schema,
            )


def _read_member_metadata(location: str) -> list[dict]:
    try:
        with open_archive(location) as archive:
            entries = archive.infolist()
    except Exception as error:
        return [{"text_bytes": 0, "read_error": describe_archive_error(error)}]
    return [
        {
            "member_no": member_no,
            "member_name": entry.filename,
            "text_bytes": _capped_member_size(entry),
        }
        for member_no, entry in enumerate(entries, start=1)
        if source_kind(entry.filename) == "csv"
        and not entry.filename.startswith(RESOURCE_FORK_DIR)
    ]


def _capped_member_size(entry: zipfile.ZipInfo) -> int:
    """Return a member's size for task planning, capped because a corrupt central directory can report up to 2^64."""
    return min(entry.file_size, 1000 * entry.compress_size, 1 << 46)
