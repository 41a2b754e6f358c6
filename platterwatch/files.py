"""File system utilities that work the same on the driver and on executors.

Locations use Spark's format: a plain path, or ``scheme://authority/path`` with the path left
unescaped. They are never treated as globs, so names may contain ``[``, ``%`` or spaces; pass them
through ``escape_glob`` before giving them to Spark's readers.
"""

import io
import os
import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_LOCATION_PATTERN = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def qualify_location(spark: SparkSession, location: str | os.PathLike) -> str:
    """Make a location absolute, using the cluster's default file system if it has no scheme."""
    location = os.fspath(location)
    if _LOCATION_PATTERN.fullmatch(location):
        return location.rstrip("/")
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get(
        "fs.defaultFS", "file:///"
    )
    if default_fs.startswith("file:"):
        return os.path.abspath(location)
    home_dir = f"/user/{spark.sparkContext.sparkUser()}"
    return default_fs.rstrip("/") + posixpath.normpath(
        posixpath.join(home_dir, location)
    )


def escape_glob(location: str | os.PathLike) -> str:
    """Escape glob metacharacters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", os.fspath(location))


def resolve_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the file system for a location and the path within that file system."""
    match = _LOCATION_PATTERN.fullmatch(location)
    if not match:
        return arrow_fs.LocalFileSystem(), location
    scheme, authority, path = match.groups("")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = arrow_fs.FileSystem.from_uri(base_uri)
    filesystem, root_path = _filesystem_cache[base_uri]
    return filesystem, root_path.rstrip("/") + path


def get_file_info(location: str) -> arrow_fs.FileInfo:
    """Return the type, size and modification time of a location, which need not exist."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path)


def exists(location: str) -> bool:
    return get_file_info(location).type != arrow_fs.FileType.NotFound


def children(location: str) -> list[arrow_fs.FileInfo]:
    """List a directory non-recursively, including hidden entries; return an empty list if it does not exist.

    Symlinks to directories are skipped because they can cause cycles during traversal.
    """
    filesystem, path = resolve_filesystem(location)
    entries = filesystem.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True)
    )
    if isinstance(filesystem, arrow_fs.LocalFileSystem):
        return [
            entry
            for entry in entries
            if entry.is_file or not os.path.islink(entry.path)
        ]
    return entries


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def open_stream(location: str) -> io.BufferedReader:
    """Open a file as a buffered Python file object that supports ``readline``."""
    return _BoundsCheckedStream(open_file(location), buffer_size=1 << 17)


class SeekOutOfBoundsError(OSError):
    """Raised when seeking before the start or past the end of a file."""


class _BoundsCheckedStream(io.BufferedReader):
    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        # zipfile seeks before the start of short archives and expects an OSError, but Arrow raises its own error type.
        size = self.raw.size()
        if (
            not 0
            <= offset
            + {os.SEEK_SET: 0, os.SEEK_CUR: self.tell(), os.SEEK_END: size}[whence]
            <= size
        ):
            raise SeekOutOfBoundsError("The position lies outside the file")
        return super().seek(offset, whence)


def read_bytes(location: str) -> bytes:
    with open_file(location) as file:
        return file.read()


def write_bytes(location: str, content: bytes) -> None:
    """Write to a temporary file and then rename it, so that readers never see a partial write."""
    filesystem, path = resolve_filesystem(location)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(content)
    filesystem.move(temp_path, path)
