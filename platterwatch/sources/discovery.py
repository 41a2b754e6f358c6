"""Discover the CSV files and ZIP archives under a load's root paths.

Spark's built-in listing skips names that start with ``.`` or ``_`` and collects every path on the driver.
This module lists folders in Spark tasks and returns the listing as a DataFrame.
"""

import os
import posixpath
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.pandas.types import from_arrow_schema

from platterwatch import files
from platterwatch.workspace import Workspace

# Folder or file paths in load order, or a mapping from each path to its position in that order.
Roots = Sequence[str | os.PathLike] | Mapping[str, int]

_LISTING_SCHEMA = pa.schema(
    {
        "root_no": pa.int32(),
        "file_path": pa.string(),
        "location": pa.string(),
        "kind": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
SOURCES_SCHEMA = from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)

# macOS archivers store resource forks in this directory, under the names of the real files.
RESOURCE_FORK_DIR = "__MACOSX"

# A task always lists its assigned folders. It descends into subfolders only until it has seen this many
# entries, and defers the unvisited folders to the next pass.
ENTRIES_PER_TASK = 2000
FOLDERS_PER_TASK = 50

_PENDING_FOLDER = "unsearched"


def source_kind(name: str) -> str | None:
    """Return ``csv`` or ``zip`` based on the case-insensitive file extension, or None for other files."""
    return {".csv": "csv", ".zip": "zip"}.get(name[-4:].lower())


def find_sources(
    roots: Roots, workspace: Workspace, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """List the roots recursively and return one row per source file. A root may be a file; missing roots are ignored.

    ``file_path`` starts with the root's base name, and ``location`` is the path used to open the file. A small
    tree is listed in one pass; a large one is listed in parallel across the cluster.
    """
    spark = workspace.spark
    if isinstance(roots, str):
        raise TypeError("Pass the roots as a list, even if there is only one.")
    numbered_roots = (
        roots.items() if isinstance(roots, Mapping) else zip(roots, range(len(roots)))
    )
    qualified_roots = [
        (root_no, files.qualify_location(spark, root))
        for root, root_no in numbered_roots
    ]
    root_entries = [
        {"root_no": root_no, "file_path": posixpath.basename(root), "location": root}
        for root_no, root in qualified_roots
    ]

    pending = spark.createDataFrame(
        pa.Table.from_pylist(root_entries, _LISTING_SCHEMA), SOURCES_SCHEMA
    )
    is_pending = col("kind") == _PENDING_FOLDER
    listings = []
    while True:
        entries = pending.mapInArrow(
            partial(_walk_batches, budget=entries_per_task), SOURCES_SCHEMA
        )
        entries, remaining = workspace.stage_and_measure(
            entries, "listing", folders=count_if(is_pending)
        )
        listings.append(entries.where(~is_pending))
        if not remaining["folders"]:
            return reduce(DataFrame.union, listings)
        num_tasks = max(
            min(remaining["folders"], spark.sparkContext.defaultParallelism),
            remaining["folders"] // FOLDERS_PER_TASK,
        )
        pending = entries.where(is_pending).repartition(num_tasks)


def path_sort_key() -> Column:
    """Return a string key that sorts sources in load order: by root, then by path, segment by segment.

    NUL sorts before every valid file name character, which puts ``a/x.csv`` before ``a.csv``.
    """
    return expr(
        "concat(lpad(string(root_no), 10, '0'), replace(file_path, '/', char(0)), repeat(char(0), 2))"
    )


def _walk_batches(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    start_entries = [
        _resolve_root(row) if row["kind"] is None else row
        for batch in batches
        for row in batch.to_pylist()
    ]
    for entries in batched(_walk(start_entries, budget), ENTRIES_PER_TASK):
        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _walk(start_entries: list[dict], budget: int) -> Iterator[dict]:
    """Yield the sources at or under the entries breadth-first, then any folders left when the budget runs out."""
    folders = deque(
        entry for entry in start_entries if entry["kind"] == _PENDING_FOLDER
    )
    yield from (
        entry for entry in start_entries if entry["kind"] not in (None, _PENDING_FOLDER)
    )
    assigned_remaining = len(folders)
    while folders and (assigned_remaining > 0 or budget > 0):
        folder = folders.popleft()
        assigned_remaining = assigned_remaining - 1
        for info in files.children(folder["location"]):
            entry, budget = _make_child_entry(folder, info), budget - 1
            if entry["kind"] == _PENDING_FOLDER:
                folders.append(entry)
            elif entry["kind"]:
                yield entry
    yield from folders


def _resolve_root(root: dict) -> dict:
    return root | _classify(files.get_file_info(root["location"]))


def _make_child_entry(folder: dict, info: FileInfo) -> dict:
    paths = {
        column: f"{folder[column]}/{info.base_name}"
        for column in ("file_path", "location")
    }
    return folder | paths | _classify(info)


def _classify(info: FileInfo) -> dict:
    if info.type == FileType.File:
        modified_at = None if info.mtime_ns is None else info.mtime_ns // 1000
        return {
            "kind": source_kind(info.base_name),
            "size_bytes": info.size,
            "modified_at": modified_at,
        }
    should_descend = (
        info.type == FileType.Directory and info.base_name != RESOURCE_FORK_DIR
    )
    return {"kind": _PENDING_FOLDER if should_descend else None}
