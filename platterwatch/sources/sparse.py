"""Read a Parquet drive table with its all-null columns pruned.

A fleet populates about a tenth of the 510 SMART columns, but Spark processes every column of every row
and disables whole-stage codegen beyond 100 columns. Parquet footer statistics identify the all-null columns.

The functions take a ``scan``: a DataFrame read directly from Parquet files, with no transformations applied.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from platterwatch import files
from platterwatch.operators.packing import MAX_NARROW_CELLS, pack
from platterwatch.schema import LEADING_COLUMNS, SMART_COLUMNS

# Maximum number of footers to read on the driver; any more are read in a Spark job.
FOOTERS_WITHOUT_A_JOB = 128
# Above this many distinct wide file sizes, reading the wide files separately is not worthwhile.
MAX_FILES_APART = 1000

_COLUMN_BITS = {name: 1 << index for index, name in enumerate(SMART_COLUMNS)}


class _PopulatedColumns(NamedTuple):
    """Bitmasks of the SMART columns populated in narrow and in wide files, and the sizes that identify wide files."""

    narrow: int = 0
    wide: int = 0
    wide_sizes: frozenset[int] = frozenset()


def drop_empty_columns(scan: DataFrame) -> DataFrame:
    """Drop the SMART columns that are all null in every file of the scan."""
    populated = _read_footers(scan)
    return scan.selectExpr(*_columns_from_bitmask(populated.narrow | populated.wide))


def read_by_width(scan: DataFrame) -> list[DataFrame]:
    """Split the scan into its narrow files and its wide files, if any, and prune all-null columns from each part.

    In a single scan, a few wide files would make every row wide.
    """
    populated = _read_footers(scan)
    if not populated.wide_sizes:
        return [scan.selectExpr(*_columns_from_bitmask(populated.narrow))]
    # Match on file size, which unlike a path needs no escaping. A narrow file of the same size is safely read as wide.
    is_wide = scan.metadataColumn("_metadata")["file_size"].isin(
        sorted(populated.wide_sizes)
    )
    return [
        scan.filter(~is_wide).selectExpr(*_columns_from_bitmask(populated.narrow)),
        scan.filter(is_wide).selectExpr(
            *_columns_from_bitmask(populated.narrow | populated.wide)
        ),
    ]


def read_packed(scan: DataFrame) -> DataFrame:
    """Return the scan's rows in packed format."""
    return reduce(DataFrame.union, map(pack, read_by_width(scan)))


def _columns_from_bitmask(bitmask: int) -> list[str]:
    return LEADING_COLUMNS + [
        name for name, bit in _COLUMN_BITS.items() if bitmask & bit
    ]


def _read_footers(scan: DataFrame) -> _PopulatedColumns:
    """Aggregate the footer statistics of the scan's files. Each task returns one row of bounded size."""
    locations = [unquote(uri) for uri in scan.inputFiles()]
    if len(locations) <= FOOTERS_WITHOUT_A_JOB:
        return _merge_populated_columns(map(_read_populated_columns, locations))
    spark = scan.sparkSession
    locations_df = spark.createDataFrame(pa.table({"location": locations})).repartition(
        spark.sparkContext.defaultParallelism
    )
    task_results = locations_df.mapInArrow(
        _read_footer_batches, "narrow string, wide string, wide_sizes array<long>"
    ).collect()
    return _merge_populated_columns(
        _PopulatedColumns(int(narrow), int(wide), frozenset(sizes))
        for narrow, wide, sizes in task_results
    )


def _read_footer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    populated = _merge_populated_columns(
        _read_populated_columns(location)
        for batch in batches
        for location in batch["location"].to_pylist()
    )
    sizes = pa.array([sorted(populated.wide_sizes)], pa.list_(pa.int64()))
    yield pa.record_batch(
        {
            "narrow": [str(populated.narrow)],
            "wide": [str(populated.wide)],
            "wide_sizes": sizes,
        }
    )


def _merge_populated_columns(parts: Iterable[_PopulatedColumns]) -> _PopulatedColumns:
    merged = _PopulatedColumns()
    for part in parts:
        merged = _PopulatedColumns(*(acc | value for acc, value in zip(merged, part)))
        if len(merged.wide_sizes) > MAX_FILES_APART:
            merged = _PopulatedColumns(merged.narrow | merged.wide)
    return merged


def _read_populated_columns(location: str) -> _PopulatedColumns:
    """Return the SMART columns that may have non-null values in a file, including any without statistics."""
    with files.open_file(location) as file:
        footer, size = pq.read_metadata(file), file.size()
    bitmask = 0
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        for chunk in map(
            row_group.column, range(row_group.num_columns if row_group.num_rows else 0)
        ):
            if (
                chunk.statistics is None
                or chunk.statistics.null_count != row_group.num_rows
            ):
                bitmask |= _COLUMN_BITS.get(chunk.path_in_schema.lower(), 0)
    return (
        _PopulatedColumns(0, bitmask, frozenset([size]))
        if bitmask.bit_count() > MAX_NARROW_CELLS
        else _PopulatedColumns(bitmask)
    )
