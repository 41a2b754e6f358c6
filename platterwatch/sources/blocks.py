"""Read load units as text blocks aligned to CSV record boundaries.

Python only reads, decompresses and decodes bytes during a load. Parsing, validation, cleaning and
casting are done by Spark expressions on the blocks.

Spark's CSV source is unsuitable here: it cannot read archives, supports only one schema per scan, accepts
malformed quoting, and cannot split a file across tasks in multiline mode.
"""

import codecs
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, least, lit
from pyspark.sql.pandas.types import from_arrow_schema

from platterwatch import files
from platterwatch.sources.archives import (
    describe_archive_error,
    open_archive,
    open_member,
)

BLOCK_BYTES = 1 << 20
MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 128 << 20
# Assigning several splits to each task reduces skew.
PIECES_PER_TASK = 4
# An unmatched quote turns the rest of a file into one record. Above this size, validate quoting before buffering.
UNCHECKED_BYTES = 32 << 20
# Maximum size of a single value in Arrow and the JVM.
_MAX_VALUE_BYTES = 2**31 - 16

# Lineage columns that identify a record's source.
ORIGIN_COLUMNS = ["file_path", "member_no", "member_name"]

_BLOCK_SCHEMA = pa.schema(
    {
        "unit_id": pa.string(),
        "file_path": pa.string(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "block_at": pa.int64(),
        "header": pa.string(),
        "text": pa.string(),
        "read_error": pa.string(),
    }
)


def read_blocks(units: DataFrame, total_bytes: int, max_unit_bytes: int) -> DataFrame:
    """Return at least one row per unit, with ``block_at`` (byte offset), ``header`` and ``text``, or a ``read_error``.

    ``total_bytes`` and ``max_unit_bytes``, the sum and maximum of the units' ``text_bytes``, determine the splits.
    Large units are spread across tasks: standalone files are read in byte ranges, while archive members, which
    must be decompressed sequentially, have their blocks repartitioned before parsing.
    """
    parallelism = units.sparkSession.sparkContext.defaultParallelism
    task_bytes = min(
        max(math.ceil(total_bytes / parallelism), MIN_TASK_BYTES), MAX_TASK_BYTES
    )
    num_tasks = max(math.ceil(total_bytes / task_bytes), 1)
    split_bytes = max(task_bytes // PIECES_PER_TASK, MIN_TASK_BYTES)

    splits_df = units.where("read_error IS NULL").selectExpr(
        "unit_id",
        *ORIGIN_COLUMNS,
        "location",
        "0L AS start",
        "text_bytes AS stop",
        "0L AS quotes",
    )
    if max_unit_bytes <= split_bytes:
        return _read_splits(splits_df, num_tasks)
    is_large = col("stop") > split_bytes
    is_member = col("member_no") > 0
    ranges_df = _split_into_byte_ranges(
        splits_df.where(is_large & ~is_member), split_bytes, num_tasks
    )
    large_member_blocks_df = _read_splits(
        splits_df.where(is_large & is_member), num_tasks
    ).repartition(num_tasks, "unit_id", "block_at")
    return _read_splits(
        splits_df.where(~is_large).unionByName(ranges_df), num_tasks
    ).union(large_member_blocks_df)


def _read_splits(splits_df: DataFrame, num_tasks: int) -> DataFrame:
    sorted_df = splits_df.repartition(num_tasks).sortWithinPartitions(
        "location", "member_no", "start"
    )
    return sorted_df.mapInArrow(_read_split_batches, from_arrow_schema(_BLOCK_SCHEMA))


def _split_into_byte_ranges(
    files_df: DataFrame, split_bytes: int, num_tasks: int
) -> DataFrame:
    """Split files into byte ranges, setting ``quotes`` to the number of quote characters before each range.

    A newline ends a record only after an even number of quotes, so this count is enough for a task
    to locate its first record boundary exactly.
    """
    ranges_df = files_df.withColumn(
        "start", explode(expr(f"sequence(0L, stop - 1, {split_bytes}L)"))
    )
    ranges_df = ranges_df.withColumn("stop", least("stop", col("start") + split_bytes))
    quote_counts_df = ranges_df.repartition(num_tasks).mapInArrow(
        _count_quotes, ranges_df.schema
    )
    preceding_window = (
        Window.partitionBy("unit_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return quote_counts_df.withColumn(
        "quotes", coalesce(F.sum("quotes").over(preceding_window), lit(0))
    )


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = batch.to_pylist()
        for split in splits:
            with files.open_file(split["location"]) as file:
                for offset in range(split["start"], split["stop"], BLOCK_BYTES):
                    split["quotes"] += file.read_at(
                        min(BLOCK_BYTES, split["stop"] - offset), offset
                    ).count(b'"')
        yield pa.RecordBatch.from_pylist(splits, batch.schema)


def _read_split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splits = (split for batch in batches for split in batch.to_pylist())
    buffer, buffer_size = [], 0
    for location, file_splits in groupby(splits, itemgetter("location")):
        for block in _read_file(location, file_splits):
            buffer.append(block)
            buffer_size += sum(
                len(value) for value in block.values() if isinstance(value, str)
            )
            if buffer_size >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)


def _read_file(location: str, splits: Iterator[dict]) -> Iterator[dict]:
    """Yield the blocks for the given splits of one file. A corrupt archive member does not affect the others."""
    with ExitStack() as stack:
        archive = None
        for split in splits:
            unit_metadata = {name: split[name] for name in ("unit_id", *ORIGIN_COLUMNS)}
            if not split["member_no"]:
                with files.open_stream(location) as stream:
                    blocks = _cut_blocks(
                        stream, split["start"], split["stop"], split["quotes"]
                    )
                    yield from (unit_metadata | block for block in blocks)
                continue
            try:
                archive = archive or stack.enter_context(open_archive(location))
                with open_member(archive, split["member_no"]) as stream:
                    yield from (
                        unit_metadata | block
                        for block in _cut_blocks(stream, 0, math.inf, 0)
                    )
                    # Drain the stream so the checksum is verified even if malformed quoting ended the read early.
                    while stream.read(BLOCK_BYTES):
                        pass
            except Exception as error:
                yield unit_metadata | {"read_error": describe_archive_error(error)}


def _cut_blocks(
    stream: BinaryIO, start: int, stop: float, quotes_before: int
) -> Iterator[dict]:
    """Yield blocks of the data records that begin in the byte range ``(start, stop]``, each with the unit's header.

    A null header or text indicates malformed quoting.
    """
    header = _read_records(stream, 0)
    while header in (b"\n", b"\r\n"):
        header = _read_records(stream, 0)
    header = _decode(header and re.sub(rb"\r?\n\Z", b"", header))
    if start >= stream.tell():
        stream.seek(start)
        for _ in _read_to_record_end(stream, quotes_before):
            if stream.tell() > stop:
                break
    while True:
        offset = stream.tell()
        text = (
            _decode(_read_records(stream, min(BLOCK_BYTES, stop - offset)))
            if header and offset <= stop
            else ""
        )
        yield {"block_at": offset, "header": header, "text": text}
        if header is None or text is None or stream.tell() > stop or not stream.peek(1):
            return


def _read_records(stream: BinaryIO, size: int) -> bytes | None:
    """Read ``size`` bytes from a record boundary, then continue to the end of the current record.

    An oversized record is first validated without being buffered; returns None if its quoting is malformed.
    """
    offset = stream.tell()
    bom = b"" if offset else codecs.BOM_UTF8
    buffer = bytearray(stream.read(size))
    remaining_chunks = _read_to_record_end(stream, buffer.count(b'"'))
    for chunk in remaining_chunks:
        buffer += chunk
        if len(buffer) > UNCHECKED_BYTES:
            if not _has_valid_quoting(
                chain([buffer.removeprefix(bom)], remaining_chunks)
            ):
                return None
            length = stream.tell() - offset
            if length > _MAX_VALUE_BYTES:
                raise OverflowError(
                    f"The record that ends at byte {offset + length} is too long for Spark to hold."
                )
            stream.seek(offset)
            buffer = stream.read(length)
    return bytes(buffer).removeprefix(bom)


def _read_to_record_end(stream: BinaryIO, quote_count: int) -> Iterator[bytes]:
    """Yield chunks up to and including the next unquoted newline, given the number of quotes seen so far."""
    while chunk := stream.readline(BLOCK_BYTES):
        yield chunk
        quote_count += chunk.count(b'"')
        if quote_count % 2 == 0 and chunk.endswith(b"\n"):
            return


def _has_valid_quoting(chunks: Iterable[bytes]) -> bool:
    """Check that quotes open and close only at field boundaries. An escaped (doubled) quote closes and reopens."""
    in_quotes, prev_byte = False, b"\n"
    for chunk in chunks:
        for token in filter(None, re.split(b'(")', chunk)):
            if not in_quotes and (
                prev_byte not in b',\n"'
                if token == b'"'
                else prev_byte == b'"' and token[:1] not in b",\r\n"
            ):
                return False
            in_quotes = in_quotes ^ (token == b'"')
            prev_byte = token[-1:]
    return not in_quotes


def _decode(block: bytes | None) -> str | None:
    return (
        None if block is None else block.decode(errors="replace").replace("\r\n", "\n")
    )
