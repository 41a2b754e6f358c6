"""Write pages to WARC archives, make the archives seekable, and read them in parallel.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` decompresses it once and writes each record as a separate gzip member, with a sidecar
index of offsets, so that any task can read any record.

Writes are idempotent: files are renamed into place only when complete, and names are derived from the content or
source, so a retried task overwrites its own output. The returned DataFrames list the files of successful attempts.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, length, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from platterwatch import files
from platterwatch.llm import warc_records
from platterwatch.llm.documents import sanitize_text
from platterwatch.llm.tables import stage, compute_task_count
from platterwatch.llm.words import slice_batches
from platterwatch.workspace import Workspace, spread

INDEX_SUFFIX = ".idx.jsonl"
# Records are read in ranges of about RUN_BYTES (compressed) and emitted in batches of about BATCH_BYTES (uncompressed).
RUN_BYTES = 256 << 10
BATCH_BYTES = 8 << 20

_GZIP_WBITS = zlib.MAX_WBITS + 16
_INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **dict.fromkeys(["record_type", "record_id", "url"], pa.string()),
    }
)
_CONTENT_FIELDS = {
    "fields": pa.map_(pa.string(), pa.string()),
    "payload": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_RECORDS_SCHEMA = pa.schema([*_INDEX_SCHEMA, *_CONTENT_FIELDS.items()])


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return each archive's ``path``.

    Each archive is a single gzip stream, rolled over once it holds ``archive_bytes`` of records. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response, and the others as revisit records that refer to it. Rows that tie on that id are all responses, as
    are duplicates whose ids are all null. Null html becomes an empty payload, and html is never truncated. A null
    or empty url becomes ``about:blank``, and characters that are invalid in a header are percent-encoded. Other
    columns are ignored, and an empty input writes nothing.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    sanitized = pages.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    hashed = spread(sanitized).withColumn("digest", unhex(sha2("payload", 256)))
    by_digest = hashed.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    latest = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    with Workspace(spark, "originals") as workspace:
        originals = latest.where("copies > 1").selectExpr(
            "digest", "original.page_id AS original_id", "original.url AS original_url"
        )
        joined = hashed.join(
            stage(workspace, originals, "originals").lookup(), "digest", "left"
        )
        original = struct(
            col("original_id").alias("page_id"), col("original_url").alias("url")
        )
        is_revisit = col("original_id").isNotNull() & ~col("original_id").eqNullSafe(
            col("page_id")
        )
        records = joined.select(
            "page_id", "url", "payload", when(is_revisit, original).alias("original")
        )
        archive_paths = records.mapInArrow(
            partial(_write, files.qualify_location(spark, folder), date, archive_bytes),
            "path string",
        )
        return stage(Workspace(spark, "archives"), archive_paths, "archives").rows


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archives at ``path`` into a folder, with one gzip member per record and a sidecar index each.

    Returns ``source``, the new ``path`` and ``n_records``. A source may be single-member gzip, multi-member gzip
    or uncompressed. Headers and blocks are streamed byte for byte, so they can be any size. Null paths are
    skipped and duplicate paths are processed once. An empty file produces an empty archive; a corrupt file fails
    the job with an error that names it. The index has one JSON line per record.
    """
    spark = archives.sparkSession
    workspace = Workspace(spark, "archives")
    sources = stage(workspace, archives.select("path").dropna().distinct(), "sources")
    partitioned = sources.rows.repartitionByRange(
        compute_task_count(spark, sources.count, 1), "path"
    )
    normalised = partitioned.mapInArrow(
        partial(_normalise_batches, files.qualify_location(spark, folder)),
        "source string, path string, n_records long",
    )
    return stage(workspace, normalised, "normalised").rows


def read_index(archives: DataFrame) -> DataFrame:
    """Read the sidecar indexes of normalised archives.

    Returns ``path``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``.
    """
    return spread(archives.select("path").dropna()).mapInArrow(
        _read_sidecars, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records for the given index rows, adding the columns described in ``warc_records.parse_record``."""
    entries = index.select(*_INDEX_SCHEMA.names).dropna(
        subset=["path", "offset", "length"]
    )
    # Index rows are tiny compared with their records, so set the partition count explicitly rather than by input size.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = entries.repartition(
        num_partitions, "path", floor(col("offset") / RUN_BYTES)
    )
    return partitioned.sortWithinPartitions("path", "offset").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORDS_SCHEMA)
    )


class _StagedFile:
    """An output file that is written under a hidden temporary name and renamed on publish."""

    def __init__(self, folder: str):
        self._filesystem, self._folder = files.resolve_filesystem(folder)
        self._filesystem.create_dir(self._folder)
        self._path = f"{self._folder}/.{uuid.uuid4().hex}.partial"
        self.stream = self._filesystem.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )

    def write_member(self, chunks: Iterator[bytes], level: int) -> None:
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        for chunk in chunks:
            self.stream.write(compressor.compress(chunk))
        self.stream.write(compressor.flush())

    def publish(self, name: str) -> None:
        self.stream.close()
        self._filesystem.move(self._path, f"{self._folder}/{name}")


def _write(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    records = (warc_records.build_page_record(**page, date=date) for page in pages)
    for first_record in records:
        archive = _StagedFile(folder)
        content_hash = hashlib.sha1()
        archive.write_member(
            _take_up_to_size(
                archive_bytes, chain([first_record], records), content_hash.update
            ),
            zlib.Z_BEST_SPEED,
        )
        archive.publish(name := f"pages-{content_hash.hexdigest()}.warc.gz")
        yield pa.record_batch({"path": [f"{folder}/{name}"]})


def _take_up_to_size(
    size: int, records: Iterator[bytes], on_record: Callable[[bytes], None]
) -> Iterator[bytes]:
    """Yield records until their total length reaches ``size``, calling ``on_record`` for each."""
    for record in records:
        on_record(record)
        yield record
        if (size := size - len(record)) <= 0:
            return


def _normalise_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
        name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
        archive = _StagedFile(folder)
        sidecar = _StagedFile(folder)
        try:
            with files.open_stream(source) as raw:
                is_gzipped = raw.peek(2).startswith(b"\x1f\x8b")
                record_count = _rewrite_archive(
                    io.BufferedReader(gzip.open(raw), 1 << 17) if is_gzipped else raw,
                    archive,
                    sidecar,
                )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{source} is no sound WARC archive: {error}") from error
        sidecar.publish(name + INDEX_SUFFIX)
        archive.publish(name)
        yield pa.record_batch(
            {
                "source": [source],
                "path": [f"{folder}/{name}"],
                "n_records": [record_count],
            }
        )


def _rewrite_archive(
    stream: io.BufferedReader, archive: _StagedFile, sidecar: _StagedFile
) -> int:
    record_count = 0
    while parsed_header := warc_records.read_header(stream):
        (header, fields), offset = parsed_header, archive.stream.tell()
        archive.write_member(
            chain(
                [header],
                warc_records.read_block(stream, fields),
                [warc_records.RECORD_TERMINATOR],
            ),
            6,
        )
        entry = {
            "offset": offset,
            "length": archive.stream.tell() - offset,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
        }
        sidecar.stream.write(f"{json.dumps(entry)}\n".encode())
        record_count += 1
    return record_count


def _read_sidecars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with files.open_stream(path + INDEX_SUFFIX) as sidecar:
            for lines in batched(sidecar, 10_000):
                yield pa.RecordBatch.from_pylist(
                    [{**json.loads(line), "path": path} for line in lines],
                    _INDEX_SCHEMA,
                )


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path, entries in groupby(
        (entry for batch in batches for entry in batch.to_pylist()), itemgetter("path")
    ):
        with files.open_stream(path) as archive:
            for entry in entries:
                archive.seek(entry["offset"])
                record = zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                records.append(entry | warc_records.parse_record(record))
                if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
