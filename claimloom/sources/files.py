"""Distributed listing, reading and writing of a file share, as a DataFrame with one row per file.

Spark's `binaryFile` source skips empty files and names that start with '_' or '.', which these
jobs need. Listing is also decoupled from reading, so jobs can filter and join on file names before
loading contents, which keeps the bytes out of every shuffle.

Jobs accept either a file listing or a stored table of `file_path` and `file_bytes`.
"""

import itertools
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length
from pyspark.sql.types import BinaryType, StructField, StructType

from claimloom.session import truncate_lineage, sql_setting
from claimloom.sources.hadoop import exists, qualify_path

ENTRIES = "file_path string, location string, byte_count long, modified_at timestamp_ntz, is_folder boolean"
ENTRY_TYPES = pa.schema(
    {
        "file_path": pa.string(),
        "location": pa.string(),
        "byte_count": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_folder": pa.bool_(),
    }
)
PAGE_ENTRIES = 10_000
# A worker holds several copies of a batch during transfer and does not release that memory afterwards.
BATCH_BYTES = 4 << 20
TASK_BYTES = 512 << 20
OPEN_COST_BYTES = 32 << 10
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_remote_stores: dict[str, tuple[FileSystem, str]] = {}


class _Entry(NamedTuple):
    file_path: str
    location: str
    byte_count: int | None
    modified_at: datetime | int | None
    is_folder: bool


def list_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] = ("",),
    recursive: bool = False,
) -> DataFrame:
    """Return a snapshot of the files in `folders` under `root`. The root must exist; missing folders are ignored.

    `file_path` is relative to `root`, `location` is absolute and `modified_at` is in UTC. Listing a
    folder is sequential, so each folder gets one task, which emits its entries in batches.
    """
    if not exists(spark, root):
        raise FileNotFoundError(f"there is no share at {root}")
    root = qualify_path(spark, root).rstrip("/")
    folder_names = sorted({folder.rstrip("/") for folder in folders})
    folder_rows = [
        (name, posixpath.join(root, name), None, None, True) for name in folder_names
    ]
    # Use an RDD: unlike a local list, it has no size estimate that could trigger a broadcast of the whole listing.
    entries = spark.createDataFrame(
        spark.sparkContext.parallelize(folder_rows, max(len(folder_rows), 1)), ENTRIES
    )
    num_partitions = spark.sparkContext.defaultParallelism
    entries = _flat_map_entries(entries, _list_folder).repartition(
        num_partitions, "file_path"
    )
    if recursive:
        entries = _flat_map_entries(entries, _descendants).repartition(
            num_partitions, "file_path"
        )
    return truncate_lineage(
        _flat_map_entries(entries.where("NOT is_folder"), _stat_file).drop("is_folder")
    )


def find_files(paths: DataFrame, root: str) -> DataFrame:
    """List the `file_path` values that exist as files under `root`, dropping unsafe ones to prevent path traversal."""
    if not exists(paths.sparkSession, root):
        raise FileNotFoundError(f"there is no share at {root}")
    safe_paths = (
        paths.select("file_path")
        .where(~col("file_path").rlike(r"(\A|/)\.\.(/|\z)|\x00"))
        .distinct()
    )
    location = concat(
        lit(qualify_path(paths.sparkSession, root).rstrip("/") + "/"), "file_path"
    )
    entries = safe_paths.withColumn("location", location).to(
        StructType.fromDDL(ENTRIES)
    )
    return truncate_lineage(_flat_map_entries(entries, _stat_file).drop("is_folder"))


def _flat_map_entries(
    entries: DataFrame, func: Callable[[_Entry], Iterator[_Entry]]
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            entry
            for batch in batches
            for row in batch.to_pylist()
            for entry in func(_Entry(**row))
        )
        for page in itertools.batched(results, PAGE_ENTRIES):
            yield pa.record_batch(list(zip(*page)), schema=ENTRY_TYPES)

    return entries.mapInArrow(map_batches, ENTRIES)


def _list_folder(folder: _Entry) -> Iterator[_Entry]:
    """Yield a folder's direct children. Mounted shares are listed lazily; object stores return all entries at once."""

    def make_entry(name: str, *metadata: object) -> _Entry:
        return _Entry(
            posixpath.join(folder.file_path, name),
            posixpath.join(folder.location, name),
            *metadata,
        )

    filesystem, path = _resolve_location(folder.location)
    if not isinstance(filesystem, LocalFileSystem):
        for info in filesystem.get_file_info(
            FileSelector(path.rstrip("/"), allow_not_found=True)
        ):
            yield make_entry(
                info.base_name,
                info.size,
                (info.mtime_ns or 0) // 1000,
                info.type != FileType.File,
            )
    elif os.path.isdir(path):
        with os.scandir(path) as dir_entries:
            yield from (
                make_entry(entry.name, None, None, entry.is_dir())
                for entry in dir_entries
            )


def _descendants(entry: _Entry) -> Iterator[_Entry]:
    if entry.is_folder:
        for child in _list_folder(entry):
            yield from _descendants(child)
    else:
        yield entry


def _stat_file(file: _Entry) -> Iterator[_Entry]:
    """Yield the file with its size and mtime, skipping it if missing. This dominates listing time on mounted shares."""
    if file.byte_count is not None:
        yield file
        return
    filesystem, path = _resolve_location(file.location)
    if (info := filesystem.get_file_info(path)).is_file:
        yield file._replace(byte_count=info.size, modified_at=info.mtime_ns // 1000)


def with_file_size(files: DataFrame) -> DataFrame:
    """Add a `byte_count` column if missing. Listings already have one."""
    if "byte_count" in files.columns:
        return files
    return files.withColumn("byte_count", octet_length("file_bytes").cast("long"))


def with_file_bytes(files: DataFrame) -> DataFrame:
    """Read file contents into a `file_bytes` column if missing. Stored tables already have one."""
    if "file_bytes" in files.columns:
        return files

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, location in enumerate(
                batch["location"].to_pylist(), start=1
            ):
                contents.append(_read_file(location))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or files_read == len(batch):
                    batch_slice = batch.slice(files_read - len(contents), len(contents))
                    yield batch_slice.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = StructType([*files.schema, StructField("file_bytes", BinaryType())])
    return _repartition_by_size(files).mapInArrow(read_contents, schema)


def map_files(
    files: DataFrame,
    func: Callable[[Iterable[tuple[str, bytes]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's files, passed as an iterator of (path, content) pairs.

    Files from a listing are read lazily by the worker that processes them, so contents do not accumulate in memory.
    """
    has_bytes = "file_bytes" in files.columns
    source_col = "file_bytes" if has_bytes else "location"

    def iter_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            for path, value in zip(batch["file_path"], batch[source_col], strict=True):
                yield path.as_py(), (
                    value.as_py() if has_bytes else _read_file(value.as_py())
                )

    partitioned = files if has_bytes else _repartition_by_size(files)
    return partitioned.select("file_path", source_col).mapInArrow(
        lambda batches: func(iter_contents(batches)), schema
    )


def _repartition_by_size(listing: DataFrame) -> DataFrame:
    """Repartition by total file size. The listing itself is tiny, so it would otherwise get far too few tasks."""
    cost_bytes = listing.agg(F.sum(col("byte_count") + OPEN_COST_BYTES)).first()[0] or 0
    num_partitions = max(
        listing.sparkSession.sparkContext.defaultParallelism, cost_bytes // TASK_BYTES
    )
    return listing.repartition(num_partitions, "file_path")


def write_files(files: DataFrame, root: str) -> int:
    """Write each row's `file_bytes` to its `file_path` under `root` and return the number of files written.

    Files are written to a per-call temporary directory and then moved into place. This makes each write
    atomic, keeps task retries idempotent, and leaves no partial files after executor loss.
    """
    root = qualify_path(files.sparkSession, root).rstrip("/")
    temp_dir = f".unfinished-{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_location(root)
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            if unsafe_paths := [path for path in paths if ".." in path.split("/")]:
                raise ValueError(f"{unsafe_paths[0]!r} would leave the output folder")
            for folder in set(map(posixpath.dirname, paths)):
                filesystem.create_dir(f"{base_path}/{folder}")
            temp_path = f"{base_path}/{temp_dir}/{uuid.uuid4().hex}"
            for path, content in zip(paths, batch["file_bytes"], strict=True):
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{base_path}/{path}")
            yield pa.record_batch({"files": [len(batch)]})

    driver_filesystem, root_path = _resolve_location(root)
    driver_filesystem.create_dir(f"{root_path}/{temp_dir}")
    try:
        with sql_setting(files.sparkSession, ARROW_BATCH_BYTES, BATCH_BYTES):
            write_counts = files.select("file_path", "file_bytes").mapInArrow(
                write_partition, "files long"
            )
            return write_counts.agg(F.sum("files")).first()[0] or 0
    finally:
        driver_filesystem.delete_dir(f"{root_path}/{temp_dir}")


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading within a task."""
    filesystem, path = _resolve_location(location)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for streaming writes within a task, and move it to `location` on success."""
    filesystem, path = _resolve_location(location)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.unfinished-{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(temp_path)
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _read_file(location: str) -> bytes:
    with open_file(location) as stream:
        return stream.read()


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a location to a filesystem and path. Parsed manually because names may contain '%', '#' or '?'."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:([a-z][\w+.-]*):(?://([^/]*))?)?(.*)", location
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), path
    store_uri = f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if store_uri not in _remote_stores:
        _remote_stores[store_uri] = FileSystem.from_uri(store_uri)
    filesystem, base_path = _remote_stores[store_uri]
    return filesystem, base_path.rstrip("/") + path
