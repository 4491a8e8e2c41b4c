"""Convert a directory of legacy ARC files to WARC, and read WARC files into a DataFrame.

Tasks stream the files, so files are never fully loaded into memory and payloads are never shuffled. The first pass
computes payload digests, Spark identifies duplicate payloads, and the second pass writes one WARC file per ARC file.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    nullif,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.llm.arc import read_arc
from claimloom.llm.ragged import iter_rows
from claimloom.llm.scratch import ScratchDir, materialize
from claimloom.llm.warc import RECORD_FIELDS, WarcRecord, read_warc
from claimloom.operators.joins import lookup
from claimloom.sources.files import list_files, new_file, open_file
from claimloom.sources.hadoop import qualify_path, touch

MIN_REVISIT_BYTES = 100
BATCH_BYTES = 8 << 20

RESPONSE_SCHEMA = "file_path string, ordinal long, record_id string, url string, date string, digest string, http_head string"
OUTCOME_SCHEMA = "file_path string, warc_path string, records long, revisits long, faults long, first_fault string"
RECORD_SCHEMA = (
    "file_path string, record_id string, record_type string, url string, date string, refers_to string, "
    "payload_digest string, content_type string, http_head string, payload binary"
)


def convert_archives(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    order_by: Column | str = "date",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each `.arc` or `.arc.gz` under `arc_dir` to `.warc` or `.warc.gz`, and return a summary row per file.

    Responses with payloads of at least `min_revisit_bytes` are deduplicated across all files: the first is kept
    and the rest become revisit records that refer to it. `order_by` determines which is first and may reference
    `date`, `url` and `http_head`. Nulls sort last, and ties are broken by file path and record position.

    Corrupt sections are skipped and counted in `faults`. An empty input file produces an empty output file.
    The conversion is idempotent.
    """
    files_df = _list_archive_files(spark, arc_dir, "arc")
    output_dir = qualify_path(spark, warc_dir)

    def scan_responses(file_path: str, location: str) -> Iterator[tuple]:
        for ordinal, record in enumerate(
            _read_converted_records(file_path, location, [])
        ):
            if (
                record.fields["WARC-Type"] == "response"
                and len(record.payload) >= min_revisit_bytes
            ):
                field_names = (
                    "WARC-Record-ID",
                    "WARC-Target-URI",
                    "WARC-Date",
                    "WARC-Payload-Digest",
                )
                yield file_path, ordinal, *map(
                    record.fields.get, field_names
                ), record.http_head.decode("latin-1")

    def convert_file(
        file_path: str, location: str, revisits: list[dict] | None
    ) -> Iterator[tuple]:
        originals = {revisit.pop("ordinal"): revisit for revisit in revisits or []}
        warc_path = re.sub(r"(?i)\.arc(\.gz)?$", r".warc\1", file_path)
        errors = []
        num_written = 0
        with new_file(f"{output_dir}/{warc_path}") as output:
            for record in _read_converted_records(file_path, location, errors):
                encoded = (
                    record.revisiting(**originals[num_written])
                    if num_written in originals
                    else record
                ).encode()
                # Write one gzip member per record so that other tools can seek to any record.
                output.write(
                    zlib.compress(encoded, compression_level, 31)
                    if _is_gzip(warc_path)
                    else encoded
                )
                num_written += 1
        yield file_path, warc_path, num_written, len(originals), len(errors), (
            errors[0] if errors else None
        )

    with ScratchDir(spark, "archives") as scratch:
        responses_df = _for_each_file(
            files_df, scan_responses, RESPONSE_SCHEMA
        ).withColumn("rank", coalesce(order_by))
        revisits_df = scratch.table(
            _revisits_by_file(scratch.table(responses_df.drop("http_head")))
        )
        summary_df = materialize(
            _for_each_file(
                files_df.join(revisits_df, "file_path", "left"),
                convert_file,
                OUTCOME_SCHEMA,
            ),
            "outcomes",
        )
    touch(spark, f"{output_dir}/_SUCCESS")
    return summary_df


def read_archives(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Read the WARC files under `warc_dir`, one row per record. Revisit records have an empty `payload`."""

    def read_records(file_path: str, location: str) -> Iterator[tuple]:
        with _open_archive(location) as stream:
            for record in read_warc(stream):
                fields = map(record.fields.get, RECORD_FIELDS)
                yield file_path, *fields, record.http_head.decode(
                    "latin-1"
                ), record.payload

    return _for_each_file(
        _list_archive_files(spark, warc_dir, "warc"), read_records, RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct of `columns`, taken from the referenced record for revisits and the row itself otherwise."""
    original = struct(*columns).alias("original")
    is_revisit = col("record_type") == "revisit"
    originals_df = records_df.where(~is_revisit).select(
        col("record_id").alias("refers_to"), original
    )
    revisits_df = lookup(records_df.where(is_revisit), originals_df, ["refers_to"])
    return (
        records_df.where(~is_revisit)
        .withColumn("original", original)
        .unionByName(revisits_df)
    )


def http_header(name: str) -> Column:
    """Extract a header value from `http_head`, or null if it is missing or empty."""
    return nullif(
        regexp_extract("http_head", rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _revisits_by_file(responses_df: DataFrame) -> DataFrame:
    """Group duplicate records by file, pairing each with the first record that has the same payload digest."""
    sort_key = struct(
        col("rank").isNull(), "rank", "file_path", "ordinal", "record_id", "url", "date"
    )
    digests_df = responses_df.groupBy("digest").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    duplicates_df = lookup(
        responses_df, digests_df.where("copies > 1"), ["digest"], "inner"
    )
    revisit = struct("ordinal", "first.record_id", "first.url", "first.date")
    return (
        duplicates_df.where("record_id <> first.record_id")
        .groupBy("file_path")
        .agg(collect_list(revisit).alias("of"))
    )


def _list_archive_files(
    spark: SparkSession, directory: str, extension: str
) -> DataFrame:
    files_df = list_files(spark, directory, recursive=True)
    return files_df.where(col("file_path").rlike(rf"(?i)\.{extension}(\.gz)?$")).select(
        "file_path", "location"
    )


def _for_each_file(
    files_df: DataFrame, process_file: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `process_file` with each file's column values, one task per file, and emit its rows in size-bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_row in iter_rows(batches):
            for row in process_file(*file_row):
                rows.append(row)
                buffered_bytes += sum(
                    len(value) for value in row if isinstance(value, (str, bytes))
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    return files_df.repartitionByRange(
        max(files_df.count(), 1), "file_path"
    ).mapInArrow(process_partition, schema)


def _read_converted_records(
    file_path: str, location: str, errors: list[str]
) -> Iterator[WarcRecord]:
    with _open_archive(location) as stream:
        for ordinal, arc_record in enumerate(read_arc(stream, errors)):
            yield WarcRecord.of_capture(arc_record, file_path, ordinal)


def _is_gzip(path: str) -> bool:
    return path.lower().endswith(".gz")


@contextmanager
def _open_archive(location: str) -> Iterator[BinaryIO]:
    with open_file(location) as file:
        yield (
            gzip.GzipFile(fileobj=file, mode="rb")
            if _is_gzip(location)
            else io.BufferedReader(file)
        )
