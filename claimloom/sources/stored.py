"""Append-only Parquet storage for job output.

Each write goes to its own folder and is committed only once Spark writes the `_SUCCESS` marker.
Interrupted writes are therefore invisible to readers, even on object stores, and no files are
overwritten or deleted. Tables do not support concurrent writers.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimloom.functions import named
from claimloom.operators.joins import prefilter_by_key
from claimloom.session import create_small_dataframe, sql_setting
from claimloom.sources import hadoop

log = logging.getLogger(__name__)

# Reserved batch names for subfolders with the full table. A snapshot keeps the batch history; a replacement resets it.
SNAPSHOT = "snapshot"
REPLACEMENT = "replacement"

COMPACTION_THRESHOLD_RATIO = 0.25

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 2

# On a mounted share, Hadoop would write a checksum file for each of the many small files in a partitioned report.
# Parquet pages already have their own checksums. These options do not affect other file systems.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class Table(Protocol):
    """A load target that commits each named batch atomically and idempotently."""

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append the rows unless the batch is already committed."""

    def appending(
        self, df: DataFrame, batch_name: str, unit_col: str
    ) -> AbstractContextManager[DataFrame]:
        """Commit an append on context exit, skipping any load unit that contains a row the table rejects.

        A load unit is the set of rows that share a `unit_col` value, such as a source file. Yields the rejected units
        with the error message in `refusal`.
        """

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table and return the new row count."""

    def has_batch(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""

    def exists(self) -> bool:
        """Return whether the table exists and can be read."""

    def read(self) -> DataFrame:
        """Read the current contents of the table."""


class BatchTable:
    """A Parquet table that stores each batch in a subfolder named `<sequence number>.<batch name>.<attempt>`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._schema: StructType | None = None
        self._known: list[str] = []

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append the rows unless the batch is already committed."""
        if not re.fullmatch(r"[\w-]+", batch_name, re.ASCII) or batch_name in (
            SNAPSHOT,
            REPLACEMENT,
        ):
            raise ValueError(f"not a usable batch name: {batch_name!r}")
        if not self.has_batch(batch_name):
            self._write(df, batch_name)

    @contextmanager
    def appending(
        self, df: DataFrame, batch_name: str, unit_col: str
    ) -> Iterator[DataFrame]:
        """Append on context exit. Parquet never rejects rows, so the yielded DataFrame of rejects is empty."""
        yield create_small_dataframe(
            self.spark, [], f"{unit_col} string, refusal string"
        )
        self.append(df, batch_name)

    def has_batch(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        return batch_name in self.batches()

    def next_revision(self) -> int:
        """Return the next sequence number, which increases with every committed write."""
        return _next_sequence_number(self._parts())

    def replace(self, df: DataFrame) -> int:
        """Replace the table contents and return the new row count. Older subfolders are no longer read."""
        self._write(df, REPLACEMENT)
        return self.read().count()

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        names = map(_parse_batch_name, self._parts_since(REPLACEMENT))
        return [name for name in names if name not in (SNAPSHOT, REPLACEMENT)]

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Read the currently committed batches. Later commits do not affect the returned DataFrame."""
        parts = self._parts_since(SNAPSHOT, REPLACEMENT)
        if not parts:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*[f"{self.folder}/{part}" for part in parts])

    def _parts(self) -> list[str]:
        """Return the committed subfolders, oldest first. The listing is cached until another write starts."""
        if not self._known or hadoop.exists(
            self.spark, self._begun_marker(_next_sequence_number(self._known))
        ):
            names = {
                name
                for name in hadoop.names_in(self.spark, self.folder)
                if not name.startswith((".", "_"))
            }
            if invalid_names := [
                name for name in names if not re.fullmatch(r"[0-9]+\.[\w-]+\.\w+", name)
            ]:
                raise ValueError(
                    f"{self.folder} is not a table of batches: it holds {invalid_names[0]!r}"
                )
            unchecked = names.difference(self._known)
            uncommitted = {
                name
                for name in unchecked
                if not hadoop.exists(self.spark, f"{self.folder}/{name}/_SUCCESS")
            }
            self._known = sorted(names - uncommitted)
        return self._known

    def _begun_marker(self, sequence_number: int) -> str:
        return f"{self.folder}/_begun/{sequence_number}"

    def _parts_since(self, *batch_names: str) -> list[str]:
        parts = self._parts()
        start_indexes = [
            index
            for index, part in enumerate(parts)
            if _parse_batch_name(part) in batch_names
        ]
        return parts[max(start_indexes, default=0) :]

    def _write(self, df: DataFrame, batch_name: str) -> None:
        sequence_number = self.next_revision()
        part = f"{sequence_number:09d}.{batch_name}.{uuid.uuid4().hex[:8]}"
        hadoop.touch(self.spark, self._begun_marker(sequence_number))
        _write_parquet(df, f"{self.folder}/{part}")
        self._known.append(part)
        self._schema = df.schema


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, maintained by upserts.

    `merge` reduces any number of rows to one per key, and must give the same result when reapplied
    to its own output. An upsert writes only the changed keys, so its cost scales with the batch
    rather than the table. The deltas are periodically compacted into a new snapshot, but only once
    they are large enough relative to the table to justify the rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 32,
    ):
        super().__init__(spark, folder)
        self.merge = merge
        self.snapshot_every = snapshot_every

    def upsert(self, updates_df: DataFrame, batch_name: str) -> None:
        """Insert new keys and update existing ones, unless the batch is already committed."""
        self.append(updates_df, batch_name)
        base, *deltas = self._parts_since(SNAPSHOT, REPLACEMENT)
        is_compaction_due = deltas and len(deltas) % self.snapshot_every == 0
        if is_compaction_due and sum(
            map(self._size, deltas)
        ) >= COMPACTION_THRESHOLD_RATIO * self._size(base):
            self._write(self.read(), SNAPSHOT)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.merge(super().read())

    def rows_for(self, keys_df: DataFrame, key_col: str) -> DataFrame:
        """Return the current rows for the given keys, skipping files by key range and prefiltering before the merge."""
        min_key, max_key = keys_df.agg(F.min(key_col), F.max(key_col)).first()
        candidates_df = prefilter_by_key(
            super().read().where(col(key_col).between(min_key, max_key)),
            keys_df,
            key_col,
        )
        return self.merge(candidates_df).join(keys_df, key_col, "left_semi")

    def _size(self, part: str) -> int:
        return hadoop.get_file_count_and_size(self.spark, f"{self.folder}/{part}")[1]


def _next_sequence_number(parts: Sequence[str]) -> int:
    return int(parts[-1].split(".")[0]) + 1 if parts else 1


def _parse_batch_name(part: str) -> str:
    return part.split(".")[1]


def new_batch_name() -> str:
    """Generate a unique batch name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class Run:
    """A single job run, which writes its reports to `<folder>/<report>/run=<name>`."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.name = new_batch_name()

    def path(self, report_name: str) -> str:
        """Return the output path of a report for this run."""
        return f"{self.folder}/{report_name}/run={self.name}"

    def save(
        self, report_name: str, df: DataFrame, folder_per: str | None = None
    ) -> DataFrame:
        """Write a report, optionally partitioned by the non-null string column `folder_per`, and read it back."""
        partition_cols = [folder_per] if folder_per else []
        _write_parquet(df, self.path(report_name), partition_cols)
        saved_df = _read_back(df, self.path(report_name))
        # Spark reads an empty-string partition value back as null.
        return (
            saved_df.fillna("", partition_cols).select(*map(named, df.columns))
            if folder_per
            else saved_df
        )

    def export(self, report_name: str, df: DataFrame, folder_per: str) -> None:
        """Write a partitioned report like `save`, but without listing or reading back the output."""
        _build_writer(df, [folder_per]).parquet(self.path(report_name))
        if log.isEnabledFor(logging.INFO):
            log.info("wrote %d rows to %s", df.count(), self.path(report_name))


def _build_writer(df: DataFrame, partition_cols: Sequence[str]) -> DataFrameWriter:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    return (
        writer.partitionBy(*partition_cols).options(**NO_CHECKSUM_OPTIONS)
        if partition_cols
        else writer
    )


def _write_parquet(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    _build_writer(df, partition_cols).parquet(path)
    if log.isEnabledFor(logging.INFO):
        log.info("wrote %d rows to %s", _read_back(df, path).count(), path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    """Read back the written rows with limited partition discovery parallelism.

    By default Spark launches a task per subfolder, which takes far longer than listing that subfolder.
    """
    spark = df.sparkSession
    with sql_setting(
        spark,
        LISTING_PARALLELISM_KEY,
        LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    ):
        return spark.read.schema(df.schema).parquet(path)
