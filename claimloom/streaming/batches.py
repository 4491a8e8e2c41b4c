"""Streaming sources and exactly-once micro-batch processing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.dates import timestamp_ntz_lit
from claimloom.session import truncate_lineage, sql_setting
from claimloom.sources.datasets import SCHEMAS
from claimloom.sources.files import list_files
from claimloom.sources.stored import KeyedTable

FILES_PER_BATCH = 1000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# File names are reused after a folder is cleaned up, so all three columns are needed to identify a file.
FILE_VERSION_COLUMNS = ["file_path", "modified_at", "byte_count"]

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class FileShareSource:
    """A streaming source of new files directly in `folders` under `root`, or by default anywhere under `root`.

    Files must appear atomically. Spark's built-in file source would miss empty files, names that start with '_' or
    '.', and reused names. Each trigger therefore runs a distributed listing of the share, and a file log stored with
    the checkpoint records which batch each file belongs to.
    """

    spark: SparkSession
    root: str
    folders: Sequence[str] | None = None

    def ticks(self) -> DataFrame:
        """Return a rate stream that produces a micro-batch on every trigger."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )

    def on_tick(self, file_log_folder: str, handler: BatchHandler) -> BatchHandler:
        """Return a per-trigger callback that calls `handler` with a listing of the new files, if there are any."""
        file_log = KeyedTable(self.spark, file_log_folder, merge=lambda df: df)

        def process_new_files(_: DataFrame, batch_name: str) -> None:
            files_df = list_files(
                self.spark, self.root, self.folders or [""], recursive=not self.folders
            )
            if file_log.has_batch(batch_name):
                files_df = files_df.join(
                    file_log.read().where(col("batch") == batch_name),
                    FILE_VERSION_COLUMNS,
                    "left_semi",
                )
            elif file_log.exists() and (
                min_modified_at := files_df.agg(F.min("modified_at")).first()[0]
            ):
                processed_df = file_log.read().where(
                    col("modified_at") >= timestamp_ntz_lit(min_modified_at)
                )
                files_df = files_df.join(
                    processed_df, FILE_VERSION_COLUMNS, "left_anti"
                )
            if not (files_df := truncate_lineage(files_df)).isEmpty():
                file_log.upsert(
                    files_df.select(
                        *FILE_VERSION_COLUMNS, lit(batch_name).alias("batch")
                    ),
                    batch_name,
                )
                handler(files_df, batch_name)

        return process_new_files


StreamSource = DataFrame | FileShareSource


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location and trigger settings of a streaming query.

    `every` is the trigger interval, such as '1 minute'. Without it, the query processes all available
    data and then stops. `state_partitions` sets the number of state store partitions for an aggregation
    and is fixed for the lifetime of the checkpoint. It defaults to the session's shuffle partition count.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self, source: StreamSource, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls `handler` with each micro-batch and a batch name that is stable across replays."""
        if isinstance(source, FileShareSource):
            return self.start(
                source.ticks(), source.on_tick(f"{self.checkpoint}/files", handler)
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a new stream writing to the same table gets new batch names.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            source.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def start_upserts(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Start a query that upserts the changed rows of a streaming aggregation into `table`."""

        def upsert_batch(updates_df: DataFrame, batch_name: str) -> None:
            if table.has_batch(batch_name):
                # The batch is already committed, but the state store only advances when its rows are consumed.
                updates_df.write.format("noop").mode("append").save()
            table.upsert(updates_df, batch_name)

        # A streaming query copies the session configuration when it starts.
        spark = aggregated_df.sparkSession
        with sql_setting(
            spark,
            SHUFFLE_PARTITIONS_KEY,
            self.state_partitions or spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        ):
            return self.start(aggregated_df, upsert_batch, "update")


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a raw table as a stream from the Parquet files that land in `folder`."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
