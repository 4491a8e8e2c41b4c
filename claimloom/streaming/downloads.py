"""Incrementally update print matches and download outcomes from the download bots' log stream.

Late-arriving rows can change a result of any age. Instead of keeping the whole log in the state store,
each micro-batch is appended to a time-partitioned history, and only the results it can affect are
recomputed with the batch rules. A timeout is provisional until its timeout period has elapsed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from claimloom.operators.blocks import BLOCK, block_index, assign_overlapping_blocks
from claimloom.operators.joins import semi_join
from claimloom.operators.ranking import last_per_key
from claimloom.plans.downloads import log as rules
from claimloom.session import truncate_lineage
from claimloom.sources.hadoop import exists
from claimloom.sources.stored import BatchTable, KeyedTable
from claimloom.streaming.batches import StreamConfig


@dataclass(frozen=True)
class DownloadLogHistory:
    """The download log history, partitioned into intervals of `hours`. Do not change `hours` for an existing folder."""

    folder: str
    hours: int = 1

    def add(self, df: DataFrame, timestamp_col: str) -> None:
        """Append a batch. The rules ignore duplicate rows, so a plain append is safe even when a batch is replayed."""
        with_period_df = df.withColumn(
            "period", block_index(rules.epoch_second(timestamp_col), 3600 * self.hours)
        )
        with_period_df.hint("rebalance", "period").write.mode("append").partitionBy(
            "period"
        ).parquet(self.folder)

    def near(self, df: DataFrame, timestamp_col: str, margin: int = 0) -> DataFrame:
        """Read only the partitions within `margin` seconds of a row in `df`. Collects their IDs to the driver."""
        spark = df.sparkSession
        epoch_seconds = rules.epoch_second(timestamp_col)
        blocks = (
            assign_overlapping_blocks(
                df, epoch_seconds, 3600 * self.hours, margin, margin
            )
            .select(BLOCK)
            .distinct()
            .collect()
        )
        paths = [
            path
            for (block,) in blocks
            if exists(spark, path := f"{self.folder}/period={block}")
        ]
        return spark.read.schema(df.schema).parquet(*paths) if paths else df.limit(0)


def match_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of print-to-file matches. New rows can only improve a match, so the merge keeps the best one."""
    return KeyedTable(
        spark,
        folder,
        lambda df: last_per_key(df, ["log_id"], rules.poll_sort_key("seen_at")),
    )


def track_matches(
    log_df: DataFrame,
    history: DownloadLogHistory,
    table: KeyedTable,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Maintain one result per print event. A print and a poll are matched in the batch where the later one arrives."""
    timeout = rules.APPEAR_TIMEOUT_SECONDS
    epoch_seconds = rules.epoch_second("logged_at")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        history.add(batch_df, "logged_at")
        history_df = history.near(batch_df, "logged_at", margin=timeout)
        affected_blocks_df = assign_overlapping_blocks(
            batch_df, epoch_seconds, timeout, behind=timeout, ahead=timeout
        )
        candidates_df = semi_join(
            history_df.withColumn(BLOCK, block_index(epoch_seconds, timeout)),
            affected_blocks_df,
            ["folder", BLOCK],
        )
        table.upsert(rules.match_prints(candidates_df), batch_name)

    return schedule.start(
        log_df.drop("search_term", "doc_label", "size_bytes"), process_batch
    )


def settlement_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of download outcomes. The merge keeps the highest `revision` for each download."""
    return KeyedTable(
        spark, folder, lambda df: last_per_key(df, rules.DOWNLOAD_KEY, ["revision"])
    )


def track_download_outcomes(
    log_df: DataFrame,
    history: DownloadLogHistory,
    table: KeyedTable,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Maintain one outcome per download, recomputing it whenever a new poll for that download arrives."""

    def process_batch(polls_df: DataFrame, batch_name: str) -> None:
        history.add(polls_df, "created_at")
        table.upsert(
            _compute_download_outcomes(polls_df, history).withColumn(
                "revision", lit(table.next_revision())
            ),
            batch_name,
        )

    return schedule.start(rules.filter_polls_with_size(log_df), process_batch)


def track_pending_downloads(
    log_df: DataFrame,
    history: DownloadLogHistory,
    table: KeyedTable,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Like `track_download_outcomes`, but report a timeout as 'pending' until the log's max event time reaches it.

    The max event time and the pending download keys are stored with the checkpoint, so each batch re-evaluates only
    pending and newly polled downloads.
    """
    state_table = BatchTable(log_df.sparkSession, f"{schedule.checkpoint}/pending")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        polls_df = rules.filter_polls_with_size(batch_df)
        history.add(polls_df, "created_at")
        state_df = (
            state_table.read()
            if state_table.exists()
            else polls_df.limit(0).select(*rules.DOWNLOAD_KEY, "logged_at")
        )
        max_event_time_df = truncate_lineage(
            batch_df.unionByName(state_df, True).agg(
                F.max("logged_at").alias("logged_at")
            )
        )
        outcomes_df = _compute_download_outcomes(
            polls_df.unionByName(state_df.where("created_at IS NOT NULL"), True),
            history,
        )

        is_pending = (col("outcome") == "timed_out") & (
            col("decided_at") > max_event_time_df.scalar()
        )
        outcome = when(is_pending, "pending").otherwise(col("outcome"))
        decided_at = when(~is_pending, col("decided_at"))
        updates_df = truncate_lineage(
            outcomes_df.withColumns({"outcome": outcome, "decided_at": decided_at})
        )
        table.upsert(
            updates_df.withColumn("revision", lit(table.next_revision())), batch_name
        )
        state_table.replace(
            updates_df.where("outcome = 'pending'")
            .select(*rules.DOWNLOAD_KEY)
            .unionByName(max_event_time_df, True)
        )

    return schedule.start(log_df, process_batch)


def _compute_download_outcomes(
    polls_df: DataFrame, history: DownloadLogHistory
) -> DataFrame:
    """Compute the outcome of each download in `polls_df` from its full poll history."""
    return rules.settle_downloads(
        semi_join(history.near(polls_df, "created_at"), polls_df, rules.DOWNLOAD_KEY)
    )
