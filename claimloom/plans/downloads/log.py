"""Reconstruct the download bots' decisions from their log.

Rows may be delivered twice, so they are deduplicated before the shuffle. The data is then partitioned
into time blocks to avoid skew when many bots share a folder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from claimloom.functions.dates import seconds_interval, interval_since_epoch
from claimloom.functions.paths import is_pdf
from claimloom.operators.blocks import BLOCK, IS_OVERLAP, assign_overlapping_blocks
from claimloom.operators.ranking import first_per_key
from claimloom.plans.documents.names import (
    DOCUMENT_TYPES,
    DocumentType,
    base_name,
    name_prefix,
    assign_unique_file_names,
)

# Timeouts for a file to appear and for its size to stabilize, and the allowed clock skew.
APPEAR_TIMEOUT_SECONDS = 90
SETTLE_TIMEOUT_SECONDS = 60
CLOCK_SKEW_SECONDS = 0.5

BLOCK_SECONDS = 600

# File names are reused, so all three columns are needed to identify a download.
DOWNLOAD_KEY = ("folder", "file_name", "created_at")


def epoch_second(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch seconds, for use as the position in `assign_overlapping_blocks`."""
    return interval_since_epoch(timestamp_col).cast("long")


def prints(log: DataFrame) -> DataFrame:
    """Return the print events, each of which is a request for a document."""
    return log.where("log_kind = 'print'")


def filter_pdf_polls(log: DataFrame) -> DataFrame:
    """Return the poll events for PDFs with a known creation time."""
    return log.where("log_kind = 'poll' AND created_at IS NOT NULL").where(
        is_pdf("file_name")
    )


def filter_polls_with_size(log: DataFrame) -> DataFrame:
    """Return the PDF poll events that also report a file size."""
    return (
        filter_pdf_polls(log)
        .where("size_bytes IS NOT NULL")
        .select("log_kind", "log_id", *DOWNLOAD_KEY, "logged_at", "size_bytes")
    )


def poll_sort_key(seen_at_col: str) -> list[Column]:
    """Build a sort key whose maximum is the earliest poll, breaking ties by newest file, then greatest name."""
    return [-interval_since_epoch(seen_at_col), col("created_at"), col("file_name")]


def match_prints(
    log: DataFrame,
    timeout_seconds: int = APPEAR_TIMEOUT_SECONDS,
    clock_skew_seconds: float = CLOCK_SKEW_SECONDS,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Match each print to the first PDF polled in its folder within the timeout that is not older than the print.

    A poll can match prints up to a cutoff: the earlier of the poll time and the file's creation time
    plus the clock skew. A running maximum in descending time order therefore finds the best poll for
    each print, avoiding a range join between prints and polls.
    """
    poll = struct(*poll_sort_key("logged_at"), col("logged_at").alias("seen_at"))
    candidates = filter_pdf_polls(log).select(
        "folder",
        least(
            "logged_at", col("created_at") + seconds_interval(clock_skew_seconds)
        ).alias("moment"),
        poll.alias("sighting"),
    )
    within_timeout = col("sighting.seen_at") < col("moment") + seconds_interval(
        timeout_seconds
    )
    events = (
        prints(log)
        .select("folder", col("logged_at").alias("moment"), "log_id", "account")
        .unionByName(candidates.where(within_timeout), allowMissingColumns=True)
        .groupBy("folder", "moment", "log_id", "account")
        .agg(F.max("sighting").alias("sighting"))
    )
    lookahead_window = Window.partitionBy("folder", BLOCK).orderBy(desc("moment"))
    return (
        assign_overlapping_blocks(
            events, epoch_second("moment"), block_seconds, ahead=timeout_seconds
        )
        .withColumn("sighting", F.max("sighting").over(lookahead_window))
        .where(col("log_id").isNotNull() & ~col(IS_OVERLAP))
        .withColumn("sighting", when(within_timeout, col("sighting")))
        .select(
            "log_id",
            "account",
            "folder",
            "sighting.file_name",
            "sighting.created_at",
            "sighting.seen_at",
        )
    )


def find_contested_downloads(matches: DataFrame) -> DataFrame:
    """Find downloads matched to prints from multiple accounts. All but one would get the wrong patient's file."""
    account_counts = (
        matches.dropna(subset=["account", "file_name"])
        .groupBy(*DOWNLOAD_KEY, "account")
        .count()
    )
    downloads = account_counts.groupBy(*DOWNLOAD_KEY).agg(
        F.sum("count").alias("prints"), count("*").alias("accounts")
    )
    return downloads.where("accounts > 1")


def settle_downloads(
    log: DataFrame,
    timeout_seconds: int = SETTLE_TIMEOUT_SECONDS,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Determine when each download settled (two consecutive polls first reported the same size) or timed out.

    Each time block with non-overlap polls is evaluated as if it were the first, and the earliest block's
    result is used. This keeps a stale file that is polled for months from overloading a single task.
    """
    poll_window = Window.partitionBy(*DOWNLOAD_KEY, BLOCK).orderBy(
        "logged_at", "log_id"
    )
    polls = assign_overlapping_blocks(
        filter_polls_with_size(log).distinct(),
        epoch_second("logged_at"),
        block_seconds,
        ahead=timeout_seconds,
    )
    compared_polls = polls.withColumns(
        {
            "first_seen": first(when(~col(IS_OVERLAP), col("logged_at"))).over(
                poll_window
            ),
            "unchanged": col("size_bytes").eqNullSafe(
                lag("size_bytes").over(poll_window)
            ),
            "next_poll": lead("logged_at").over(poll_window),
        }
    )
    deadline = col("first_seen") + seconds_interval(timeout_seconds)
    is_unchanged = col("unchanged")
    is_last_before_deadline = coalesce("next_poll", deadline) >= deadline
    terminal_polls = compared_polls.where(
        (col("logged_at") < deadline) & (is_unchanged | is_last_before_deadline)
    )
    return first_per_key(
        terminal_polls.drop("log_kind"), DOWNLOAD_KEY, [BLOCK, "logged_at", "log_id"]
    ).select(
        *DOWNLOAD_KEY,
        "first_seen",
        when(is_unchanged, "settled").otherwise("timed_out").alias("outcome"),
        when(is_unchanged, col("logged_at")).otherwise(deadline).alias("decided_at"),
        "size_bytes",
    )


def assign_print_file_names(
    log: DataFrame,
    existing_files: DataFrame,
    document_types: Sequence[DocumentType] = DOCUMENT_TYPES,
) -> DataFrame:
    """Assign each printed document a file name, in print order, using the lowest unused sequence number."""
    search_term = col("search_term")
    default_base = coalesce(
        *[
            when(search_term == doc_type.search_term, doc_type.default_base)
            for doc_type in document_types
        ],
        lit("document"),
    )
    prefix = name_prefix(base_name("doc_label", default_base), search_term, "account")
    requests = (
        prints(log)
        .where("account IS NOT NULL")
        .select("log_id", "logged_at", prefix.alias("prefix"))
        .distinct()
    )
    return assign_unique_file_names(
        requests, existing_files, ["logged_at", "log_id"]
    ).select("log_id", "series_no", "file_name")
