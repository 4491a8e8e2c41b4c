"""Streaming ingestion of documents and report workbooks."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.paths import is_direct_child, is_pdf
from claimloom.plans.documents import linking
from claimloom.plans.documents.store import DocumentStore, with_fingerprints
from claimloom.plans.reports.flatten import flatten_claims
from claimloom.plans.workbooks.jobs import REPORT_FOLDER, report_grid
from claimloom.session import truncate_lineage, materialize_with_stats
from claimloom.sources.files import with_file_bytes
from claimloom.sources.stored import Table
from claimloom.sources.workbooks import scan_workbooks
from claimloom.streaming.batches import StreamSource, StreamConfig


def record_new_pdfs(
    files: StreamSource, table: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Record each new PDF exactly once, with its size and content hash."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        pdfs_df = with_file_bytes(batch_df.where(is_pdf("file_path"))).select(
            "file_path", "file_bytes"
        )
        table.append(with_fingerprints(pdfs_df), batch_name)

    return schedule.start(files, process_batch)


def ingest_document_stream(
    files: StreamSource,
    get_latest_orders: Callable[[DataFrame], DataFrame],
    store: DocumentStore,
    rejects_table: Table,
    schedule: StreamConfig,
    folder: str = linking.UPLOAD_FOLDER,
) -> StreamingQuery:
    """Store each document that arrives in the upload folder, or record why it was rejected.

    `get_latest_orders` is called on every batch to look up the highest order ID for each of its accounts, so a
    long-running stream picks up new orders.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        ingest_batch(
            linking.waiting_files(batch_df, folder),
            get_latest_orders,
            store,
            rejects_table,
            batch_name,
        )

    return schedule.start(files, process_batch)


def ingest_batch(
    pending_files_df: DataFrame,
    get_latest_orders: Callable[[DataFrame], DataFrame],
    store: DocumentStore,
    rejects_table: Table,
    batch_name: str,
) -> DataFrame:
    """Link pending files to orders, store or reject each one, and return the link results. Writes are idempotent."""
    linked_df = linking.link_files(
        pending_files_df, materialize_with_stats(get_latest_orders(pending_files_df))
    )
    if rejects_table.has_batch(batch_name):
        # A matching order may have arrived since the interrupted attempt, but a rejected file must not also be stored.
        linked_df = linked_df.join(
            materialize_with_stats(
                rejects_table.read().where(col("batch") == batch_name)
            ),
            "file_path",
            "left_anti",
        )
    rejects_table.append(
        linking.rejects(linked_df).withColumn("batch", lit(batch_name)), batch_name
    )
    store.add(linked_df, datetime.now(), batch_name)
    return linked_df


def flatten_report_stream(
    files: StreamSource,
    claim_lines_table: Table,
    errors_table: Table,
    schedule: StreamConfig,
    folder: str = REPORT_FOLDER,
    dates: bool = False,
) -> StreamingQuery:
    """Append the claim lines of each report workbook that lands in `folder`, and record any read errors."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        grid_df = truncate_lineage(
            report_grid(
                scan_workbooks(
                    batch_df.where(is_direct_child("file_path", folder)), dates=dates
                )
            )
        )
        errors_table.append(
            grid_df.where("error IS NOT NULL").select("source_file", "error"),
            batch_name,
        )
        claim_lines_table.append(
            flatten_claims(grid_df.where("row_idx IS NOT NULL")), batch_name
        )

    return schedule.start(files, process_batch)
