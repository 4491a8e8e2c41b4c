"""Jobs that process the document share. None of them moves, modifies or deletes a source file."""

import math
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, pmod, xxhash64

from claimloom.plans.documents import linking, share
from claimloom.plans.documents.store import (
    DocumentStore,
    with_fingerprints,
    mark_already_stored,
)
from claimloom.session import materialize_with_stats
from claimloom.sources.files import with_file_bytes, write_files
from claimloom.sources.stored import Run
from claimloom.sources.workbooks import encode_workbooks, read_columns

MANIFEST_ROWS = 50_000


def link_documents(
    pending_files: DataFrame,
    orders: DataFrame,
    output: str,
    rows_per_workbook: int = MANIFEST_ROWS,
) -> DataFrame:
    """Link pending files to orders, write the `manifest` under `output`, and return the linked files."""
    linked = _link_to_highest_orders(pending_files, orders)
    export_manifest(
        linking.manifest(linked), Run(output).path("manifest"), rows_per_workbook
    )
    return linked


def export_manifest(
    manifest: DataFrame, folder: str, rows_per_workbook: int = MANIFEST_ROWS
) -> None:
    """Write a manifest, unless empty, to `manifest_<n>_of_<total>.xlsx` files of about `rows_per_workbook` rows."""
    if num_parts := math.ceil(manifest.count() / rows_per_workbook):
        file_name = format_string(
            f"manifest_%d_of_{num_parts}.xlsx",
            pmod(xxhash64("full_path"), lit(num_parts)) + 1,
        )
        write_files(
            encode_workbooks(
                manifest.withColumn("file_path", file_name),
                manifest.columns,
                ["full_path"],
            ),
            folder,
        )


def _link_to_highest_orders(pending_files: DataFrame, orders: DataFrame) -> DataFrame:
    return linking.link_files(
        pending_files,
        materialize_with_stats(linking.highest_orders_of(orders, pending_files)),
    )


def upload_from_manifest(
    workbooks: DataFrame,
    file_reader: Callable[[DataFrame], DataFrame],
    store: DocumentStore,
    output: str,
    load_time: datetime,
) -> DataFrame:
    """Atomically store the files listed in manifest workbooks under the orders specified there.

    Files are not relinked, so manual corrections are preserved. `file_reader` returns the files for a DataFrame
    of `file_path` values. Rows with no order or no file are saved as `rejects` and returned. The upload fails
    if a workbook is unreadable or lacks a required column.
    """
    run = Run(output)
    manifest = read_columns(
        workbooks, ["filename", "full_path", "max_order_id"], required=True
    ).select(
        "filename",
        col("full_path").alias("file_path"),
        col("max_order_id").try_cast("long"),
    )
    files = file_reader(manifest)
    entries = materialize_with_stats(linking.follow_manifest(manifest, files))
    rejects = entries.where("load_state <> 'loadable'").selectExpr(
        "filename", "file_path", "load_state AS reason"
    )
    store.add(files.join(entries, "file_path"), load_time, run.name)
    return run.save("rejects", rejects)


def ingest_documents(
    pending_files: DataFrame,
    orders: DataFrame,
    store: DocumentStore,
    output: str,
    load_time: datetime,
    backup_folder: str = linking.BACKUP_FOLDER,
    strict: bool = False,
) -> None:
    """Store the pending documents, linking each to its account's highest order ID.

    Writes `manifest` and `rejects` under `output`, then `tidy_plan` only after the documents are
    committed. With `strict`, a document without an order fails the entire load.
    """
    run = Run(output)
    linked = _link_to_highest_orders(pending_files, orders)
    export_manifest(linking.manifest(linked), run.path("manifest"))
    rejects = run.save("rejects", linking.rejects(linked))
    if strict and not rejects.where("reason = 'no_order'").isEmpty():
        raise ValueError(f"some documents have no order; see {run.path('rejects')}")
    store.add(linked, load_time, run.name)
    run.save("tidy_plan", linking.tidy_plan(linked, backup_folder))


def resume_upload(
    pending_files: DataFrame,
    orders: DataFrame,
    store: DocumentStore,
    output: str,
    load_time: datetime,
) -> DataFrame:
    """Store the pending documents, skipping those already in the table with the same name and content.

    Saves and returns `outcomes`, which marks each document as 'already_stored', 'added' or 'no_order'.
    """
    run = Run(output)
    documents = with_fingerprints(
        with_file_bytes(pending_files.where("account_number IS NOT NULL"))
    )
    linked = materialize_with_stats(
        linking.link_files(documents, linking.highest_orders_of(orders, pending_files))
    )
    if store.table.exists():
        linked = materialize_with_stats(mark_already_stored(linked, store.read()))
    new_files = linked.where("load_state = 'loadable'").select(
        "filename", "max_order_id", "load_state"
    )
    store.add(pending_files.join(new_files, "filename"), load_time, run.name)
    outcomes = linked.selectExpr(
        "filename AS file_name",
        "if(load_state = 'loadable', 'added', load_state) AS outcome",
        "max_order_id AS order_id",
    )
    return run.save("outcomes", outcomes)


def plan_tidying(
    pending_files: DataFrame,
    orders: DataFrame,
    output: str,
    backup_folder: str = linking.BACKUP_FOLDER,
) -> DataFrame:
    """Write and return the upload folder's cleanup plan (`tidy_plan`) without uploading anything."""
    linked = linking.link_files(
        pending_files, linking.highest_orders_of(orders, pending_files)
    )
    return Run(output).save("tidy_plan", linking.tidy_plan(linked, backup_folder))


def plan_purge(
    files: DataFrame, output: str, folders: Sequence[str] = share.SCRATCH_FOLDERS
) -> DataFrame:
    """Write and return the `purge_plan` for the given scratch folders."""
    return Run(output).save("purge_plan", share.purge_plan(files, folders))
