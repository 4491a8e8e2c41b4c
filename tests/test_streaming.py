"""Tests that each stream matches its batch equivalent despite out-of-order rows and two injected failures."""

import math
import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimloom.functions.paths import path_basename
from claimloom.plans.documents.duckdb_sql import FILE_RELATIONS
from claimloom.plans.documents.store import DocumentStore
from claimloom.plans.downloads.duckdb_sql import MATCH_DOWNLOADS, SETTLED_FILES
from claimloom.plans.prior_auth.model import WEIGHTS_SCHEMA
from claimloom.plans.worklist.orders import OrderBook
from claimloom.session import create_small_dataframe
from claimloom.sources.datasets import REPORTING_DAY, SCHEMAS, read_table
from claimloom.sources.stored import BatchTable
from claimloom.streaming import documents, downloads, orders, scores
from claimloom.streaming.batches import StreamConfig, FileShareSource, read_table_stream
from tests import brute_force
from tests.sample_files import pdf
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fail_on_nth_call,
    read_table_rows,
)

NUM_BATCHES = 3


class StreamHarness:
    """Manages a landing directory for out-of-order input, along with output tables and a checkpoint."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.schedule = StreamConfig(self.path("checkpoint"))
        self.history = downloads.DownloadLogHistory(self.path("history"))

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, self.path(name))

    def land(self, name: str, rows: list[tuple]):
        create_small_dataframe(self.spark, rows, SCHEMAS[name]).write.mode(
            "append"
        ).parquet(self.path(name))
        return read_table_stream(self.spark, self.path(name), name)

    def arrivals(self, name: str):
        arrow_table = pq.read_table(f"{self.data_dir}/{name}.parquet")
        indices = random.Random(4).sample(range(len(arrow_table)), len(arrow_table))
        (self.folder / name).mkdir()
        for batch_id in range(NUM_BATCHES):
            pq.write_table(
                arrow_table.take(indices[batch_id::NUM_BATCHES]),
                self.folder / name / f"{batch_id}.parquet",
            )
        return read_table_stream(self.spark, self.path(name), name, files_per_batch=1)


@pytest.fixture
def site(spark, awkward_dir, tmp_path) -> StreamHarness:
    return StreamHarness(spark, awkward_dir, tmp_path)


def run_with_injected_failures(start_query, table: BatchTable) -> None:
    """Fail the second micro-batch just before its commit, then just after it, then run the stream to completion."""
    original_append = table.append
    for table.append in (
        fail_on_nth_call(2, original_append),
        fail_on_nth_call(1, original_append, after=True),
    ):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()
    table.append = original_append
    start_query().awaitTermination()
    assert len(table.batches()) == NUM_BATCHES


def test_new_pdfs(site):
    stream = site.arrivals("folder_files")
    table = site.table("pdfs")
    run_with_injected_failures(
        lambda: documents.record_new_pdfs(stream, table, site.schedule), table
    )
    sql = f"WITH {FILE_RELATIONS} SELECT file_path, byte_count, sha256(file_bytes) AS sha256 FROM files WHERE is_pdf"
    assert_matches_sql(table.read(), sql, site.data_dir)


def test_file_share_source_emits_each_file_once(spark, site):
    share_dir = site.folder / "the share"
    table = site.table("pdfs")
    (share_dir / "in").mkdir(parents=True)
    for name in ("in/é 50%#.pdf", "later.PDF", "in/a.pdf.crdownload"):
        (share_dir / name).write_bytes(b"x")
        documents.record_new_pdfs(
            FileShareSource(spark, str(share_dir)), table, site.schedule
        ).awaitTermination()
    assert collect_sorted_rows(table.read(), "file_path") == [
        ("in/é 50%#.pdf",),
        ("later.PDF",),
    ]


def test_empty_hidden_and_overwritten_files_are_ingested_exactly_once_across_restarts(
    spark, site
):
    inbox = site.folder / "share" / "in"
    store = DocumentStore(site.table("documents"))
    latest_orders_df = create_small_dataframe(
        spark, [("1", 9)], "account_number string, max_order_id long"
    )
    initial_files = {
        "empty_1_1.pdf": b"",
        "_x_1_1.pdf": b"a",
        ".x_1_1.pdf": b"b",
        "note_1_1.pdf": b"old",
    }
    inbox.mkdir(parents=True)
    for name, content in initial_files.items():
        (inbox / name).write_bytes(content)

    def ingest() -> None:
        source = FileShareSource(spark, str(inbox.parent), ["in"])
        rejects = site.table("rejects")
        documents.ingest_document_stream(
            source, lambda _: latest_orders_df, store, rejects, site.schedule, "in"
        ).awaitTermination()

    store.table.append = fail_on_nth_call(1, store.table.append, after=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest()
    (inbox / "note_1_1.pdf").write_bytes(b"new")
    ingest()
    expected = sorted([*initial_files.items(), ("note_1_1.pdf", b"new")])
    assert collect_sorted_rows(store.read(), "documentpath", "file_bytes") == expected
    ingest()
    assert store.read().count() == len(expected)


def test_second_stream_into_same_table_is_not_treated_as_replay(site):
    stream = site.arrivals("folder_files")
    table = site.table("pdfs")
    for checkpoint in ("one", "two"):
        documents.record_new_pdfs(
            stream, table, StreamConfig(site.path(checkpoint))
        ).awaitTermination()
    assert len(table.batches()) == 2 * NUM_BATCHES


def test_report_workbooks(site):
    stream = site.arrivals("workbook_files")
    lines = site.table("lines")
    unreadable = site.table("unreadable")
    run_with_injected_failures(
        lambda: documents.flatten_report_stream(
            stream, lines, unreadable, site.schedule
        ),
        lines,
    )
    grids = brute_force.read_folder_grids(
        read_table_rows(site.data_dir, "workbook_files"), "reports"
    ).items()
    assert_same_rows(
        lines.read(),
        [
            (name, *row)
            for name, grid in grids
            for row in brute_force.claim_lines(grid or {})
        ],
    )
    assert_same_rows(
        unreadable.read().select("source_file"),
        [(name,) for name, grid in grids if grid is None],
    )


def test_latest_orders(spark, site):
    stream = site.arrivals("care_orders")
    table = orders.latest_order_table(spark, site.path("latest"))
    run_with_injected_failures(
        lambda: orders.track_latest_orders(stream, table, site.schedule), table
    )
    sql = """SELECT account, max(order_id) AS max_order_id, last(creation_date ORDER BY order_id) AS creation_date,
                    count(*) AS order_count FROM care_orders WHERE account IS NOT NULL GROUP BY account"""
    assert_matches_sql(table.read(), sql, site.data_dir)


def test_overdue_orders(spark, site):
    streams = site.arrivals("care_orders"), site.arrivals("order_documents")
    deadlines = orders.deadline_table(spark, site.path("facts"))
    table = orders.overdue_table(spark, site.path("overdue"))
    start_query = partial(
        orders.track_overdue_orders,
        *streams,
        deadlines,
        table,
        lambda: REPORTING_DAY,
        site.schedule,
    )
    run_with_injected_failures(start_query, deadlines)
    sql = """SELECT order_id, practice_id, creation_date::DATE + 4 AS due_day, min(update_time) AS first_document_at
             FROM care_orders LEFT JOIN order_documents USING (order_id) WHERE due_day <= '2025-03-31'
             GROUP BY ALL HAVING first_document_at IS NULL OR first_document_at::DATE > due_day"""
    assert_matches_sql(table.read().drop("overdue", "revision"), sql, site.data_dir)


def test_download_matches(spark, site):
    stream = site.arrivals("download_log")
    table = downloads.match_table(spark, site.path("matches"))
    run_with_injected_failures(
        lambda: downloads.track_matches(stream, site.history, table, site.schedule),
        table,
    )
    assert_matches_sql(table.read().drop("folder"), MATCH_DOWNLOADS, site.data_dir)


def test_download_outcomes(spark, site):
    stream = site.arrivals("download_log")
    table = downloads.settlement_table(spark, site.path("decisions"))
    run_with_injected_failures(
        lambda: downloads.track_download_outcomes(
            stream, site.history, table, site.schedule
        ),
        table,
    )
    assert_matches_sql(table.read().drop("revision"), SETTLED_FILES, site.data_dir)


def test_pending_download_times_out_by_event_time_and_settles_on_late_poll(spark, site):
    table = downloads.settlement_table(spark, site.path("states"))
    start_time = datetime(2025, 3, 1, 9, 59, 30)

    def process_event(log_id: int, log_kind: str, offset_seconds: float) -> list:
        row = (
            log_id,
            "robot",
            log_kind,
            start_time + timedelta(seconds=offset_seconds),
            None,
            None,
            None,
            "a.pdf",
            start_time,
            5,
        )
        downloads.track_pending_downloads(
            site.land("download_log", [row]), site.history, table, site.schedule
        ).awaitTermination()
        return collect_sorted_rows(table.read(), "outcome", "decided_at")

    assert (
        process_event(1, "poll", 0)
        == process_event(2, "print", 59.9)
        == [("pending", None)]
    )
    assert process_event(3, "print", 60) == [
        ("timed_out", start_time + timedelta(seconds=60))
    ]
    assert process_event(4, "poll", 2) == [
        ("settled", start_time + timedelta(seconds=2))
    ]


def test_new_notes_update_order_score(spark, site):
    def create_df(name: str, *rows: tuple):
        return create_small_dataframe(spark, rows, SCHEMAS[name])

    stored_note = (1, 9, pdf("knee"), None, None, 1, "progress_notes_7_1.pdf")
    book = OrderBook(
        create_df(
            "care_orders",
            (9, "7", None, None, None, None),
            (3, "7", None, None, None, None),
        ),
        *map(create_df, ("patient_insurance", "insurers", "order_procedures")),
        create_df("order_documents", stored_note),
    )
    weights_df = create_small_dataframe(
        spark,
        [("baseline", -1.0), ("word:knee", 1.0), ("word:scan", 2.0)],
        WEIGHTS_SCHEMA,
    )
    note_tables = scores.NoteTables(
        DocumentStore(site.table("notes")),
        site.table("rejects"),
        scores.score_table(spark, site.path("scores")),
    )

    def ingest_and_score(files: dict[str, bytes]) -> list:
        rows = [
            (f"notes/processed/progress_notes_{name}", None, content)
            for name, content in files.items()
        ]
        scores.score_note_stream(
            site.land("folder_files", rows),
            book,
            weights_df,
            note_tables,
            site.schedule,
        ).awaitTermination()
        return collect_sorted_rows(note_tables.scores.read())

    assert ingest_and_score(
        {"7_2.pdf": pdf("rest"), "7_3.pdf": pdf(), "8_1.pdf": pdf("scan")}
    ) == [(9, 1, 0.5)]
    note_tables.scores.append = fail_on_nth_call(1, note_tables.scores.append)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_and_score({"7_4.pdf": pdf("Scan")})
    assert ingest_and_score({}) == [(9, 2, pytest.approx(1 / (1 + math.exp(-2))))]
    assert collect_sorted_rows(note_tables.rejects.read(), "reason") == [("no_order",)]
