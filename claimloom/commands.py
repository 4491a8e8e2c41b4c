"""Job entry points: one function per job, each resolving its inputs from a config.

Each function's docstring is used as its CLI help text.
"""

import logging
from datetime import date
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimloom.config import Config
from claimloom.plans.charts.jobs import plan_fetches
from claimloom.plans.databases import jobs as databases
from claimloom.plans.documents import jobs as documents
from claimloom.plans.documents.linking import UPLOAD_FOLDER, waiting_files
from claimloom.plans.documents.names import DOCUMENT_TYPES, DocumentType
from claimloom.plans.documents.store import DocumentStore
from claimloom.plans.downloads import jobs as downloads
from claimloom.plans.feeds import jobs as feeds
from claimloom.plans.feeds.control import Feed, read_feed, workbook_sheets
from claimloom.plans.feeds.records import accepted, typed_records
from claimloom.plans.prior_auth.features import build_order_features
from claimloom.plans.prior_auth.jobs import apply_model, train_and_score
from claimloom.plans.reports import jobs as reports
from claimloom.plans.scraping.records import scrape_records
from claimloom.plans.workbooks import jobs as workbooks
from claimloom.plans.workbooks.sheets import filter_workbooks
from claimloom.plans.worklist import orders
from claimloom.plans.worklist.jobs import write_worklist
from claimloom.session import create_small_dataframe
from claimloom.sources.delimited import read_lines, skipped_files
from claimloom.sources.stored import BatchTable, KeyedTable, Run, Table, new_batch_name
from claimloom.streaming import documents as document_streams
from claimloom.streaming import downloads as download_streams
from claimloom.streaming import orders as order_streams
from claimloom.streaming import scores as score_streams

log = logging.getLogger(__name__)

# Factories for the upserted tables, keyed by the job that maintains each table.
KEYED_TABLES = {
    "merge-claims": reports.current_claims_table,
    "merge-policies": feeds.policy_table,
    "stream-latest-orders": order_streams.latest_order_table,
    "stream-overdue-orders": order_streams.overdue_table,
    "stream-matches": download_streams.match_table,
    "stream-settlements": download_streams.settlement_table,
    "stream-pending": download_streams.settlement_table,
    "stream-scores": score_streams.score_table,
}


def flatten_reports(config: Config) -> DataFrame:
    """Audit claim report grids and write their claim lines, one folder per source file."""
    return reports.flatten_reports(config.table("report_rows"), config["output"])


def convert_reports(config: Config) -> DataFrame:
    """Convert each claim report workbook in a folder to a flattened workbook."""
    files_df = config.files(
        "workbook_files", [config.get("folder", workbooks.REPORT_FOLDER)]
    )
    return workbooks.convert_reports(
        files_df, config["output"], **config.given("dates")
    )


def extract_cells(config: Config) -> DataFrame:
    """Extract every cell from the first sheet of each workbook, and list the unreadable files."""
    cells_df = workbooks.extract_cells(
        config.files("workbook_files"), config["output"], **config.given("dates")
    )
    return Run(config["output"]).save("cells", cells_df)


def stage_workbooks(config: Config) -> DataFrame:
    """Append a folder's flattened workbooks to the staging table, atomically per workbook."""
    folder = config.get("folder", workbooks.HANDOVER_FOLDER)
    files_df = filter_workbooks(config.files("workbook_files", [folder]), folder)
    return workbooks.stage_handover_workbooks(
        files_df, config.target(), config["output"], **config.given("dates", "columns")
    )


def stage_reports(config: Config) -> DataFrame:
    """Flatten claim report grids into the staging table, skipping files that are already loaded."""
    ledger = BatchTable(config.spark, f"{config['output']}/ledger")
    return workbooks.stage_reports(
        config.table("report_rows"), config.target(), ledger, **config.given("commits")
    )


def merge_claims(config: Config) -> None:
    """Upsert claim reports into the table of each claim's latest state."""
    table = reports.current_claims_table(config.spark, config["target"])
    reports.merge_reports(config.table("report_rows"), table, new_batch_name())


def worklist(config: Config) -> DataFrame:
    """List a practice's accounts whose recent orders lack a document."""
    return write_worklist(
        _load_order_book(config),
        config["output"],
        config.today(),
        **config.given("practice_id", "lookback_days"),
    )


def plan_documents(config: Config) -> DataFrame:
    """Select and name the documents to fetch for a practice's worklist."""
    accounts_df = orders.worklist(
        _load_order_book(config),
        config.today(),
        **config.given("practice_id", "lookback_days"),
    )
    document_types = DOCUMENT_TYPES
    if "document_types" in config:
        document_types = [
            DocumentType(**type_config) for type_config in config["document_types"]
        ]
    return plan_fetches(
        accounts_df,
        config.table("chart_pages"),
        _load_pending_files(config),
        config["output"],
        document_types,
    )


def file_prints(config: Config) -> DataFrame:
    """Plan the move of each printed document from its download path to an unused name, and link it to an order."""
    input_dfs = (
        config.table("download_log"),
        _load_pending_files(config),
        config.table("care_orders"),
    )
    return downloads.file_prints(*input_dfs, config["output"], **config.given("folder"))


def link_documents(config: Config) -> DataFrame:
    """Link pending documents to orders and export the manifest as a workbook."""
    return documents.link_documents(
        _load_pending_files(config), config.table("care_orders"), config["output"]
    )


def ingest_documents(config: Config) -> None:
    """Link pending documents to orders, store them atomically, and plan the cleanup of their folder."""
    documents.ingest_documents(
        _load_pending_files(config),
        config.table("care_orders"),
        _get_document_store(config),
        config["output"],
        config.load_time(),
        **config.given("backup_folder", "strict"),
    )


def upload_from_manifest(config: Config) -> DataFrame:
    """Store the documents in a manifest under their listed orders. The manifest may be manually edited."""
    load_files = partial(config.files_at, "folder_files")
    manifest_df = config.workbooks("manifest")
    return documents.upload_from_manifest(
        manifest_df,
        load_files,
        _get_document_store(config),
        config["output"],
        config.load_time(),
    )


def resume_upload(config: Config) -> DataFrame:
    """Resume an interrupted upload, skipping documents that are already stored."""
    return documents.resume_upload(
        _load_pending_files(config),
        config.table("care_orders"),
        _get_document_store(config),
        config["output"],
        config.load_time(),
    )


def plan_tidying(config: Config) -> DataFrame:
    """Plan which files in the upload folder to archive and which to delete."""
    return documents.plan_tidying(
        _load_pending_files(config),
        config.table("care_orders"),
        config["output"],
        **config.given("backup_folder"),
    )


def plan_purge(config: Config) -> DataFrame:
    """Plan the deletion of the files in the configured scratch folders."""
    return documents.plan_purge(
        config.files("folder_files", config["folders"]),
        config["output"],
        config["folders"],
    )


def latest_orders(config: Config) -> DataFrame:
    """Fetch the highest-numbered order for each account that has a pending document."""
    return Run(config["output"]).save(
        "latest_orders", _fetch_highest_orders(config, _load_pending_files(config))
    )


def copy_table(config: Config) -> databases.CopyReport:
    """Overwrite the target table with the rows of a database table, applying a column mapping."""
    return databases.copy_table(
        config.section("source").database_rows(),
        config.target(),
        config.get("mapping", {}),
    )


def load_feed(config: Config) -> Table:
    """Load one feed's delimited files into the database table specified in its control sheets."""
    options = config.given("delimiter", "header", "mode", "expected_schema")
    return feeds.load_feed(
        _read_feed_lines(config),
        _load_feed(config),
        lambda feed: _get_feed_table(config, feed),
        config["output"],
        **options,
    )


def load_feeds(config: Config) -> DataFrame:
    """Load every feed with valid control sheets into its own database table."""
    lines_df = config.table("feed_lines")
    sheets_df = config.table("load_sheets")
    return feeds.load_feeds(
        lines_df,
        sheets_df,
        lambda feed: _get_feed_table(config, feed),
        config["output"],
    )


def merge_policies(config: Config) -> None:
    """Upsert eligibility files into the table of each policy's latest record."""
    table = feeds.policy_table(config.spark, config["target"])
    feeds.merge_eligibility(
        _read_feed_lines(config), _load_feed(config), table, new_batch_name()
    )


def register_policies(config: Config) -> None:
    """Add a feed's new policy numbers to the registry, seeding it with existing policies on the first run."""
    registry = config.target()
    if not registry.exists():
        feeds.register_policies(
            config.table("patient_insurance"), registry, "existing", new_batch_name()
        )
    feeds.register_policies(
        accepted(typed_records(_read_feed_lines(config), _load_feed(config))),
        registry,
        "added",
        new_batch_name(),
    )


def predict_prior_auth(config: Config) -> DataFrame:
    """Train and save the prior-authorization model, score the orders and evaluate the predictions."""
    test_start_date = date.fromisoformat(config["test_from"])
    return train_and_score(
        config.table("care_orders"),
        _load_order_features(config),
        config["output"],
        test_start_date,
    )


def score_prior_auth(config: Config) -> DataFrame:
    """Score orders with a previously saved model."""
    return apply_model(
        config.table("care_orders"),
        _load_order_features(config),
        config["model"],
        config["output"],
    )


def scrape_pages(config: Config) -> DataFrame:
    """Extract records from stored web pages using the configured rules."""
    return Run(config["output"]).save(
        "records", scrape_records(config.table("pages"), config["rules"])
    )


def export_table(config: Config) -> DataFrame:
    """Export a stored table's current rows to one plain Parquet folder that any tool can read."""
    table = (
        KEYED_TABLES[config["kept_by"]](config.spark, config["target"])
        if "kept_by" in config
        else config.target()
    )
    return Run(config["output"]).save("export", table.read())


def query(config: Config) -> DataFrame:
    """Run a predefined query, such as 'reports.claim_register', and save the result."""
    package_name, query_name = config["query"].split(".")
    query_func = getattr(
        import_module(f"claimloom.plans.{package_name}.queries"), query_name
    )
    return Run(config["output"]).save(
        query_name, query_func(config.spark, config["data"])
    )


def stream_new_pdfs(config: Config) -> None:
    """Record each incoming PDF once."""
    file_stream = config.arrivals("folder_files")
    document_streams.record_new_pdfs(
        file_stream, config.target(), config.schedule()
    ).awaitTermination()


def stream_documents(config: Config) -> None:
    """Store documents as they arrive, linking each to its account's highest-numbered order."""
    document_streams.ingest_document_stream(
        config.arrivals("folder_files", [config.get("folder", UPLOAD_FOLDER)]),
        partial(_fetch_highest_orders, config),
        _get_document_store(config),
        config.target("rejects"),
        config.schedule(),
        **config.given("folder"),
    ).awaitTermination()


def stream_reports(config: Config) -> None:
    """Flatten claim report workbooks into one table as they arrive."""
    document_streams.flatten_report_stream(
        config.arrivals(
            "workbook_files", [config.get("folder", workbooks.REPORT_FOLDER)]
        ),
        config.target(),
        config.target("rejects"),
        config.schedule(),
        **config.given("folder", "dates"),
    ).awaitTermination()


def stream_latest_orders(config: Config) -> KeyedTable:
    """Keep each account's highest-numbered order up to date."""
    table = order_streams.latest_order_table(config.spark, config["target"])
    order_streams.track_latest_orders(
        config.arrivals("care_orders"), table, config.schedule()
    ).awaitTermination()
    return table


def stream_overdue_orders(config: Config) -> KeyedTable:
    """Maintain the table of orders that aged out of the worklist without a document."""
    table = order_streams.overdue_table(config.spark, config["target"])
    order_streams.track_overdue_orders(
        config.arrivals("care_orders"),
        config.arrivals("order_documents"),
        order_streams.deadline_table(config.spark, config["history"]),
        table,
        config.today,
        config.schedule(),
        **config.given("lookback_days"),
    ).awaitTermination()
    return table


def stream_matches(config: Config) -> KeyedTable:
    """Match print events to downloads as log entries arrive."""
    table = download_streams.match_table(config.spark, config["target"])
    log_stream = config.arrivals("download_log")
    history = _get_history(config)
    download_streams.track_matches(
        log_stream, history, table, config.schedule()
    ).awaitTermination()
    return table


def stream_settlements(config: Config) -> KeyedTable:
    """Detect completed downloads as log entries arrive."""
    table = download_streams.settlement_table(config.spark, config["target"])
    log_stream = config.arrivals("download_log")
    history = _get_history(config)
    download_streams.track_download_outcomes(
        log_stream, history, table, config.schedule()
    ).awaitTermination()
    return table


def stream_pending(config: Config) -> KeyedTable:
    """Track each download's status (settled, timed out or pending) as log entries arrive."""
    table = download_streams.settlement_table(config.spark, config["target"])
    log_stream = config.arrivals("download_log")
    history = _get_history(config)
    download_streams.track_pending_downloads(
        log_stream, history, table, config.schedule()
    ).awaitTermination()
    return table


def stream_scores(config: Config) -> KeyedTable:
    """Store progress notes as they arrive, and update their orders' prior-authorization scores."""
    table = score_streams.score_table(config.spark, config["target"])
    score_streams.score_note_stream(
        config.arrivals("folder_files", [config.get("folder", UPLOAD_FOLDER)]),
        _load_order_book(config),
        config.spark.read.parquet(config["model"]),
        score_streams.NoteTables(
            DocumentStore(config.target("notes")), config.target("rejects"), table
        ),
        config.schedule(),
        **config.given("folder"),
    ).awaitTermination()
    return table


def _load_order_book(config: Config) -> orders.OrderBook:
    return orders.OrderBook(*map(config.table, orders.ORDER_TABLES))


def _load_order_features(config: Config) -> DataFrame:
    notes_df = (
        config.table("order_documents") if config.get("use_notes", True) else None
    )
    return build_order_features(
        *map(config.table, ("care_orders", "order_procedures", "patient_insurance")),
        notes_df,
    )


def _load_pending_files(config: Config) -> DataFrame:
    folder = config.get("folder", UPLOAD_FOLDER)
    return waiting_files(config.files("folder_files", [folder]), folder)


def _get_document_store(config: Config) -> DocumentStore:
    return DocumentStore(config.target(), **config.given("assign_ids", "mapping"))


def _load_feed(config: Config) -> Feed:
    if "control_workbook" not in config:
        return read_feed(config.table("load_sheets"), config["feed"])
    sheet_options = config.given("parameter_sheet", "spec_sheet")
    return read_feed(
        workbook_sheets(
            config.workbooks("control_workbook"), config["feed"], **sheet_options
        ),
        config["feed"],
    )


def _read_feed_lines(config: Config) -> DataFrame:
    if "files" not in config:
        return config.table("feed_lines")
    if skipped := skipped_files(config.spark, config["files"]):
        log.warning("not loaded, as their names start with '_' or '.': %s", skipped)
        if "output" in config:
            skipped_df = create_small_dataframe(
                config.spark, [(name,) for name in skipped], "source_file string"
            )
            Run(config["output"]).save("skipped_files", skipped_df)
    return read_lines(config.spark, config["files"]).withColumn(
        "feed", lit(config["feed"])
    )


def _fetch_highest_orders(config: Config, waiting: DataFrame) -> DataFrame:
    return databases.fetch_highest_orders(
        partial(config.table_for, "care_orders"), waiting
    )


def _get_history(config: Config) -> download_streams.DownloadLogHistory:
    return download_streams.DownloadLogHistory(
        config["history"], config.get("history_hours", 1)
    )


def _get_feed_table(config: Config, feed: Feed) -> Table:
    return feed.table(
        config.spark,
        config.section("database").database() if "database" in config else None,
    )
