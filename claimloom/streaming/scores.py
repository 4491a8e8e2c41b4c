"""Stream progress notes from the file share and update each order's prior-authorization score."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.pdf import extract_pdf_text
from claimloom.operators.joins import prefilter_by_key
from claimloom.operators.ranking import last_per_key
from claimloom.plans.documents import linking
from claimloom.plans.documents.names import PROGRESS_NOTES
from claimloom.plans.documents.store import DocumentStore
from claimloom.plans.prior_auth import model
from claimloom.plans.prior_auth.features import build_order_features
from claimloom.plans.worklist.orders import OrderBook
from claimloom.session import truncate_lineage
from claimloom.sources.files import with_file_bytes
from claimloom.sources.stored import KeyedTable, Table
from claimloom.streaming.batches import StreamSource, StreamConfig
from claimloom.streaming.documents import ingest_batch


@dataclass(frozen=True)
class NoteTables:
    """The stream's output tables: linked `notes`, `rejects`, and the current score for each order."""

    notes: DocumentStore
    rejects: Table
    scores: KeyedTable


def score_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the score table, keyed by order. `new_notes` only increases, so it identifies the latest row."""
    return KeyedTable(
        spark, folder, lambda df: last_per_key(df, ["order_id"], ["new_notes"])
    )


def score_note_stream(
    files: StreamSource,
    order_book: OrderBook,
    weights: DataFrame,
    tables: NoteTables,
    config: StreamConfig,
    folder: str = linking.UPLOAD_FOLDER,
) -> StreamingQuery:
    """Ingest progress notes that contain text and rescore their orders using both existing and new notes.

    `weights` is a saved model that the stream never updates. Only orders affected by a micro-batch are rescored.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        candidates = linking.waiting_files(batch_df, folder).where(
            "account_number IS NOT NULL"
        )
        notes = with_file_bytes(
            candidates.where(col("filename").startswith(f"{PROGRESS_NOTES}_"))
        )
        notes = truncate_lineage(
            notes.where(extract_pdf_text("file_bytes").isNotNull())
        )
        get_max_orders = partial(linking.highest_orders_of, order_book.orders)
        linked = ingest_batch(
            notes, get_max_orders, tables.notes, tables.rejects, batch_id
        )

        order_ids = truncate_lineage(
            linked.selectExpr("max_order_id AS order_id").dropna().distinct()
        )
        new_notes = prefilter_by_key(tables.notes.read(), order_ids, "order_id")
        affected = order_book.of_orders(order_ids)
        features = build_order_features(
            affected.orders,
            affected.procedures,
            affected.policies,
            affected.documents.unionByName(new_notes, True),
        )
        note_counts = (
            new_notes.groupBy("order_id")
            .agg(count("*").alias("new_notes"))
            .join(order_ids, "order_id")
        )
        tables.scores.upsert(
            note_counts.join(model.score(features, weights), "order_id"), batch_id
        )

    return config.start(files, process_batch)
