"""Streaming order aggregates, upserted into tables as they change. Each batch is pre-aggregated before the shuffle."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, lit, max_by, to_date
from pyspark.sql.streaming import StreamingQuery

from claimloom.operators.ranking import last_per_key
from claimloom.plans.worklist.orders import LOOKBACK_DAYS
from claimloom.session import truncate_lineage
from claimloom.sources.stored import KeyedTable
from claimloom.streaming.batches import StreamConfig


def latest_order_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each account's highest order ID. `order_count` only increases, so it acts as the version."""
    return KeyedTable(
        spark, folder, lambda df: last_per_key(df, ["account"], ["order_count"])
    )


def track_latest_orders(
    orders: DataFrame, table: KeyedTable, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain the highest order ID, that order's creation time and the order count for each account."""
    latest_orders_df = (
        orders.where("account IS NOT NULL")
        .groupBy("account")
        .agg(
            F.max("order_id").alias("max_order_id"),
            max_by("creation_date", "order_id").alias("creation_date"),
            count("*").alias("order_count"),
        )
    )
    return schedule.start_upserts(latest_orders_df, table)


def _merge_deadlines(facts: DataFrame) -> DataFrame:
    return facts.groupBy("order_id").agg(
        F.max("practice_id").alias("practice_id"),
        F.max("due_day").alias("due_day"),
        F.min("first_document_at").alias("first_document_at"),
    )


def deadline_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each order's due date (its last day on the worklist) and first document timestamp."""
    return KeyedTable(spark, folder, _merge_deadlines)


def overdue_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of overdue orders. The latest revision wins, so a late-arriving document can clear an order."""
    return KeyedTable(
        spark,
        folder,
        lambda df: last_per_key(df, ["order_id"], ["revision"]).where("overdue"),
    )


def track_overdue_orders(
    orders: DataFrame,
    documents: DataFrame,
    deadlines: KeyedTable,
    overdue: KeyedTable,
    today: Callable[[], date],
    schedule: StreamConfig,
    lookback_days: int = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Maintain the table of orders that are due and had no document by their due date.

    A document may arrive before its order or long after it, so each batch is merged into `deadlines` and the
    affected orders are re-evaluated. Orders that become due without any new events are evaluated when the stream
    starts and in the first batch of each day.
    """
    last_evaluated_date = date.min

    def upsert_overdue_status(
        facts: DataFrame, as_of_date: date, batch_name: str
    ) -> None:
        is_on_time = coalesce(
            to_date("first_document_at") <= col("due_day"), lit(False)
        )
        status_columns = {
            "overdue": ~is_on_time,
            "revision": lit(overdue.next_revision()),
        }
        overdue.upsert(
            facts.where(col("due_day") <= as_of_date).withColumns(status_columns),
            batch_name,
        )

    def evaluate_newly_due_orders() -> date:
        nonlocal last_evaluated_date
        if (as_of_date := today()) > last_evaluated_date and deadlines.exists():
            newly_due_df = deadlines.read().where(
                col("due_day") > last_evaluated_date.isoformat()
            )
            upsert_overdue_status(newly_due_df, as_of_date, f"due-by-{as_of_date}")
        last_evaluated_date = as_of_date
        return as_of_date

    def process_batch(facts: DataFrame, batch_name: str) -> None:
        as_of_date = evaluate_newly_due_orders()
        updates_df = truncate_lineage(_merge_deadlines(facts))
        deadlines.upsert(updates_df, batch_name)
        upsert_overdue_status(
            deadlines.rows_for(updates_df, "order_id"), as_of_date, batch_name
        )

    due_dates_df = orders.select(
        "order_id",
        "practice_id",
        date_add(to_date("creation_date"), lookback_days).alias("due_day"),
    )
    uploads_df = documents.select(
        "order_id", col("update_time").alias("first_document_at")
    ).dropna()
    evaluate_newly_due_orders()
    return schedule.start(
        due_dates_df.where("due_day IS NOT NULL").unionByName(
            uploads_df, allowMissingColumns=True
        ),
        process_batch,
    )
