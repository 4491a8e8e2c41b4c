"""Current and historical views of orders that are missing documents.

Procedures and documents are aggregated to one row per order before any join, so an order with
thousands of either is counted and shuffled only once.
"""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from claimloom.functions.dates import timestamp_ntz_lit
from claimloom.functions.strings import trim_to_null, trimmed
from claimloom.operators.joins import lookup, prefilter_by_key
from claimloom.sources.datasets import read_table

PRACTICE_ID = 2113
LOOKBACK_DAYS = 4

ORDER_TABLES = (
    "care_orders",
    "patient_insurance",
    "insurers",
    "order_procedures",
    "order_documents",
)


@dataclass(frozen=True)
class OrderBook:
    """The five tables of the order database. Field order matches `ORDER_TABLES`."""

    orders: DataFrame
    policies: DataFrame
    insurers: DataFrame
    procedures: DataFrame
    documents: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "OrderBook":
        """Read the order tables from a data directory."""
        return cls(*[read_table(spark, data_dir, name) for name in ORDER_TABLES])

    def where(self, condition: Column) -> "OrderBook":
        """Return a copy with `orders` filtered by `condition`."""
        return replace(self, orders=self.orders.where(condition))

    def narrowed(self, condition: Column) -> "OrderBook":
        """Like `where`, but for selective conditions: also prune most unrelated rows when scanning the other tables."""
        return self._around(self.orders.where(condition))

    def of_orders(self, order_ids: DataFrame) -> "OrderBook":
        """Filter to the given `order_id` values, prefiltering the other tables as in `narrowed`."""
        return self._around(
            prefilter_by_key(self.orders, order_ids, "order_id").join(
                order_ids, "order_id", "left_semi"
            )
        )

    def _around(self, orders: DataFrame) -> "OrderBook":
        procedures, documents = (
            prefilter_by_key(df, orders, "order_id")
            for df in (self.procedures, self.documents)
        )
        return OrderBook(
            orders,
            prefilter_by_key(self.policies, orders, "map_id"),
            self.insurers,
            procedures,
            documents,
        )

    def insured_policies(self) -> DataFrame:
        """Return the `map_id` and `insurer_name` of each policy with a matching insurer."""
        return self.policies.join(self.insurers, "insurance_id").select(
            "map_id", "insurer_name"
        )

    def procedure_counts(self) -> DataFrame:
        """Return the `procedure_rows` count for each order that has procedures."""
        return self.procedures.groupBy("order_id").agg(
            count("*").alias("procedure_rows")
        )

    def documented(self) -> DataFrame:
        """Return the distinct IDs of orders that have a document, whether active or inactive."""
        return self.documents.select("order_id").distinct()

    def billable_orders(self) -> DataFrame:
        """Return insured orders that have procedures, with `account` trimmed."""
        insured = lookup(self.orders, self.insured_policies(), ["map_id"], "inner")
        return insured.join(self.procedure_counts(), "order_id").withColumn(
            "account", trimmed("account")
        )


def is_recent(today: date, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Match orders created on or after the start of the lookback window. Supports predicate pushdown."""
    return col("creation_date") >= timestamp_ntz_lit(
        today - timedelta(days=lookback_days)
    )


def open_orders(tables: OrderBook) -> DataFrame:
    """Return billable orders without a document. Documents on the account's other orders do not count."""
    return tables.billable_orders().join(tables.documented(), "order_id", "left_anti")


def worklist(
    tables: OrderBook,
    today: date,
    practice_id: int = PRACTICE_ID,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return a practice's distinct accounts with recent open orders, for chart retrieval."""
    recent_tables = tables.narrowed(
        (col("practice_id") == practice_id) & is_recent(today, lookback_days)
    )
    return open_orders(recent_tables).select("account").dropna().distinct()


def backlog(tables: OrderBook, today: date) -> DataFrame:
    """Return the open orders across all practices, with their age in days."""
    days_waiting = datediff(lit(today), to_date("creation_date")).alias("days_waiting")
    return open_orders(tables).select(
        "order_id",
        "practice_id",
        "account",
        "insurer_name",
        "procedure_rows",
        days_waiting,
    )


def compute_funnel(
    tables: OrderBook, today: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count the orders remaining after each worklist filter, per practice."""
    # Join only recent orders; the rest are needed just for the total count.
    recent_tables = tables.narrowed(is_recent(today, lookback_days))
    recent_orders = (
        lookup(
            recent_tables.orders,
            recent_tables.insured_policies().withColumn("is_insured", lit(True)),
            ["map_id"],
        )
        .join(recent_tables.procedure_counts(), "order_id", "left")
        .join(
            recent_tables.documented().withColumn("is_documented", lit(True)),
            "order_id",
            "left",
        )
    )
    is_billable = col("is_insured") & col("procedure_rows").isNotNull()
    is_open = is_billable & col("is_documented").isNull()
    step_aggs = {
        "recent": count("*"),
        "insured": count("is_insured"),
        "with_procedure": count_if(is_billable),
        "undocumented": count_if(is_open),
        "accounts": count_distinct(when(is_open, trimmed("account"))),
    }
    step_counts = recent_orders.groupBy("practice_id").agg(
        *[expr.alias(name) for name, expr in step_aggs.items()]
    )
    totals = tables.orders.groupBy("practice_id").agg(count("*").alias("all_orders"))
    return lookup(totals, step_counts, ["practice_id"], null_is_key=True).fillna(
        0, list(step_aggs)
    )


def history(
    tables: OrderBook,
    start_date: date,
    end_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each practice's end-of-day worklist size over a date range.

    An order is open for a few days at most, so its dates are exploded instead of joining a calendar table.
    """
    first_uploads = tables.documents.groupBy("order_id").agg(
        F.min(coalesce(to_date("update_time"), lit(start_date))).alias("documented_on")
    )
    created_date = to_date("creation_date")
    first_open_date = greatest(created_date, lit(start_date))
    last_open_date = least(
        date_add(created_date, lookback_days),
        date_sub("documented_on", 1),
        lit(end_date),
    )
    return (
        tables.where(is_recent(start_date, lookback_days))
        .billable_orders()
        .join(first_uploads, "order_id", "left")
        .where(first_open_date <= last_open_date)
        .withColumn("work_day", explode(sequence(first_open_date, last_open_date)))
        .groupBy("practice_id", "work_day")
        .agg(
            count("*").alias("open_orders"), count_distinct("account").alias("accounts")
        )
    )


def estimate_ordering_accounts(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Count orders and estimate distinct accounts per practice and month, per practice, and overall.

    Rollups merge the monthly HyperLogLog sketches, so account values are never shuffled. The default
    precision has a standard error of 0.8 percent.
    """
    monthly_sketches = (
        orders.dropna(subset=["practice_id", "creation_date"])
        .groupBy(
            "practice_id", trunc(to_date("creation_date"), "month").alias("order_month")
        )
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(trim_to_null("account"), precision).alias("sketch"),
        )
    )

    def roll_up(grain: str, *keys: str) -> DataFrame:
        merged = monthly_sketches.groupBy(*keys).agg(
            coalesce(F.sum("orders"), lit(0)).alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts"),
        )
        return merged.select(lit(grain).alias("grain"), "*")

    return (
        roll_up("month", "practice_id", "order_month")
        .unionByName(roll_up("practice", "practice_id"), allowMissingColumns=True)
        .unionByName(roll_up("all"), allowMissingColumns=True)
    )
