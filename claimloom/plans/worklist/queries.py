"""Predefined queries over the orders in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.worklist import jobs, orders
from claimloom.plans.worklist.orders import OrderBook
from claimloom.session import new_scratch_path
from claimloom.sources.datasets import REPORTING_DAY, read_table


def account_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default practice's accounts with a recent, insured order that has a procedure and no document."""
    return jobs.write_worklist(
        OrderBook.read(spark, data_dir),
        new_scratch_path(spark, "worklist"),
        REPORTING_DAY,
    )


def undocumented_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full backlog of insured orders with procedures and no document."""
    return orders.backlog(OrderBook.read(spark, data_dir), REPORTING_DAY)


def worklist_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders remaining after each worklist filter, per practice."""
    return orders.compute_funnel(OrderBook.read(spark, data_dir), REPORTING_DAY)


def worklist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice's daily worklist size for the year to date."""
    return orders.history(
        OrderBook.read(spark, data_dir),
        REPORTING_DAY.replace(month=1, day=1),
        REPORTING_DAY,
    )


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts with orders per practice and month, with rollup totals."""
    return orders.estimate_ordering_accounts(read_table(spark, data_dir, "care_orders"))
