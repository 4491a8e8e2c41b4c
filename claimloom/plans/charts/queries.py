"""Predefined queries over the chart pages in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.charts import jobs, pages, selection
from claimloom.plans.worklist.orders import OrderBook, worklist
from claimloom.session import new_scratch_path
from claimloom.sources.datasets import REPORTING_DAY, read_table


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_pages")


def page_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters on every stored page, numbered in page order."""
    return pages.encounters(
        pages.filter_pages_by_kind(_read_pages(spark, data_dir), "encounters")
    )


def page_document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folders and links in every stored document tree, numbered in page order."""
    return pages.extract_document_links(
        pages.filter_pages_by_kind(_read_pages(spark, data_dir), "documents")
    )


def first_lookup_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching patient and the hit count for each account's lookup."""
    return selection.get_first_lookup_hits(_read_pages(spark, data_dir))


def first_checked_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first checked-out encounter."""
    return selection.get_first_checked_out_encounters(_read_pages(spark, data_dir))


def preferred_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document to fetch for each account and requested type."""
    return selection.select_preferred_links(_read_pages(spark, data_dir)).drop(
        "search_term"
    )


def encounters_before_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's 15-day lookback window and the encounter counts within it."""
    return selection.find_lookback_encounters(
        read_table(spark, data_dir, "care_orders"), _read_pages(spark, data_dir)
    )
