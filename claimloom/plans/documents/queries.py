"""Predefined queries over the document share and document table in a data directory."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.documents import jobs, share
from claimloom.plans.documents.store import (
    DocumentStore,
    find_misfiled_documents,
    find_duplicate_documents,
)
from claimloom.plans.worklist.orders import OrderBook
from claimloom.session import new_scratch_path
from claimloom.sources.datasets import REPORTING_DAY, read_table
from claimloom.sources.stored import BatchTable

# When the nightly upload runs.
LOAD_TIME = datetime.combine(REPORTING_DAY, time(23))


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "folder_files")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file on the share with its path components."""
    return share.build_file_inventory(_read_files(spark, data_dir))


def newest_file_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently created PDF in each folder."""
    return share.get_latest_pdfs(_read_files(spark, data_dir))


def purge_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purge plan for the default scratch folders."""
    return jobs.plan_purge(
        _read_files(spark, data_dir), new_scratch_path(spark, "purge")
    )


def duplicate_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored documents that duplicate an earlier document's content."""
    return find_duplicate_documents(read_table(spark, data_dir, "order_documents"))


def misfiled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored documents linked to an unknown order or to another account's order."""
    return find_misfiled_documents(
        read_table(spark, data_dir, "order_documents"),
        read_table(spark, data_dir, "care_orders"),
    )
