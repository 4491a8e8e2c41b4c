"""Predefined queries over the download log in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from claimloom.plans.downloads import jobs, log
from claimloom.session import new_scratch_path
from claimloom.sources.datasets import read_table


def match_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each print event with its matching PDF, or nulls if none appeared before the timeout."""
    return log.match_prints(read_table(spark, data_dir, "download_log")).drop("folder")


def contested_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloads matched to more than one account."""
    return log.find_contested_downloads(
        log.match_prints(read_table(spark, data_dir, "download_log"))
    )


def settled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each download reached a stable size or timed out."""
    return log.settle_downloads(read_table(spark, data_dir, "download_log"))
