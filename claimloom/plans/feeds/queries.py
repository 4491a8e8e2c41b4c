"""Predefined queries over the feeds in a data directory."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from claimloom.session import new_scratch_path
from claimloom.sources.datasets import REPORTING_DAY, read_table
from claimloom.sources.stored import BatchTable


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def _read_load_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_sheets")
