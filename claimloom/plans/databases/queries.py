"""Predefined queries for planning a table copy."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.ranking import balanced_ranges
from claimloom.sources.datasets import read_table
from claimloom.sources.jdbc import NUM_CONNECTIONS


def balanced_copy_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ID ranges of roughly equal size, one per connection, for copying insurance policies in parallel."""
    return balanced_ranges(
        read_table(spark, data_dir, "patient_insurance"), "map_id", NUM_CONNECTIONS
    )
