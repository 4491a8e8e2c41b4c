"""Predefined queries over the patients in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.patients import identity
from claimloom.sources.datasets import read_table


def report_patient_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients in the claim reports with their claim and file counts."""
    return identity.build_patient_roster(read_table(spark, data_dir, "report_rows"))


def compare_account_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile accounts that have orders against accounts that have claims."""
    orders = read_table(spark, data_dir, "care_orders")
    return identity.reconcile_accounts(
        orders, read_table(spark, data_dir, "report_rows")
    )


def duplicate_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reported account to the group of accounts that belong to the same person."""
    return identity.group_duplicate_accounts(read_table(spark, data_dir, "report_rows"))


def shared_policy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient to a household based on shared policies."""
    return identity.group_households(read_table(spark, data_dir, "patient_insurance"))
