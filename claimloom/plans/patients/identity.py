"""Patient identity resolution across claim reports, orders and policies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    upper,
    when,
)

from claimloom.functions.strings import trim_to_null, trimmed
from claimloom.operators.components import find_connected_groups
from claimloom.operators.sets import compare_key_sets
from claimloom.plans.reports import layout


def extract_patients(grid: DataFrame) -> DataFrame:
    """Return one row per claim header with a parseable patient. Values are trimmed; an `ssn` of 'None' becomes null."""
    headers = grid.where(layout.is_header()).select(
        "source_file", *layout.cells(layout.HEADER_CELLS)
    )
    return (
        layout.with_patient_fields(headers, "patientdetails")
        .where("ispatientpatternmatch")
        .select(
            *[
                trimmed(name).alias(name)
                for name in ("patientid", "firstname", "lastname")
            ],
            nullif(trimmed("ssn"), lit("None")).alias("ssn"),
            trim_to_null("patientdob").alias("patientdob"),
            layout.claim_id("claimdetails").alias("claim_id"),
            "source_file",
        )
    )


def build_patient_roster(grid: DataFrame) -> DataFrame:
    """Return each distinct patient in the reports with their distinct claim and file counts."""
    return (
        extract_patients(grid)
        .groupBy("patientid", "firstname", "lastname", "ssn")
        .agg(
            count_distinct("claim_id").alias("claims"),
            count_distinct("source_file").alias("files"),
        )
    )


def reconcile_accounts(orders: DataFrame, grid: DataFrame) -> DataFrame:
    """Compare accounts that have orders with accounts that have claims, using all five set operations."""
    order_accounts = orders.select(trim_to_null("account").alias("account"))
    billed_accounts = extract_patients(grid).select(col("patientid").alias("account"))
    return compare_key_sets(
        order_accounts, billed_accounts, "account", "ordered", "billed"
    )


def group_duplicate_accounts(grid: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by the same SSN, or the same name and birth date."""
    # Names contain no commas, so these composite keys cannot collide with each other or with an SSN.
    name_dob_key = concat(
        lower("firstname"), lit(","), lower("lastname"), lit(","), "patientdob"
    )
    edges = extract_patients(grid).select(
        col("patientid").alias("account"),
        explode(array("ssn", name_dob_key)).alias("identity"),
    )
    return find_connected_groups(edges, "account", "identity").withColumnRenamed(
        "group_id", "group_account"
    )


def group_households(policies: DataFrame) -> DataFrame:
    """Group patients that are transitively linked by shared policies.

    A policy number without a digit, such as 'PENDING', is a placeholder and does not link patients.
    """
    policy_number = when(col("policy_no").rlike("[0-9]"), upper(trimmed("policy_no")))
    policy_key = concat(col("insurance_id").cast("string"), lit(":"), policy_number)
    return find_connected_groups(
        policies.select("patient_id", policy_key.alias("policy")),
        "patient_id",
        "policy",
    )
