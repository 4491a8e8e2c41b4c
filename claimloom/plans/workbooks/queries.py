"""Predefined queries over the workbooks in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.workbooks import jobs, sheets, staging
from claimloom.session import new_scratch_path
from claimloom.sources.datasets import read_table
from claimloom.sources.stored import BatchTable


def _read_workbooks(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return sheets.filter_workbooks(
        read_table(spark, data_dir, "workbook_files"), folder
    )


def staging_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome of each handover workbook without loading it."""
    rows = staging.read_handover_rows(
        _read_workbooks(spark, data_dir, jobs.HANDOVER_FOLDER)
    )
    return staging.validate_handover_files(rows).drop("error")


def workbook_account_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, deduplicated accounts in each manually maintained list, with their positions."""
    return sheets.extract_account_lists(_read_workbooks(spark, data_dir, "accounts"))


def pivot_workbook_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the load settings of each control workbook into a single row."""
    return sheets.extract_load_settings(_read_workbooks(spark, data_dir, "control"))


def reports_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw claim reports into a new staging table and return its rows."""
    staging_dir = new_scratch_path(spark, "staging")
    table = BatchTable(spark, f"{staging_dir}/claim_lines")
    jobs.stage_reports(
        read_table(spark, data_dir, "report_rows"),
        table,
        BatchTable(spark, f"{staging_dir}/ledger"),
    )
    return table.read()
