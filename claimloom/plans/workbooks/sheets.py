"""Bulk readers for small, manually maintained worksheets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    get,
    min_by,
    row_number,
    size,
    when,
)

from claimloom.functions.paths import is_direct_child, path_basename
from claimloom.functions.strings import trimmed
from claimloom.plans.feeds.control import LOAD_PARAMETERS, PARAMETER_SHEET
from claimloom.sources.workbooks import cell_under, scan_workbooks

ACCOUNT_HEADER = "Account_no"


def filter_workbooks(files: DataFrame, folder: str) -> DataFrame:
    """Return the files directly in `folder` with a '.xlsx' extension (case-sensitive)."""
    return files.where(
        is_direct_child("file_path", folder) & col("file_path").endswith(".xlsx")
    )


def extract_account_lists(
    files: DataFrame, column_name: str = ACCOUNT_HEADER
) -> DataFrame:
    """Return each workbook's distinct trimmed accounts, numbered in order of first appearance.

    Accounts are read from `column_name`, falling back to the first column. Numbering restarts for each sheet.
    """
    rows = scan_workbooks(files, headed=True)
    account = when(
        array_contains("header", column_name), cell_under(column_name)
    ).otherwise(get("cells", 0))
    accounts = (
        rows.select("file_path", "row_idx", trimmed(account).alias("account"))
        .dropna()
        .groupBy("file_path", "account")
        .agg(F.min("row_idx").alias("first_row"), count("*").alias("times_listed"))
    )
    list_pos = row_number().over(Window.partitionBy("file_path").orderBy("first_row"))
    return accounts.select(
        path_basename("file_path").alias("file_name"),
        "account",
        list_pos.alias("list_pos"),
        "times_listed",
    )


def extract_load_settings(files: DataFrame) -> DataFrame:
    """Pivot each control workbook into one row with an `outcome` of 'ok', 'incomplete' or 'unreadable'.

    Duplicate parameters use the first occurrence. The password is required but never returned.
    """
    rows = scan_workbooks(files, PARAMETER_SHEET, headed=True).select(
        "file_path",
        "row_idx",
        cell_under("parameter").alias("parameter"),
        cell_under("value").alias("value"),
        (
            array_contains("header", "parameter") & array_contains("header", "value")
        ).alias("readable"),
    )
    column_to_param = {
        "user_name" if name == "user" else name: name
        for name in LOAD_PARAMETERS
        if name != "password"
    }
    parameter = when(col("readable"), col("parameter"))
    present_params = collect_set(when(parameter.isin(*LOAD_PARAMETERS), parameter))
    outcome = (
        when(count_if("readable") == 0, "unreadable")
        .when(size(present_params) < len(LOAD_PARAMETERS), "incomplete")
        .otherwise("ok")
    )
    settings = rows.groupBy("file_path").agg(
        outcome.alias("outcome"),
        *[
            min_by("value", when(parameter == name, col("row_idx"))).alias(column)
            for column, name in column_to_param.items()
        ],
    )
    return settings.select(
        path_basename("file_path").alias("file_name"), "outcome", *column_to_param
    )
