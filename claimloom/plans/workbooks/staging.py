"""Validation and row mapping for the string-typed claim line staging table. Each file loads atomically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    bool_or,
    col,
    concat,
    count,
    exists,
    expr,
    first,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    transform,
    when,
    zip_with,
)

from claimloom.functions.paths import PROCESSED_SUFFIX, path_basename
from claimloom.operators.columns import cast_to_string
from claimloom.plans.reports.layout import CLAIM_LINE_COLUMNS
from claimloom.sources.workbooks import cell_under, scan_workbooks

STAGING_COLUMNS = (*CLAIM_LINE_COLUMNS, "filename")

# Maximum length of every staging column, in characters.
MAX_VALUE_LENGTH = 4000


def _exceeds_max_length(values: Column) -> Column:
    return exists(values, lambda value: length(value) > MAX_VALUE_LENGTH)


def read_handover_rows(files: DataFrame, dates: bool = False) -> DataFrame:
    """Read handover workbook rows, each with its file's lowercased `header`."""
    scan = scan_workbooks(files, dates=dates, headed=True)
    return scan.withColumn("header", transform("header", lambda name: lower(name)))


def validate_handover_files(
    rows: DataFrame, columns: Sequence[str] = CLAIM_LINE_COLUMNS
) -> DataFrame:
    """Return each handover workbook's `outcome`: 'unreadable', 'empty', 'bad_header', 'too_long' or 'ok'."""
    headerless_flags = zip_with(
        "cells", "header", lambda value, name: value.isNotNull() & name.isNull()
    )
    file_stats = rows.groupBy("file_path").agg(
        F.max("error").alias("error"),
        array_compact(first("header")).alias("titles"),
        count("row_idx").alias("data_rows"),
        bool_or(array_contains(headerless_flags, True)).alias("has_untitled_value"),
        bool_or(_exceeds_max_length(col("cells"))).alias("has_long_value"),
    )
    # array_intersect drops both unknown and duplicate column names.
    has_invalid_header = size(
        array_intersect("titles", lit([*columns, "filename"]))
    ) < size("titles")
    missing_count = size(array_except(lit(list(columns)), "titles"))
    is_readable = col("error").isNull()
    outcome = (
        when(~is_readable, "unreadable")
        .when(col("data_rows") == 0, "empty")
        .when(has_invalid_header | col("has_untitled_value"), "bad_header")
        .when(col("has_long_value"), "too_long")
        .otherwise("ok")
    )
    return file_stats.select(
        path_basename("file_path").alias("file_name"),
        outcome.alias("outcome"),
        when(is_readable, col("data_rows")).alias("data_rows"),
        when(is_readable, missing_count).alias("missing_columns"),
        "error",
    )


def handover_to_staging_rows(
    rows: DataFrame, columns: Sequence[str] = CLAIM_LINE_COLUMNS
) -> DataFrame:
    """Map handover workbook rows to the staging schema by column name. Missing columns are null."""
    values = [cell_under(name).alias(name) for name in columns]
    return rows.where("row_idx IS NOT NULL").select(
        *values, path_basename("file_path").alias("filename")
    )


def staging_filename(source_file: str) -> Column:
    """Return the `filename` under which a raw report's rows are staged."""
    return concat(regexp_replace(source_file, r"\.[^.]*\z", ""), lit(PROCESSED_SUFFIX))


def report_to_staging_rows(lines: DataFrame) -> DataFrame:
    """Convert flattened reports to staging rows, keeping `source_file` and adding a `too_long` flag."""
    records = cast_to_string(lines, CLAIM_LINE_COLUMNS).withColumn(
        "filename", staging_filename("source_file")
    )
    return records.withColumn(
        "too_long", greatest(*map(length, STAGING_COLUMNS)) > MAX_VALUE_LENGTH
    )


def report_status(audit: DataFrame, records: DataFrame) -> DataFrame:
    """Add a `staging_rows` count and a `status` ('loaded', 'empty' or 'failed') to each audited report."""
    file_stats = records.groupBy("source_file").agg(
        count("*").alias("staging_rows"), bool_or("too_long").alias("failed")
    )
    status = expr(
        "CASE WHEN failed THEN 'failed' WHEN staging_rows > 0 THEN 'loaded' ELSE 'empty' END"
    )
    return (
        audit.join(file_stats, "source_file", "left")
        .withColumn("status", status)
        .fillna(0, ["staging_rows"])
        .drop("failed")
    )
