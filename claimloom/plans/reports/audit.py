"""Data quality checks for claim reports: rows that flattening cannot parse or drops, and suspect data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    conv,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    md5,
    min_by,
    regexp_extract_all,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from claimloom.functions import evaluate_once
from claimloom.functions.dates import parse_us_date
from claimloom.functions.strings import matches
from claimloom.operators.joins import lookup
from claimloom.plans.reports import layout
from claimloom.plans.reports.flatten import claim_rows
from claimloom.plans.reports.layout import cell
from claimloom.session import truncate_lineage


def _flag_pattern_matches(grid: DataFrame) -> DataFrame:
    """Flag the rows that match the patient and claim patterns.

    Searches whole cells, so it also finds matches at the start of a cell that flattening misses.
    """
    return grid.select(
        "source_file",
        "row_idx",
        layout.contains_patient(cell("patientdetails")).alias("has_patient"),
        matches(cell("claimdetails"), f"(?<![0-9]){layout.CLAIM_PATTERN}").alias(
            "has_claim"
        ),
    )


def _aggregate_match_flags(grid: DataFrame) -> DataFrame:
    """Count patient and claim matches per file, with a separate group for each row that matches only one pattern."""
    mismatch_row_number = when(
        col("has_patient") != col("has_claim"), col("row_idx") + 1
    ).alias("rownumber")
    return (
        _flag_pattern_matches(grid)
        .groupBy("source_file", mismatch_row_number)
        .agg(
            count_if("has_patient").alias("patient_rows"),
            count_if("has_claim").alias("claim_rows"),
        )
    )


def _summarize_counts(match_counts: DataFrame) -> DataFrame:
    counts = match_counts.groupBy("source_file").agg(
        *[F.sum(name).alias(name) for name in ("patient_rows", "claim_rows")]
    )
    return counts.withColumn("counts_match", col("patient_rows") == col("claim_rows"))


def _find_mismatches(match_counts: DataFrame) -> DataFrame:
    missing_expr = "if(claim_rows > 0, 'patient', 'claim') AS missing"
    return match_counts.where("patient_rows <> claim_rows").selectExpr(
        "source_file", "rownumber", missing_expr
    )


def audit_counts(grid: DataFrame) -> DataFrame:
    """Count the patient rows and claim rows in each file, and flag whether the counts match."""
    return _summarize_counts(_aggregate_match_flags(grid))


def audit_mismatches(grid: DataFrame) -> DataFrame:
    """Return the rows that have a patient or a claim but not both, with one-based spreadsheet row numbers.

    Two such rows can cancel out in the totals, so this check is independent of `audit_counts`.
    """
    return _find_mismatches(_aggregate_match_flags(grid))


def audit_counts_and_mismatches(grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute both the counts and the mismatches in a single pass over the grid."""
    match_counts = truncate_lineage(_aggregate_match_flags(grid))
    return _summarize_counts(match_counts), _find_mismatches(match_counts)


def find_unattached_rows(grid: DataFrame) -> DataFrame:
    """Return the service lines and date range rows that flattening drops, each with the reason."""
    orphan_reason = when(col("rownumber").isNull(), "before_first_claim")
    unused_range_reason = orphan_reason.when(
        col("service_lines") == 0, "claim_without_lines"
    ).when(col("row_idx") > col("first_range.row_idx"), "later_range")
    check_results = [
        struct(
            lit(row_kind).alias("row_kind"),
            when(col(flag_col), reason).alias("reason"),
            col(text_col).alias("cell_text"),
        )
        for row_kind, flag_col, reason, text_col in [
            ("line", "is_line", orphan_reason, "dos"),
            ("range", "is_range", unused_range_reason, "dosrange"),
        ]
    ]
    return (
        claim_rows(grid)
        .select("source_file", "row_idx", inline(array(*check_results)))
        .where("reason IS NOT NULL")
    )


def find_invalid_service_dates(grid: DataFrame) -> DataFrame:
    """Return service lines whose date is invalid or cannot be confirmed to fall within the claim's service period."""
    range_bounds = regexp_extract_all(
        "first_range.dosrange", lit(layout.DATE_PATTERN), 0
    )
    lines = claim_rows(grid).where("is_line AND rownumber IS NOT NULL")
    date_strings = array_prepend(coalesce(range_bounds, array()), col("dos"))
    dates = transform(date_strings, lambda text: parse_us_date(text, century="20"))
    error_code = expr(
        """CASE WHEN days[0] IS NULL THEN 'bad_date'
                WHEN first_range IS NULL THEN 'no_range'
                WHEN (days[1] <= days[2]) IS NOT TRUE THEN 'bad_range'
                WHEN days[0] NOT BETWEEN days[1] AND days[2] THEN 'outside_range' END"""
    )
    invalid_lines = (
        lines.withColumn("days", evaluate_once(dates))
        .withColumn("fault", error_code)
        .where("fault IS NOT NULL")
    )
    claim_id = layout.claim_id("header.claimdetails").alias("claim_id")
    return invalid_lines.select(
        "source_file", "row_idx", claim_id, "dos", "first_range.dosrange", "fault"
    )


def find_duplicate_reports(grid: DataFrame) -> DataFrame:
    """Find files whose non-empty rows are identical to another file's. Staging both would duplicate their claims.

    Among duplicates, the file with the shortest name is the `original_file`. A file's fingerprint is
    the XOR of its row digests, which allows partial aggregation within each partition.
    """
    digest = md5(to_json(struct("row_idx", "cells")))
    fingerprint_parts = [
        bit_xor(conv(substring("digest", start, 15), 16, 10).cast("long"))
        for start in (1, 16)
    ]
    files = truncate_lineage(
        grid.where(array_join("cells", "") != "")
        .withColumn("digest", digest)
        .groupBy("source_file")
        .agg(
            array(*fingerprint_parts).alias("fingerprint"),
            count("*").alias("filled_rows"),
        )
    )
    shortest_name = min_by("source_file", struct(length("source_file"), "source_file"))
    originals = files.groupBy("fingerprint").agg(shortest_name.alias("original_file"))
    duplicates = lookup(files, originals, ["fingerprint"]).where(
        "source_file <> original_file"
    )
    return duplicates.select("source_file", "original_file", "filled_rows")
