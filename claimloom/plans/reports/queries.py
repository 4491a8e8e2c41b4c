"""Predefined queries over the claim reports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.reports import audit, claims, flatten, jobs, layout
from claimloom.session import new_scratch_path
from claimloom.sources.datasets import REPORTING_DAY, read_table


def _read_report_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_rows")


def flatten_claim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flattening job in a scratch directory and return one row per claim and service line."""
    return jobs.flatten_reports(
        _read_report_grid(spark, data_dir), new_scratch_path(spark, "flatten")
    )


def claim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim header with its insurer heading and parsed patient fields."""
    return layout.with_patient_fields(
        flatten.extract_claim_headers(_read_report_grid(spark, data_dir)),
        "patientdetails",
    )


def service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service line with its raw values."""
    return flatten.service_lines(_read_report_grid(spark, data_dir))


def range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service date range with its provider and location."""
    return flatten.range_rows(_read_report_grid(spark, data_dir))


def claim_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its row bounds, insurer, age and line count."""
    return flatten.build_claim_register(_read_report_grid(spark, data_dir))


def audit_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the patient and claim row counts match in each report."""
    return audit.audit_counts(_read_report_grid(spark, data_dir))


def audit_report_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a claim but no parseable patient, or vice versa."""
    return audit.audit_mismatches(_read_report_grid(spark, data_dir))


def unattached_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the service lines and range rows dropped by flattening, with the reason for each."""
    return audit.find_unattached_rows(_read_report_grid(spark, data_dir))


def service_date_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service lines whose date is invalid or outside the claim's service date range."""
    return audit.find_invalid_service_dates(_read_report_grid(spark, data_dir))


def resent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report files that duplicate the content of another file."""
    return audit.find_duplicate_reports(_read_report_grid(spark, data_dir))


def claim_aging_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open claims by report date, insurer and age band."""
    return claims.aging_by_insurer(
        _read_report_grid(spark, data_dir), read_table(spark, data_dir, "insurers")
    )


def approx_claim_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of open claim age per report date."""
    return claims.age_quantiles(_read_report_grid(spark, data_dir))


def claim_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, carried-over and closed claims between each office's consecutive reports."""
    return claims.compute_turnover(_read_report_grid(spark, data_dir))


def top_procedures_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's top five procedure codes by claim count."""
    return claims.top_procedures(_read_report_grid(spark, data_dir))


def duplicate_billed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services billed on more than one claim."""
    return claims.find_duplicate_billed_services(_read_report_grid(spark, data_dir))


def claim_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each claim's policy number and insurer against the policies on file."""
    policies, insurers = (
        read_table(spark, data_dir, name) for name in ("patient_insurance", "insurers")
    )
    return claims.check_coverage(_read_report_grid(spark, data_dir), policies, insurers)


def upsert_current_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current claims table in two upsert batches: this month's reports, then the backlog."""
    grid = _read_report_grid(spark, data_dir)
    table = jobs.current_claims_table(spark, new_scratch_path(spark, "current-claims"))
    is_recent = layout.extract_date_text() >= f"{REPORTING_DAY:%Y-%m}"
    jobs.merge_reports(grid.where(is_recent), table, "recent")
    jobs.merge_reports(grid.where(~is_recent), table, "backlog")
    return table.read()
