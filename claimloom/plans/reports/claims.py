"""Claim analytics across reports: aging, turnover, procedures, coverage and latest state.

Open claims reappear in every weekly report, and some files are delivered twice, so these queries
count distinct claim IDs rather than rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from claimloom.functions.dates import parse_iso_date
from claimloom.functions.strings import folded, trim_to_null, trimmed
from claimloom.operators.joins import lookup
from claimloom.operators.ranking import first_per_key
from claimloom.plans.reports import layout
from claimloom.plans.reports.flatten import extract_claim_headers, claim_rows

# Inclusive upper bound, in days, of each bounded age band.
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90, "91-120": 120}


def filter_dated_reports(grid: DataFrame) -> DataFrame:
    """Keep the rows from files whose name contains a report date."""
    return grid.where(layout.report_date().isNotNull())


def aging_by_insurer(grid: DataFrame, insurers: DataFrame) -> DataFrame:
    """Count open claims per report date, insurer and age band. Headings that match no insurer form one group."""
    headers = extract_claim_headers(filter_dated_reports(grid)).select(
        layout.report_date().alias("report_date"),
        "claim_id",
        "source_file",
        "rownumber",
        "heading",
        "age_days",
    )
    claims = first_per_key(
        headers, ["report_date", "claim_id"], ["source_file", "rownumber"]
    )
    insurers_by_name = insurers.groupBy(folded("insurer_name").alias("name")).agg(
        F.min("insurance_id").alias("insurance_id")
    )

    age = col("age_days")
    band = when(age.isNull(), "unknown")
    for label, max_days in AGE_BANDS.items():
        band = band.when(age <= max_days, label)
    return (
        lookup(claims.withColumn("name", folded("heading")), insurers_by_name, ["name"])
        .groupBy(
            "report_date",
            "insurance_id",
            band.otherwise(f"over {max(AGE_BANDS.values())}").alias("age_band"),
        )
        .agg(count("*").alias("claims"))
    )


def age_quantiles(grid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the p50, p90 and p99 claim ages per report date, with a relative rank error of 1/`accuracy`."""
    ages = grid.where(layout.is_header()).select(
        layout.report_date().alias("report_date"),
        layout.age_days(layout.cell("claimage")).alias("age"),
    )
    return (
        ages.dropna()
        .groupBy("report_date")
        .agg(
            count("*").alias("headers"),
            percentile_approx("age", [0.5, 0.9, 0.99], accuracy).alias("ages"),
        )
        .selectExpr(
            "report_date",
            "headers",
            "ages[0] AS p50",
            "ages[1] AS p90",
            "ages[2] AS p99",
        )
    )


def compute_turnover(grid: DataFrame) -> DataFrame:
    """Count the new, carried-over and closed claims for each report, relative to the office's previous report.

    Partitions of both windows hold at most one row per calendar day, regardless of office size.
    """
    claim_id = when(layout.is_header(), layout.claim_id(layout.cell("claimdetails")))
    # Non-header rows deduplicate to a single null claim, so reports without claims stay in the output.
    report_claims = (
        grid.select(
            layout.office().alias("office"),
            layout.extract_date_text().alias("day"),
            claim_id.alias("claim_id"),
        )
        .distinct()
        .withColumn("report_date", parse_iso_date("day"))
        .where("report_date IS NOT NULL")
    )
    last_seen = lag("report_date").over(
        Window.partitionBy("office", "claim_id").orderBy("report_date")
    )
    reports = (
        report_claims.withColumn("last_seen", last_seen)
        .groupBy("office", "report_date", "last_seen")
        .agg(count("claim_id").alias("claims"))
        .groupBy("office", "report_date")
        .agg(
            F.sum("claims").alias("open_claims"),
            F.max(struct("last_seen", "claims")).alias("freshest"),
        )
    )
    office_window = Window.partitionBy("office").orderBy("report_date")
    return (
        reports.withColumn("previous_date", lag("report_date").over(office_window))
        .withColumn("previously_open", lag("open_claims", 1, 0).over(office_window))
        .withColumn(
            "carried_claims",
            expr("if(freshest.last_seen = previous_date, freshest.claims, 0)"),
        )
        .selectExpr(
            "office",
            "report_date",
            "previous_date",
            "open_claims",
            "open_claims - carried_claims AS new_claims",
            "carried_claims",
            "previously_open - carried_claims AS closed_claims",
        )
    )


def top_procedures(grid: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each rendering provider's `top_n` procedure codes by claim count, breaking ties by ascending code."""
    procedures = (
        claim_rows(grid)
        .where("is_line")
        .select(
            trim_to_null("first_range.renderingprovider").alias("provider"),
            trim_to_null("cpt").alias("cpt"),
            layout.claim_id("header.claimdetails").alias("claim_id"),
        )
    )
    counts = (
        procedures.dropna()
        .groupBy("provider", "cpt")
        .agg(count_distinct("claim_id").alias("claims"))
    )
    rank_no = row_number().over(
        Window.partitionBy("provider").orderBy(desc("claims"), "cpt")
    )
    return counts.select("provider", rank_no.alias("rank_no"), "cpt", "claims").where(
        col("rank_no") <= top_n
    )


def find_duplicate_billed_services(grid: DataFrame) -> DataFrame:
    """Find services billed on multiple distinct claims, keyed by patient, service date, code and modifiers."""
    lines = layout.with_patient_fields(
        claim_rows(grid).where("is_line"), "header.patientdetails"
    )
    services = lines.select(
        trimmed("patientid").alias("patientid"),
        "dos",
        trim_to_null("cpt").alias("cpt"),
        coalesce(trimmed("mods"), lit("")).alias("mods"),
        layout.claim_id("header.claimdetails").alias("claim_id"),
    )
    return (
        services.dropna()
        .distinct()
        .groupBy("patientid", "dos", "cpt", "mods")
        .agg(
            count("*").alias("claims"),
            F.min("claim_id").alias("first_claim_id"),
            F.max("claim_id").alias("last_claim_id"),
        )
        .where("claims > 1")
    )


def check_coverage(
    grid: DataFrame, policies: DataFrame, insurers: DataFrame
) -> DataFrame:
    """Check whether each claim's policy number exists and belongs to the insurer in the claim's heading.

    Policies are aggregated by number first to avoid join fan-out on widely shared numbers.
    """
    policies_by_number = (
        lookup(policies, insurers, ["insurance_id"])
        .groupBy(folded("policy_no").alias("number"))
        .agg(
            count("*").alias("policies"),
            collect_set(folded("insurer_name")).alias("insurer_names"),
        )
    )
    claims = lookup(
        extract_claim_headers(grid).withColumn("number", folded("policynumber")),
        policies_by_number,
        ["number"],
    )
    coverage = (
        when(col("number").isNull(), "no_number")
        .when(col("policies").isNull(), "unknown_policy")
        .when(array_contains("insurer_names", folded("heading")), "confirmed")
        .otherwise("insurer_differs")
    )
    checked_claims = claims.select(
        "source_file", "rownumber", "claim_id", "policies", coverage.alias("coverage")
    )
    return checked_claims.fillna(0, ["policies"])


def get_latest_claim_states(grid: DataFrame) -> DataFrame:
    """Return one row per claim ID in the dated reports, with its first and last report dates and latest state."""
    headers = extract_claim_headers(filter_dated_reports(grid)).withColumn(
        "first_reported", layout.report_date()
    )
    return merge_claim_states(
        headers.withColumn("last_reported", col("first_reported"))
    )


def merge_claim_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per claim. Row order and duplicates do not affect the result."""
    state = struct(
        "last_reported",
        "source_file",
        "rownumber",
        "heading",
        "policynumber",
        "age_days",
    )
    merged = states.groupBy("claim_id").agg(
        F.min("first_reported").alias("first_reported"), F.max(state).alias("latest")
    )
    return merged.select("claim_id", "first_reported", "latest.*")
