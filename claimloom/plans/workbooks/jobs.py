"""Jobs that convert workbook folders and load the staging table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    nullif,
    pmod,
    when,
    xxhash64,
)

from claimloom.functions.paths import path_basename, processed_file_name
from claimloom.operators.joins import anti_join, lookup
from claimloom.plans.reports.audit import audit_counts
from claimloom.plans.reports.flatten import flatten_claims
from claimloom.plans.reports.layout import CLAIM_LINE_COLUMNS
from claimloom.plans.workbooks import staging
from claimloom.session import truncate_lineage, materialize_with_stats
from claimloom.sources.files import write_files
from claimloom.sources.stored import BatchTable, Run, Table, new_batch_name
from claimloom.sources.workbooks import encode_workbooks, scan_workbooks, sheet_cells
from claimloom.sources.xlsx import MAX_ROWS

REPORT_FOLDER = "reports"
HANDOVER_FOLDER = "processed"


def report_grid(scan: DataFrame) -> DataFrame:
    """Convert a scan of one folder's workbooks to claim report grids keyed by file name."""
    return scan.select(
        path_basename("file_path").alias("source_file"), "row_idx", "cells", "error"
    )


def extract_cells(files: DataFrame, output: str, dates: bool = False) -> DataFrame:
    """Return every cell of each workbook's first sheet and save the list of `unreadable` files under `output`."""
    scan = truncate_lineage(scan_workbooks(files, dates=dates))
    Run(output).save(
        "unreadable", scan.where("error IS NOT NULL").select("file_path", "error")
    )
    return sheet_cells(scan)


def convert_reports(
    files: DataFrame, output: str, dates: bool = False, sheet_rows: int = MAX_ROWS
) -> DataFrame:
    """Flatten each report workbook of one folder into `<stem>_processed.xlsx` in `output`.

    Returns, and saves as `outcomes`, each file's outcome and audit. Where several inputs would get
    the same output name, all but the first go into a subfolder named after them. A report with more
    lines than fit under the header of a sheet is 'too_long', and stops no other.
    """
    grid = truncate_lineage(report_grid(scan_workbooks(files, dates=dates)))
    lines = truncate_lineage(flatten_claims(grid.where("row_idx IS NOT NULL")))
    counts = lines.groupBy("source_file").agg(
        count_distinct("rownumber").alias("claims"), count("*").alias("lines")
    )
    outcome = when(col("error").isNotNull(), "unreadable").when(
        col("lines") >= sheet_rows, "too_long"
    )
    inputs = truncate_lineage(
        grid.where("row_idx IS NULL")
        .select("source_file", "error")
        .join(counts, "source_file", "left")
        .withColumn("outcome", outcome.otherwise("done"))
        .withColumn(
            "output_name",
            when(col("outcome") == "done", processed_file_name("source_file")),
        )
    )

    first_sources = inputs.groupBy("output_name").agg(
        F.min("source_file").alias("owner")
    )
    file_path = concat_ws("/", nullif("source_file", "owner"), "output_name").alias(
        "file_path"
    )
    targets = lookup(inputs, first_sources, ["output_name"], "inner").select(
        "source_file", file_path
    )
    export_rows = lookup(lines, targets, ["source_file"], "inner").unionByName(
        targets, allowMissingColumns=True
    )
    write_files(
        encode_workbooks(
            export_rows, CLAIM_LINE_COLUMNS, ["rownumber", "cptrownumber"]
        ),
        output,
    )

    outcomes = inputs.join(audit_counts(grid), "source_file").selectExpr(
        "source_file AS file_name",
        "outcome",
        "output_name",
        "if(error IS NULL, coalesce(claims, 0), NULL) AS claims",
        "if(outcome = 'done', coalesce(lines, 0), NULL) AS rows_written",
        "if(error IS NULL, counts_match, NULL) AS counts_match",
        "error",
    )
    return Run(output).save("outcomes", outcomes)


def stage_handover_workbooks(
    files: DataFrame,
    table: Table,
    output: str,
    dates: bool = False,
    columns: Sequence[str] = CLAIM_LINE_COLUMNS,
) -> DataFrame:
    """Append one folder's handover workbooks to a staging table, matching its lowercase `columns` by name.

    A file that fails validation, or has a row rejected by the table ('refused'), is skipped entirely.
    After the remaining files are committed, each file's outcome is saved as `outcomes` and returned.
    """
    run = Run(output)
    rows = materialize_with_stats(staging.read_handover_rows(files, dates))
    status = materialize_with_stats(staging.validate_handover_files(rows, columns))
    invalid_files = status.where("outcome <> 'ok'").select(
        col("file_name").alias("filename")
    )
    valid_rows = anti_join(
        staging.handover_to_staging_rows(rows, columns), invalid_files, ["filename"]
    )
    with table.appending(valid_rows, run.name, "filename") as rejected:
        status = status.join(
            rejected.withColumnRenamed("filename", "file_name"), "file_name", "left"
        )
    outcome = when(col("refusal").isNull(), col("outcome")).otherwise("refused")
    outcomes = status.withColumns(
        {"outcome": outcome, "error": coalesce("error", "refusal")}
    )
    return run.save("outcomes", outcomes.drop("refusal"))


def stage_reports(
    grid: DataFrame, table: Table, ledger: BatchTable, commits: int = 1
) -> DataFrame:
    """Audit and flatten raw reports directly into the staging table, skipping already loaded files.

    The ledger acts as a write-ahead log: each batch is recorded there first, then committed to the
    table under the same name. A file counts as loaded only if its batch is in both, so a rerun after a
    failure never loses or duplicates a file. Long runs can hash-partition files across several `commits`
    to lose less work on failure, at the cost of one grid scan each. Returns this run's ledger entries.
    """
    if ledger.exists():
        grid = anti_join(
            grid,
            filter_committed_entries(ledger, table).where("status = 'loaded'"),
            ["source_file"],
        )
    batches = [new_batch_name() for _ in range(commits)]
    bucket = pmod(xxhash64("source_file"), lit(commits))
    for batch_idx, batch in enumerate(batches):
        batch_grid = grid if commits == 1 else grid.where(bucket == batch_idx)
        records = truncate_lineage(
            staging.report_to_staging_rows(flatten_claims(batch_grid))
        )
        status = materialize_with_stats(
            staging.report_status(audit_counts(batch_grid), records)
        )
        valid_rows = anti_join(
            records, status.where("status = 'failed'"), ["source_file"]
        )
        with table.appending(
            valid_rows.select(*staging.STAGING_COLUMNS), batch, "filename"
        ) as rejected:
            entries = status.join(
                rejected,
                staging.staging_filename("source_file") == col("filename"),
                "left",
            )
            final_status = when(col("refusal").isNull(), col("status")).otherwise(
                "failed"
            )
            ledger.append(
                entries.withColumns({"status": final_status, "batch": lit(batch)}).drop(
                    "filename"
                ),
                batch,
            )
    return ledger.read().where(col("batch").isin(batches))


def filter_committed_entries(ledger: BatchTable, table: Table) -> DataFrame:
    """Return the ledger entries, excluding batches that were never committed to the table."""
    uncommitted_batches = sorted(set(ledger.batches()) - set(table.batches()))
    return ledger.read().where(~col("batch").isin(uncommitted_batches))
