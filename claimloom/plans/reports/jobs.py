"""Jobs that process claim reports and write the results."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from claimloom.operators.blocks import block_index
from claimloom.plans.reports.audit import audit_counts_and_mismatches
from claimloom.plans.reports.claims import get_latest_claim_states, merge_claim_states
from claimloom.plans.reports.flatten import BLOCK_ROWS, flatten_claims
from claimloom.session import materialize_with_stats
from claimloom.sources.stored import KeyedTable, Run

LINES_PER_TASK = 100_000


def flatten_reports(grid: DataFrame, output_dir: str) -> DataFrame:
    """Audit and flatten claim reports, and return the claim lines.

    Writes `claim_lines` (partitioned by source file), `audit`, `audit_mismatches` and
    `claims_without_lines` under `output_dir`. Audit failures are reported but do not stop the run.
    """
    run = Run(output_dir)
    counts, mismatches = audit_counts_and_mismatches(grid)
    run.save("audit", counts)
    run.save("audit_mismatches", mismatches)
    # Materialize one compact table for all reads: opening a small file per report costs far more than reading its rows.
    lines = materialize_with_stats(flatten_claims(grid))
    run.export("claim_lines", _repartition_by_file(lines), folder_per="source_file")
    claims_without_lines = lines.where("cptrownumber IS NULL").select(
        "source_file", "rownumber", "claimdetails"
    )
    run.save("claims_without_lines", claims_without_lines.hint("rebalance"))
    return lines


def _repartition_by_file(lines: DataFrame) -> DataFrame:
    """Repartition by file and block into a multiple of the core count. Only multi-block reports can be split."""
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * max(
        math.ceil(lines.count() / (num_cores * LINES_PER_TASK)), 1
    )
    return lines.repartition(
        num_partitions,
        "source_file",
        block_index(coalesce("cptrownumber", "rownumber"), BLOCK_ROWS),
    )


def current_claims_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores the latest state of every claim ever reported."""
    return KeyedTable(spark, folder, merge_claim_states)


def merge_reports(grid: DataFrame, table: KeyedTable, batch_id: str) -> None:
    """Upsert the reports' claims into `table`. An older report never overwrites newer state."""
    table.upsert(get_latest_claim_states(grid), batch_id)
