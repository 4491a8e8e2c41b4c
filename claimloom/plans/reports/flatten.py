"""Flatten the raw report grid into claims and their service lines.

Reports are partitioned by row block rather than by file, so that parallelism scales with
size even for a single report covering all offices.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lag

from claimloom.operators.bands import (
    BAND,
    NEXT_BAND,
    band_marker_columns,
    aggregate_over_bands,
)
from claimloom.operators.blocks import BLOCK, IS_OVERLAP, assign_overlapping_blocks
from claimloom.plans.reports import layout

BLOCK_ROWS = 16_384
FORWARD_FILL_COLUMNS = ("renderingprovider", "location")
USED_CELLS = sorted(set(layout.CELLS.values()))


def extract_claim_headers(grid: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return one row per claim header with its raw cell values, heading, claim ID and age."""
    headers = _parse_block_rows(_split_into_blocks(grid, block_rows)).where("is_header")
    return headers.selectExpr(
        "source_file", "row_idx AS rownumber", "header.*"
    ).withColumns(
        {
            "claim_id": layout.claim_id("claimdetails"),
            "age_days": layout.age_days("claimage"),
        }
    )


def service_lines(grid: DataFrame) -> DataFrame:
    """Return one row per service line, including lines with no preceding claim header."""
    lines = grid.where(layout.is_service_line())
    return lines.select(
        "source_file", "row_idx", *layout.cells(layout.LINE_CELLS)
    ).fillna("", ["mods"])


def range_rows(grid: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return one row per service date range, with its provider and location."""
    return (
        _parse_block_rows(_split_into_blocks(grid, block_rows))
        .where("is_range")
        .select("source_file", "period.*")
    )


def claim_rows(grid: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return every header, service line and range row, enriched with claim-level columns.

    `rownumber` and `next_rownumber` are the claim's row bounds, `header` and `first_range` hold its header
    and first range row, and `service_lines` and `range_rows` are its row counts. `rownumber` and
    `header` are null for rows before a file's first claim.
    """
    # Rows and per-block aggregates need different cells. Keeping the cells in one array lets both reuse one shuffle.
    blocks = _split_into_blocks(grid, block_rows).repartition("source_file", BLOCK)
    parsed_rows = (
        _parse_block_rows(
            blocks,
            **band_marker_columns(
                ["source_file"], "row_idx", col("is_header") & ~col(IS_OVERLAP)
            ),
        )
        .where("is_header OR is_line OR is_range")
        .selectExpr(
            "*", "bigint(is_line) AS service_lines", "bigint(is_range) AS range_rows"
        )
    )
    aggregations = {
        "header": F.min,
        "period": F.min,
        "service_lines": F.sum,
        "range_rows": F.sum,
    }
    enriched_rows = aggregate_over_bands(
        parsed_rows, ["source_file"], "row_idx", aggregations
    ).drop(BLOCK)
    return enriched_rows.withColumnsRenamed(
        {BAND: "rownumber", NEXT_BAND: "next_rownumber", "period": "first_range"}
    )


def flatten_claims(grid: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return one row per claim and service line, preserving the raw values.

    All lines of a claim use its first range row, even if it comes after them. A claim without lines
    is retained as a single row with null line and range columns.
    """
    line_exprs = {
        "cpt": "cpt",
        "mods": "coalesce(mods, '')",
        "dos": "dos",
        "reportingcode": "reportingcode",
        "cptrownumber": "row_idx",
        "dosrangerownumber": "first_range.row_idx",
        **{field: f"first_range.{field}" for field in layout.RANGE_CELLS},
    }
    claim_lines = (
        claim_rows(grid, block_rows)
        .where(
            "rownumber IS NOT NULL AND (is_line OR (is_header AND service_lines = 0))"
        )
        .selectExpr(
            "source_file",
            "rownumber",
            "header.heading AS insurancedetails",
            *[f"header.{field}" for field in layout.HEADER_CELLS],
            *[
                f"if(is_line, {expr}, NULL) AS {name}"
                for name, expr in line_exprs.items()
            ],
        )
    )
    return layout.with_patient_fields(claim_lines, "patientdetails").select(
        "source_file", *layout.CLAIM_LINE_COLUMNS
    )


def build_claim_register(grid: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return one row per claim with its row bounds, insurer, age, and service line and range row counts."""
    claims = claim_rows(grid, block_rows).where("is_header")
    return claims.select(
        "source_file",
        "rownumber",
        "next_rownumber",
        layout.claim_id("header.claimdetails").alias("claim_id"),
        "header.heading",
        layout.age_days("header.claimage").alias("age_days"),
        "service_lines",
        "range_rows",
    )


def _split_into_blocks(grid: DataFrame, block_rows: int) -> DataFrame:
    """Classify rows, prune unused cells and assign blocks that also include the two preceding rows."""
    # Downstream joins would infer this filter on only one branch, which would prevent shuffle reuse.
    classified_rows = grid.where("source_file IS NOT NULL").withColumns(
        {
            "is_header": layout.is_header(),
            "is_line": layout.is_service_line(),
            "is_range": layout.is_range_row(),
        }
    )
    pruned_rows = classified_rows.withColumn(
        "cells", array(*[get("cells", index) for index in USED_CELLS])
    )
    return assign_overlapping_blocks(pruned_rows, col("row_idx"), block_rows, behind=2)


def _parse_block_rows(blocks: DataFrame, **extra_window_columns: Column) -> DataFrame:
    """Parse non-overlap rows into line fields, plus a `header` or `period` struct for header and range rows.

    A header's `heading` (its insurer) comes from the previous row, falling back to the one before that.
    A range row's provider and location fall back to the previous row when null. Values are not forward-filled further.
    """
    cell_columns = {
        _cell_column(field): col("cells")[USED_CELLS.index(index)]
        for field, index in layout.CELLS.items()
    }
    window = Window.partitionBy("source_file", BLOCK).orderBy("row_idx")
    columns_by_offset = {
        1: ["row_idx", *map(_cell_column, ("heading", *FORWARD_FILL_COLUMNS))],
        2: ["row_idx", _cell_column("heading")],
    }
    lag_columns = {
        f"{name}_back_{offset}": lag(name, offset).over(window)
        for offset in (1, 2)
        for name in columns_by_offset[offset]
    }
    non_overlap_rows = (
        blocks.withColumns(cell_columns)
        .withColumns(lag_columns | extra_window_columns)
        .where(~col(IS_OVERLAP))
    )

    header_exprs = [
        f"coalesce(nullif({_lag_cell_expr('heading', 1)}, ''), {_lag_cell_expr('heading', 2)}) AS heading"
    ]
    header_exprs += _raw_field_exprs(layout.HEADER_CELLS)
    period_exprs = ["row_idx", *_raw_field_exprs(["dosrange"])]
    period_exprs += [
        f"coalesce({_cell_column(field)}, {_lag_cell_expr(field, 1)}) AS {field}"
        for field in FORWARD_FILL_COLUMNS
    ]
    return non_overlap_rows.selectExpr(
        "source_file",
        BLOCK,
        "row_idx",
        "is_header",
        "is_line",
        "is_range",
        *extra_window_columns,
        *_raw_field_exprs([*layout.LINE_CELLS, "dosrange"]),
        f"if(is_header, struct({', '.join(header_exprs)}), NULL) AS header",
        f"if(is_range, struct({', '.join(period_exprs)}), NULL) AS period",
    )


def _cell_column(field: str) -> str:
    return f"cell_{layout.CELLS[field]}"


def _raw_field_exprs(fields: Iterable[str]) -> list[str]:
    return [f"{_cell_column(field)} AS {field}" for field in fields]


def _lag_cell_expr(field: str, distance: int) -> str:
    """Build SQL for the cell exactly `distance` sheet rows above. Unlike a plain lag, a missing row yields null."""
    cases = [
        f"WHEN row_idx_back_{offset} THEN {_cell_column(field)}_back_{offset}"
        for offset in range(1, distance + 1)
    ]
    return f"CASE row_idx - {distance} {' '.join(cases)} END"
