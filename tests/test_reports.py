"""Tests for claim report flattening. All names and identity numbers are synthetic."""

import logging
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, explode, lit

from claimloom.plans.reports import audit, duckdb_sql, flatten, jobs
from claimloom.session import create_small_dataframe
from claimloom.sources.datasets import SCHEMAS, read_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    read_table_rows,
)

REPORT = [
    {0: "01/01/24", 1: "11111"},
    {0: "Acme Health"},
    {
        0: "Doe, Jane [000-00-0001/ 101]",
        4: "01/02/1980",
        6: "POL1",
        12: "1001-A",
        14: "30",
    },
    {0: "North Clinic", 4: "Dr One"},
    {9: "01/05/24 - 01/06/24"},
    {0: "01/05/24", 1: "22222", 2: "25", 14: "R1"},
    {0: "01/06/24", 14: "R2"},
    {0: "South Clinic", 4: "Dr Two", 9: "02/01/24-02/02/24"},
    {0: "Beta Mutual"},
    {14: "subtotal"},
    {0: "Roe, Sam [None /102] x", 12: "1002-B"},
    {0: "East Clinic", 4: "Dr Three", 9: "03/01/24-03/01/24"},
    {0: "O'Neil, Pat [000-00-0003/103]", 12: "1003-C"},
    {0: "04/01/24", 1: "33333", 14: "R3"},
]


def make_grid_df(spark, rows: list[dict]):
    cells = [
        ("report.xls", row_idx, list(map(row.get, range(15))))
        for row_idx, row in enumerate(rows)
        if row
    ]
    return create_small_dataframe(spark, cells, SCHEMAS["report_rows"])


def test_service_lines_inherit_claim_and_first_date_range(spark):
    flattened_df = flatten.flatten_claims(make_grid_df(spark, REPORT))
    columns = (
        "rownumber",
        "insurancedetails",
        "cptrownumber",
        "cpt",
        "mods",
        "dosrangerownumber",
        "location",
    )
    assert collect_sorted_rows(flattened_df, *columns) == [
        (2, "Acme Health", 5, "22222", "25", 4, "North Clinic"),
        (2, "Acme Health", 6, None, "", 4, "North Clinic"),
        (10, "Beta Mutual", None, None, None, None, None),
        (12, "East Clinic", 13, "33333", "", None, None),
    ]
    patients_df = flattened_df.select(
        "rownumber",
        "ispatientpatternmatch",
        "firstname",
        "ssn",
        "patientid",
        "otherdetails",
    )
    assert collect_sorted_rows(patients_df.distinct()) == [
        (2, True, "Doe", "000-00-0001", " 101", "]"),
        (10, True, "Roe", "None ", "102", "] x"),
        (12, False, None, None, None, None),
    ]


@pytest.mark.parametrize("block_rows", [1, 2, 7, 1 << 40])
def test_result_is_independent_of_block_size(spark, awkward_dir, block_rows):
    cells_by_file = defaultdict(dict)
    for name, row_idx, cells in read_table_rows(awkward_dir, "report_rows"):
        cells_by_file[name] |= {
            (row_idx, column): text
            for column, text in enumerate(cells)
            if text is not None
        }
    grid_df = read_table(spark, awkward_dir, "report_rows")

    expected = [
        (name, *row)
        for name, cells in cells_by_file.items()
        for row in brute_force.claim_lines(cells)
    ]
    assert_same_rows(flatten.flatten_claims(grid_df, block_rows), expected)
    assert_matches_sql(
        flatten.build_claim_register(grid_df, block_rows),
        duckdb_sql.CLAIM_REGISTER,
        awkward_dir,
    )


@given(
    st.lists(
        st.tuples(st.sampled_from([*REPORT, {}]), st.integers(1, 12)), min_size=25
    ),
    st.integers(2, 9),
)
def test_claims_may_span_any_number_of_blocks(spark, row_runs, block_rows):
    rows = [row for row, repeats in row_runs for _ in range(repeats)]
    cells = {
        (row_idx, column): text
        for row_idx, row in enumerate(rows)
        for column, text in row.items()
    }
    flattened_df = flatten.flatten_claims(make_grid_df(spark, rows), block_rows)
    assert_same_rows(flattened_df.drop("source_file"), brute_force.claim_lines(cells))


def test_audit_detects_mismatched_rows_when_counts_are_equal(spark):
    grid_df = make_grid_df(
        spark, [{0: "see O'Neil, Pat [000-00-0003/103]"}, {12: "claim 1-A"}]
    )
    assert collect_sorted_rows(audit.audit_counts(grid_df)) == [
        ("report.xls", 1, 1, True)
    ]
    assert collect_sorted_rows(audit.audit_mismatches(grid_df)) == [
        ("report.xls", 1, "claim"),
        ("report.xls", 2, "patient"),
    ]


def test_audit_matches_patterns_at_end_of_very_long_cells(spark):
    note = {
        0: "word " * 200_000 + ". Doe, Jane [000-00-0001/1]",
        12: "1" * 1_000_000 + " x 2-B",
    }
    assert collect_sorted_rows(audit.audit_counts(make_grid_df(spark, [note]))) == [
        ("report.xls", 1, 1, True)
    ]


def test_flatten_reports_partitions_by_source_file_and_writes_audit_reports(
    spark, awkward_dir, tmp_path
):
    lines_df = jobs.flatten_reports(
        read_table(spark, awkward_dir, "report_rows"), str(tmp_path)
    )

    def read_report(report: str):
        return spark.read.parquet(str(tmp_path / report)).drop("run")

    assert_matches_sql(
        read_report("claim_lines").select(lines_df.columns),
        duckdb_sql.FLATTEN_CLAIM_REPORT,
        awkward_dir,
    )
    assert (
        len(list(tmp_path.glob("claim_lines/*/source_file=*")))
        == lines_df.select("source_file").distinct().count()
    )
    assert_matches_sql(
        read_report("audit"), duckdb_sql.AUDIT_REPORT_COUNTS, awkward_dir
    )
    without_lines_sql = f"SELECT source_file, rownumber FROM ({duckdb_sql.CLAIM_REGISTER}) WHERE service_lines = 0"
    assert_matches_sql(
        read_report("claims_without_lines").drop("claimdetails"),
        without_lines_sql,
        awkward_dir,
    )


def test_flatten_reports_does_not_reread_partitioned_output(
    spark, tmp_path, monkeypatch, caplog
):
    read_paths = []
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, path: read_paths.append(path) or read_parquet(reader, path),
    )
    caplog.set_level(logging.INFO, "claimloom")
    grid_df = make_grid_df(spark, REPORT).withColumn(
        "source_file", explode(lit(["a.xls", "b.xls", "c.xls"]))
    )

    lines_df = jobs.flatten_reports(grid_df, str(tmp_path))

    assert_same_rows(lines_df, collect_sorted_rows(flatten.flatten_claims(grid_df)))
    assert len(list(tmp_path.glob("claim_lines/*/source_file=*/*.parquet"))) == 3
    assert [path for path in read_paths if "/claim_lines/" in path] == []


def test_merge_reports_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    grid_df = read_table(spark, awkward_dir, "report_rows")
    table = jobs.current_claims_table(spark, str(tmp_path))
    is_latest = col("source_file").contains("03-17")
    for batch_id, condition in [
        ("newest", is_latest),
        ("older", ~is_latest),
        ("older-again", ~is_latest),
    ]:
        jobs.merge_reports(grid_df.where(condition), table, batch_id)
    assert_matches_sql(table.read(), duckdb_sql.UPSERT_CURRENT_CLAIMS, awkward_dir)
