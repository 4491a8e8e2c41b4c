"""Tests for workbook I/O and the conversion and staging jobs. Corrupt files are synthetic."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.functions.paths import is_direct_child
from claimloom.plans.reports.layout import CLAIM_LINE_COLUMNS
from claimloom.plans.workbooks import jobs, queries
from claimloom.plans.workbooks.duckdb_sql import REPORTS_TO_STAGING
from claimloom.plans.workbooks.sheets import filter_workbooks
from claimloom.session import create_small_dataframe
from claimloom.sources.datasets import read_table
from claimloom.sources.files import list_files
from claimloom.sources.jdbc import DatabaseTable
from claimloom.sources.stored import BatchTable
from tests import brute_force
from tests.sample_files import build_workbook
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fail_on_nth_call,
    read_table_rows,
)


def read_grids(data_dir: str, *filters: str) -> dict:
    return brute_force.read_folder_grids(
        read_table_rows(data_dir, "workbook_files"), *filters
    )


TEXT_STRATEGY = st.text() | st.lists(
    st.sampled_from(["_x000B", "_", "\x0b", "\r\n", "<&>", " ", "_x005F_"])
).map("".join)


def test_extracts_cells_from_all_workbooks(spark, data_dir, tmp_path):
    grids = {
        path: brute_force.read_sheet_grid(content)
        for path, _, content in read_table_rows(data_dir, "workbook_files")
    }
    cells_df = jobs.extract_cells(
        read_table(spark, data_dir, "workbook_files"), str(tmp_path)
    )
    assert_same_rows(
        cells_df,
        [
            (path, *coords, text)
            for path, grid in grids.items()
            for coords, text in (grid or {}).items()
        ],
    )
    unreadable_df = spark.read.parquet(str(tmp_path / "unreadable")).select("file_path")
    assert_same_rows(
        unreadable_df, [(path,) for path, grid in grids.items() if grid is None]
    )


def test_converts_each_readable_report_to_separate_workbook(spark, data_dir, tmp_path):
    reports = read_grids(data_dir, "reports")
    files_df = read_table(spark, data_dir, "workbook_files").where(
        is_direct_child("file_path", "reports")
    )

    outcomes_df = jobs.convert_reports(files_df, str(tmp_path))

    expected = [
        brute_force.expected_report_outcome(*report) for report in reports.items()
    ]
    assert_same_rows(outcomes_df.drop("error"), expected)
    output_names = {
        name: output_name for name, _, output_name, *_ in expected if output_name
    }
    assert len(list(tmp_path.rglob("*_processed.xlsx"))) == len(output_names)
    for name, output_name in output_names.items():
        output_dir = tmp_path / name if (tmp_path / name).is_dir() else tmp_path
        rows = enumerate([CLAIM_LINE_COLUMNS, *brute_force.claim_lines(reports[name])])
        expected_cells = {
            (row, col): str(value)
            for row, values in rows
            for col, value in enumerate(values)
            if value not in (None, "")
        }
        assert (
            brute_force.read_sheet_grid((output_dir / output_name).read_bytes())
            == expected_cells
        )


def test_staging_file_status(spark, data_dir):
    expected = [
        brute_force.expected_handover_result(*file)[0]
        for file in read_grids(data_dir, "processed", ".xlsx").items()
    ]
    assert_same_rows(queries.staging_file_status(spark, data_dir), expected)


def test_loads_only_valid_files_into_staging_database(
    spark, data_dir, database, tmp_path
):
    table = DatabaseTable(spark, database, "staging")
    jobs.stage_handover_workbooks(
        filter_workbooks(read_table(spark, data_dir, "workbook_files"), "processed"),
        table,
        str(tmp_path),
    )
    files = read_grids(data_dir, "processed", ".xlsx").items()
    assert_same_rows(
        table.read(),
        [
            row
            for file in files
            for row in brute_force.expected_handover_result(*file)[1]
        ],
    )


def test_workbook_account_lists(spark, data_dir):
    expected = []
    for name, grid in read_grids(data_dir, "accounts", ".xlsx").items():
        cells = sorted((grid or {}).items())
        account_col = next(
            (col for (row, col), text in cells if (row, text) == (0, "Account_no")), 0
        )
        accounts = [
            text.strip() for (row, col), text in cells if row > 0 and col == account_col
        ]
        expected += [
            (name, account, pos, accounts.count(account))
            for pos, account in enumerate(dict.fromkeys(accounts), 1)
        ]
    assert_same_rows(queries.workbook_account_lists(spark, data_dir), expected)


def test_pivot_workbook_parameters(spark, data_dir):
    output_params = ["server", "user", "databasename", "tablename", "port"]
    expected = []
    for name, grid in read_grids(data_dir, "control", ".xlsx", "server").items():
        reversed_cells = sorted((grid or {}).items(), reverse=True)
        columns = {text: col for (row, col), text in reversed_cells if row == 0}
        if not {"parameter", "value"} <= set(columns):
            expected.append((name, "unreadable", *[None] * 5))
            continue
        values = {
            text: grid.get((row, columns["value"]))
            for (row, col), text in reversed_cells
            if col == columns["parameter"]
        }
        expected.append(
            (
                name,
                "ok" if {*output_params, "password"} <= set(values) else "incomplete",
                *map(values.get, output_params),
            )
        )
    assert_same_rows(queries.pivot_workbook_parameters(spark, data_dir), expected)


@pytest.mark.parametrize("after_commit", [False, True])
def test_report_staging_resumes_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch, after_commit
):
    grid_df = read_table(spark, awkward_dir, "report_rows")
    table = BatchTable(spark, str(tmp_path / "table"))
    ledger = BatchTable(spark, str(tmp_path / "ledger"))
    monkeypatch.setattr(
        table, "append", fail_on_nth_call(1, table.append, after_commit)
    )
    with pytest.raises(Stopped):
        jobs.stage_reports(grid_df.where("source_file LIKE 'north%'"), table, ledger)

    jobs.stage_reports(grid_df, table, ledger)
    third_run_df = jobs.stage_reports(grid_df, table, ledger)

    assert_matches_sql(table.read(), REPORTS_TO_STAGING, awkward_dir)
    assert collect_sorted_rows(third_run_df, "source_file", "status") == [
        ("north_2025-03-10.xls", "empty"),
        ("too_long.xls", "failed"),
    ]


def test_multi_commit_run_preserves_completed_commits_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    grid_df = read_table(spark, awkward_dir, "report_rows")
    table = BatchTable(spark, str(tmp_path / "table"))
    ledger = BatchTable(spark, str(tmp_path / "ledger"))
    monkeypatch.setattr(table, "append", fail_on_nth_call(2, table.append))
    with pytest.raises(Stopped):
        jobs.stage_reports(grid_df, table, ledger, commits=2)
    committed_files = set(
        collect_sorted_rows(
            jobs.filter_committed_entries(ledger, table).where("status = 'loaded'"),
            "source_file",
        )
    )

    resumed_df = jobs.stage_reports(grid_df, table, ledger, commits=2)

    assert committed_files
    assert committed_files.isdisjoint(collect_sorted_rows(resumed_df, "source_file"))
    assert_matches_sql(table.read(), REPORTS_TO_STAGING, awkward_dir)


def create_files_df(spark, **contents: bytes):
    files = [(f"{name}.xlsx", content) for name, content in contents.items()]
    return create_small_dataframe(spark, files, "file_path string, file_bytes binary")


def test_file_rejected_by_database_is_reported_without_blocking_others(
    spark, database, tmp_path
):
    table = DatabaseTable(spark, database, "staging")
    with table._connection() as connection:
        connection.execute(
            "CREATE TABLE staging (cpt VARCHAR(9) CHECK (cpt <> 'banned'), filename VARCHAR(9))"
        )
    codes = {"a": "fine", "b": "banned", "c": "fine", "d": "much too wide", "e": "fine"}
    files_df = create_files_df(
        spark,
        **{
            name: build_workbook(S=[["CPT"], [name], [code]])
            for name, code in codes.items()
        },
    )

    outcomes_df = jobs.stage_handover_workbooks(
        files_df, table, str(tmp_path), columns=["cpt"]
    )
    outcomes = collect_sorted_rows(outcomes_df, "file_name", "outcome", "error")

    assert [outcome for _, outcome, _ in outcomes] == [
        "ok",
        "refused",
        "ok",
        "refused",
        "ok",
    ]
    assert "check constraint" in outcomes[1][2] and "truncation" in outcomes[3][2]
    assert collect_sorted_rows(table.read(), "cpt") == [
        ("a",),
        ("c",),
        ("e",),
        *[("fine",)] * 3,
    ]


def test_uncommitted_load_writes_no_outcomes(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path / "table"))
    monkeypatch.setattr(table, "append", fail_on_nth_call(1, table.append))
    with pytest.raises(Stopped):
        jobs.stage_handover_workbooks(
            create_files_df(spark, a=build_workbook(S=[["cpt"], ["1"]])),
            table,
            str(tmp_path),
        )
    assert not (tmp_path / "outcomes").exists()


def test_report_exceeding_sheet_row_limit_does_not_block_others(spark, tmp_path):
    header, line = [*[None] * 12, "1-A"], ["01/05/24"]
    files_df = create_files_df(
        spark,
        fits=build_workbook(S=[header, line, line]),
        long=build_workbook(S=[header, line, line, line]),
    )
    outcomes_df = jobs.convert_reports(files_df, str(tmp_path), sheet_rows=3)
    assert collect_sorted_rows(outcomes_df, "file_name", "outcome") == [
        ("fits.xlsx", "done"),
        ("long.xlsx", "too_long"),
    ]
    assert [path.name for path in tmp_path.glob("*.xlsx")] == ["fits_processed.xlsx"]
