"""Test download matching and completion detection at exact thresholds and across time bucket boundaries."""

from datetime import datetime, timedelta

import pytest

from claimloom.plans.downloads import duckdb_sql, log
from claimloom.session import create_small_dataframe
from claimloom.sources.datasets import SCHEMAS, read_table
from tests.support import assert_matches_sql, collect_sorted_rows


def at(seconds: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(seconds=seconds)


def make_download_log_df(spark, print_times: list[float], polls: list[tuple]):
    rows = [
        ("print", at(time), "100", None, None, None, None, None) for time in print_times
    ]
    rows += [
        ("poll", at(time), None, None, None, name, at(created), size)
        for time, name, created, size in polls
    ]
    return create_small_dataframe(
        spark,
        [(log_id, "folder", *row) for log_id, row in enumerate(rows)],
        SCHEMAS["download_log"],
    )


@pytest.mark.parametrize("block_seconds", [7, 60, 100_000_000])
def test_results_are_independent_of_time_bucket_size(spark, data_dir, block_seconds):
    log_df = read_table(spark, data_dir, "download_log")
    matches_df = log.match_prints(log_df, block_seconds=block_seconds)
    assert_matches_sql(matches_df.drop("folder"), duckdb_sql.MATCH_DOWNLOADS, data_dir)
    assert_matches_sql(
        log.settle_downloads(log_df, block_seconds=block_seconds),
        duckdb_sql.SETTLED_FILES,
        data_dir,
    )


def test_match_prints_timeout_and_tolerance_boundaries(spark):
    print_times = [10, 10.000001, 50.5, 50.500001]
    matches_df = log.match_prints(
        make_download_log_df(
            spark, print_times, [(100, "a.pdf", 50, 1), (20, "leftover.pdf", 0, 1)]
        )
    )
    assert collect_sorted_rows(matches_df, "log_id", "file_name") == [
        (0, None),
        (1, "a.pdf"),
        (2, "a.pdf"),
        (3, None),
    ]


def test_file_size_must_stabilize_before_timeout(spark):
    size_history = {
        "quick": [(0, 10), (1, 20), (2, 20), (3, 20)],
        "just": [(30, 0), (89.999999, 0)],
        "slow": [(0, 1), (5, 2), (60, 2)],
    }
    polls = [
        (time, f"{name}.pdf", 0, size)
        for name, samples in size_history.items()
        for time, size in samples
    ]
    outcomes_df = log.settle_downloads(make_download_log_df(spark, [], polls))
    assert collect_sorted_rows(
        outcomes_df, "file_name", "outcome", "decided_at", "size_bytes"
    ) == [
        ("just.pdf", "settled", at(89.999999), 0),
        ("quick.pdf", "settled", at(2), 20),
        ("slow.pdf", "timed_out", at(60), 2),
    ]
