"""Compare each built-in query that has a SQL equivalent with DuckDB, on both sample and edge-case data."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, pair_queries_with_sql

SUBJECTS = (
    "reports",
    "workbooks",
    "patients",
    "worklist",
    "documents",
    "downloads",
    "feeds",
    "prior_auth",
    "texts",
    "vectors",
)
CASES = [
    case
    for subject in SUBJECTS
    for case in pair_queries_with_sql(
        *[
            import_module(f"claimloom.plans.{subject}.{name}")
            for name in ("queries", "duckdb_sql")
        ]
    )
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
