"""DuckDB SQL equivalent of the raw report staging query."""

from claimloom.plans.reports.duckdb_sql import FLATTEN_CLAIM_REPORT

REPORTS_TO_STAGING = rf"""
WITH flat AS (
    SELECT * REPLACE (CASE WHEN ispatientpatternmatch THEN 'True' ELSE 'False' END AS ispatientpatternmatch),
           regexp_replace(source_file, '\.[^.]*$', '') || '_processed.xlsx' AS filename
    FROM ({FLATTEN_CLAIM_REPORT})),
texts AS (SELECT source_file, nullif(COLUMNS(* EXCLUDE (source_file))::VARCHAR, '') FROM flat),
cells AS (UNPIVOT texts ON COLUMNS(* EXCLUDE (source_file)))
SELECT * EXCLUDE (source_file) FROM texts
WHERE source_file NOT IN (SELECT source_file FROM cells WHERE length(value) > 4000)
"""
