"""DuckDB reference SQL for the download queries."""

from claimloom.plans.documents.duckdb_sql import FILE_RELATIONS
from claimloom.plans.duckdb_sql import trim_to_null, slug

_LOG_CTES = """
prints AS (SELECT DISTINCT * FROM download_log WHERE log_kind = 'print'),
polls AS (SELECT DISTINCT * FROM download_log WHERE log_kind = 'poll' AND lower(file_name) LIKE '%.pdf')
"""

MATCH_DOWNLOADS = f"""
WITH {_LOG_CTES}
SELECT p.log_id, p.account, q.file_name, q.created_at, q.logged_at AS seen_at
FROM prints p LEFT JOIN polls q
  ON q.folder = p.folder AND q.logged_at >= p.logged_at AND q.logged_at < p.logged_at + INTERVAL 90 SECOND
 AND q.created_at >= p.logged_at - INTERVAL 500 MILLISECOND
QUALIFY row_number() OVER (PARTITION BY p.log_id ORDER BY q.logged_at, q.created_at DESC, q.file_name DESC) = 1
"""

CONTESTED_DOWNLOADS = f"""
SELECT folder, file_name, created_at, count(account) AS prints, count(DISTINCT account) AS accounts
FROM ({MATCH_DOWNLOADS}) JOIN (SELECT DISTINCT log_id, folder FROM download_log) USING (log_id)
WHERE file_name IS NOT NULL GROUP BY ALL HAVING accounts > 1
"""

SETTLED_FILES = f"""
WITH {_LOG_CTES},
compared AS (
    SELECT *, first_value(logged_at) OVER download AS first_seen, row_number() OVER download AS poll_no,
           size_bytes = lag(size_bytes) OVER download AS unchanged
    FROM polls WHERE created_at IS NOT NULL AND size_bytes IS NOT NULL
    WINDOW download AS (PARTITION BY folder, file_name, created_at ORDER BY logged_at, log_id))
SELECT folder, file_name, created_at, first_seen,
       CASE WHEN bool_or(unchanged) THEN 'settled' ELSE 'timed_out' END AS outcome,
       coalesce(min(logged_at) FILTER (unchanged), first_seen + INTERVAL 60 SECOND) AS decided_at,
       coalesce(arg_min(size_bytes, poll_no) FILTER (unchanged), arg_max(size_bytes, poll_no)) AS size_bytes
FROM compared WHERE logged_at < first_seen + INTERVAL 60 SECOND
GROUP BY folder, file_name, created_at, first_seen
"""

# Trailing SQL fragment that assigns file names to the rows of a `requests` CTE.
_NAMING_SQL = f"""
{FILE_RELATIONS},
prefixed AS (
    SELECT log_id, logged_at,
           CASE WHEN {trim_to_null("doc_label")} IS NOT NULL THEN {slug(f"left({slug('doc_label')}, 60)")}
                WHEN search_term = 'X-Ray Documents' THEN 'xraydocument'
                WHEN search_term = 'Referrals' THEN 'referrals'
                WHEN search_term = 'Lab Documents' THEN 'lab_documents'
                WHEN search_term = 'Path Report' THEN 'path_report'
                WHEN search_term = ' IS_Radiology' THEN 'is_radiology' ELSE 'document' END AS base,
           CASE WHEN search_term IS NULL THEN 'progress_notes' ELSE base || '_' || search_term END
               || '_' || account AS prefix
    FROM requests),
queued AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY logged_at, log_id) AS turn FROM prefixed),
needed AS (
    SELECT prefix, count(*) AS counters
    FROM (SELECT prefix FROM prefixed UNION ALL SELECT regexp_replace(file_name, '_[^_]*$', '') FROM named)
    GROUP BY prefix),
tried AS (SELECT prefix, unnest(generate_series(1, counters)) AS series_no FROM needed),
free AS (
    SELECT *, prefix || '_' || series_no || '.pdf' AS free_name,
           row_number() OVER (PARTITION BY prefix ORDER BY series_no) AS turn
    FROM tried WHERE free_name NOT IN (SELECT file_name FROM named))
SELECT log_id, series_no, free_name AS file_name FROM queued JOIN free USING (prefix, turn)
"""

ASSIGN_SERIES = f"WITH {_LOG_CTES}, requests AS (FROM prints WHERE account IS NOT NULL), {_NAMING_SQL}"

FILE_PRINTED_DOCUMENTS = f"""
WITH {_LOG_CTES},
judged AS (
    SELECT p.* EXCLUDE (file_name, created_at), m.file_name, m.created_at,
           CASE WHEN m.file_name IS NULL THEN 'timed_out'
                WHEN row_number() OVER (PARTITION BY folder, m.file_name, m.created_at ORDER BY logged_at, log_id) = 1
                THEN 'filed' ELSE 'taken' END AS outcome
    FROM prints p JOIN ({MATCH_DOWNLOADS}) m USING (log_id) WHERE p.account IS NOT NULL),
requests AS (FROM judged WHERE outcome = 'filed')
SELECT log_id, j.outcome, folder || '/' || j.file_name AS source_path, n.file_name AS new_name,
       CASE WHEN j.outcome = 'filed' THEN coalesce(s.outcome = 'settled', false) END AS settled,
       (SELECT max(order_id) FROM care_orders WHERE account = j.account AND j.outcome = 'filed') AS order_id
FROM judged j LEFT JOIN ({SETTLED_FILES}) s USING (folder, file_name, created_at)
LEFT JOIN (WITH {_NAMING_SQL}) n USING (log_id)
"""
