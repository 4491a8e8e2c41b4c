"""DuckDB reference SQL for the document queries."""

from claimloom.plans.duckdb_sql import trim
from claimloom.plans.worklist.duckdb_sql import FLAGGED_ORDERS_CTE

# CTEs for `files` and `waiting` (the upload folder's files with their account and its highest order ID).
FILE_RELATIONS = """
files AS (
    SELECT *, string_split(file_path, '/')[-1] AS file_name, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
           octet_length(file_bytes) AS byte_count, lower(file_path) LIKE '%.pdf' AS is_pdf,
           string_split(file_name[:-5], '_') AS tokens
    FROM folder_files),
named AS (
    SELECT *, CASE WHEN is_pdf AND len(tokens) >= 3 AND regexp_full_match(tokens[-2], '[0-9]+')
                   THEN tokens[-2] END AS account_number
    FROM files WHERE folder = 'notes/processed'),
waiting AS (SELECT *, (SELECT max(order_id) FROM care_orders WHERE account = account_number) AS max_order_id FROM named)
"""

FILE_MANIFEST = rf"""
WITH {FILE_RELATIONS},
split AS (SELECT *, regexp_extract(ltrim(file_name, '.'), '\.[^.]*$') AS extension FROM files)
SELECT file_path, folder, file_name, left(file_name, length(file_name) - length(extension)) AS stem, extension,
       'output/' || stem || '_processed.xlsx' AS output_path, byte_count, created_at
FROM split
"""

NEWEST_FILE_PER_FOLDER = f"""
WITH {FILE_RELATIONS}
SELECT folder, file_path, created_at, count(*) OVER (PARTITION BY folder) AS pdf_files FROM files WHERE is_pdf
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY created_at DESC, file_path DESC) = 1
"""

PURGE_FOLDERS = f"""
WITH {FILE_RELATIONS}
SELECT file_path, folder, byte_count, 'delete' AS file_action FROM files WHERE folder IN ('temp', 'temp/subfolder')
"""

SORTED_ACCOUNTS = f"""
WITH {FILE_RELATIONS}
SELECT DISTINCT account_number AS account, dense_rank() OVER (ORDER BY account_number) AS sort_pos
FROM waiting WHERE account_number IS NOT NULL
"""

ROUTE_UPLOADED_FILES = f"""
WITH {FILE_RELATIONS}
SELECT file_path,
       CASE WHEN starts_with(file_name, 'progress_notes_') AND ends_with(file_name[16:], '_1.pdf')
            THEN 'archive' ELSE 'delete' END AS file_action,
       CASE WHEN file_action = 'archive' THEN 'notes/backup/' || file_name END AS destination,
       CASE WHEN account_number IS NULL THEN 'bad_name' WHEN max_order_id IS NULL THEN 'no_order'
            ELSE 'loadable' END AS load_state
FROM waiting
"""

ORDERS_LEFT_AFTER_UPLOAD = f"""
WITH {FILE_RELATIONS}, {FLAGGED_ORDERS_CTE}
SELECT order_id, count(file_path) AS waiting_files, max(max_order_id) AS target_order_id,
       CASE WHEN waiting_files = 0 THEN 'no_files' WHEN target_order_id = order_id THEN 'documented'
            ELSE 'stays_open' END AS outcome
FROM judged LEFT JOIN waiting ON account = account_number
WHERE is_recent AND is_insured AND has_procedure AND NOT has_document
GROUP BY order_id
"""

DUPLICATE_STORED_DOCUMENTS = """
SELECT document_id, first_value(document_id) OVER copies AS first_document_id, octet_length(file_bytes) AS byte_count,
       coalesce(order_id = first_value(order_id) OVER copies, false) AS same_order
FROM order_documents WHERE octet_length(file_bytes) > 0
WINDOW copies AS (PARTITION BY file_bytes ORDER BY document_id)
QUALIFY document_id <> first_document_id
"""

MISFILED_DOCUMENTS = f"""
WITH active AS (SELECT *, string_split(documentpath, '_') AS tokens FROM order_documents WHERE isactive = 1)
SELECT document_id, d.order_id,
       CASE WHEN lower(documentpath) LIKE '%.pdf' AND len(tokens) >= 3 AND regexp_full_match(tokens[-2], '[0-9]+')
            THEN tokens[-2] END AS named_account,
       {trim("account")} AS order_account,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order' ELSE 'other_account' END AS fault
FROM active d LEFT JOIN care_orders o ON o.order_id = d.order_id
WHERE o.order_id IS NULL OR (named_account IS NOT NULL AND named_account IS DISTINCT FROM order_account)
"""

RESUME_DOCUMENT_LOAD = f"""
WITH {FILE_RELATIONS}
SELECT file_name,
       CASE WHEN document_id IS NOT NULL THEN 'already_stored' WHEN max_order_id IS NULL THEN 'no_order'
            ELSE 'added' END AS outcome,
       CASE WHEN document_id IS NOT NULL THEN d.order_id ELSE max_order_id END AS order_id
FROM waiting w LEFT JOIN order_documents d ON d.documentpath = w.file_name AND d.file_bytes = w.file_bytes
WHERE account_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY document_id) = 1
"""
