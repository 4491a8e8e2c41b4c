"""DuckDB SQL equivalents of the worklist queries."""

from claimloom.plans.duckdb_sql import trim

# The `judged` CTE: one row per order, with a flag for each worklist condition.
FLAGGED_ORDERS_CTE = f"""
judged AS (
    SELECT * REPLACE ({trim("account")} AS account), creation_date::DATE AS created,
           coalesce(creation_date >= TIMESTAMP '2025-03-27', false) AS is_recent,
           EXISTS (FROM patient_insurance JOIN insurers USING (insurance_id) WHERE map_id = o.map_id) AS is_insured,
           EXISTS (FROM order_procedures WHERE order_id = o.order_id) AS has_procedure,
           EXISTS (FROM order_documents WHERE order_id = o.order_id) AS has_document
    FROM care_orders o)
"""

ACCOUNT_WORKLIST = f"""
WITH {FLAGGED_ORDERS_CTE}
SELECT DISTINCT account FROM judged
WHERE practice_id = 2113 AND is_recent AND is_insured AND has_procedure AND NOT has_document AND account IS NOT NULL
"""

UNDOCUMENTED_ORDERS = f"""
WITH {FLAGGED_ORDERS_CTE}
SELECT order_id, o.practice_id, account, insurer_name,
       (SELECT count(*) FROM order_procedures WHERE order_id = o.order_id) AS procedure_rows,
       (DATE '2025-03-31' - created)::INTEGER AS days_waiting
FROM judged o JOIN patient_insurance USING (map_id) JOIN insurers USING (insurance_id)
WHERE has_procedure AND NOT has_document
"""

WORKLIST_FUNNEL = f"""
WITH {FLAGGED_ORDERS_CTE}
SELECT practice_id, count(*) AS all_orders, count(*) FILTER (is_recent) AS recent,
       count(*) FILTER (is_recent AND is_insured) AS insured,
       count(*) FILTER (is_recent AND is_insured AND has_procedure) AS with_procedure,
       count(*) FILTER (is_recent AND is_insured AND has_procedure AND NOT has_document) AS undocumented,
       count(DISTINCT account) FILTER (is_recent AND is_insured AND has_procedure AND NOT has_document) AS accounts
FROM judged GROUP BY practice_id
"""

WORKLIST_HISTORY = f"""
WITH {FLAGGED_ORDERS_CTE},
days AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS work_day)
SELECT practice_id, work_day, count(*) AS open_orders, count(DISTINCT account) AS accounts
FROM judged o JOIN days ON created BETWEEN work_day - 4 AND work_day
WHERE is_insured AND has_procedure AND NOT EXISTS (
    FROM order_documents WHERE order_id = o.order_id AND (update_time IS NULL OR update_time::DATE <= work_day))
GROUP BY ALL
"""
