"""DuckDB reference SQL for the patient queries."""

from claimloom.plans.duckdb_sql import trim_to_null, trim
from claimloom.plans.reports.duckdb_sql import REPORT_CTES

_PATIENT_CTES = f"""
{REPORT_CTES},
patients AS (
    SELECT {trim("patientid")} AS patientid, {trim("firstname")} AS firstname, {trim("lastname")} AS lastname,
           nullif({trim("ssn")}, 'None') AS ssn, {trim_to_null("patientdob")} AS born, claim_id, source_file
    FROM headers WHERE ispatientpatternmatch)
"""

# Given vertices `members` (id) and symmetric edges `links` (a, b), label each vertex with its smallest reachable ID.
_CONNECTED_COMPONENT_CTES = """
reach(id, other) AS (SELECT id, id FROM members UNION SELECT id, b FROM reach JOIN links ON other = a),
grouped AS (SELECT id, min(other) AS smallest, count(*) AS group_size FROM reach GROUP BY id)
"""

REPORT_PATIENT_ROSTER = f"""
WITH {_PATIENT_CTES}
SELECT patientid, firstname, lastname, ssn, count(DISTINCT claim_id) AS claims, count(DISTINCT source_file) AS files
FROM patients GROUP BY ALL
"""

COMPARE_ACCOUNT_SETS = f"""
WITH {_PATIENT_CTES},
ordered AS (SELECT {trim("account")} AS account FROM care_orders WHERE {trim("account")} <> ''),
billed AS (SELECT patientid AS account FROM patients)
SELECT 'union' AS set_name, account FROM (FROM ordered UNION FROM billed)
UNION ALL SELECT 'intersection', account FROM (FROM ordered INTERSECT FROM billed)
UNION ALL SELECT unnest(['ordered_only', 'symmetric_difference']), account FROM (FROM ordered EXCEPT FROM billed)
UNION ALL SELECT unnest(['billed_only', 'symmetric_difference']), account FROM (FROM billed EXCEPT FROM ordered)
"""

DUPLICATE_PATIENT_GROUPS = f"""
WITH RECURSIVE {_PATIENT_CTES},
people AS (
    SELECT DISTINCT patientid AS id, ssn, lower(firstname) AS family, lower(lastname) AS given, born FROM patients),
members AS (SELECT DISTINCT id FROM people),
links AS (
    SELECT * FROM (SELECT x.id AS a, y.id AS b FROM people x JOIN people y USING (ssn)
                   UNION SELECT x.id, y.id FROM people x JOIN people y USING (family, given, born))),
{_CONNECTED_COMPONENT_CTES}
SELECT id AS account, smallest AS group_account, group_size FROM grouped
"""

SHARED_POLICY_GROUPS = f"""
WITH RECURSIVE members AS (SELECT DISTINCT patient_id AS id FROM patient_insurance WHERE patient_id IS NOT NULL),
held AS (
    SELECT patient_id AS id, insurance_id, upper({trim("policy_no")}) AS number FROM patient_insurance
    WHERE patient_id IS NOT NULL AND regexp_matches(policy_no, '[0-9]')),
links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM held x JOIN held y USING (insurance_id, number)),
{_CONNECTED_COMPONENT_CTES}
SELECT id AS patient_id, smallest AS group_id, group_size FROM grouped
"""
