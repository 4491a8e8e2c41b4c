"""DuckDB SQL equivalents of the report queries."""

from claimloom.plans.duckdb_sql import SPACE, trim_to_null, trim

_WHITESPACE_PATTERN = f"[{SPACE}]"
_CLAIM_PATTERN = (
    f"{_WHITESPACE_PATTERN}?[0-9]+{_WHITESPACE_PATTERN}?-{_WHITESPACE_PATTERN}?[A-Z]"
)
_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/[0-9]{2}"
_PATIENT_PATTERN = (
    rf"([\pL\pN_{SPACE}-]+), ([\pL\pN_{SPACE}]+) "
    rf"\[([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_WHITESPACE_PATTERN}?|None{_WHITESPACE_PATTERN})/({_WHITESPACE_PATTERN}?[0-9]+{_WHITESPACE_PATTERN}?)([^\n]*)"
)

# Shared CTEs: `grid`, `headers`, `lines`, `ranges` and `claims` (headers joined to their first range row).
REPORT_CTES = f"""
grid AS (
    SELECT source_file, row_idx, cells[1] AS c0, cells[2] AS c1, cells[3] AS c2, cells[5] AS c4,
           cells[7] AS c6, cells[10] AS c9, cells[13] AS c12, cells[15] AS c14,
           try_cast(regexp_extract(source_file, '_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[^_]*$', 1) AS DATE) AS report_date
    FROM report_rows),
headers AS (
    SELECT g.source_file, g.report_date, g.row_idx AS rownumber,
           lead(g.row_idx) OVER (PARTITION BY g.source_file ORDER BY g.row_idx) AS next_rownumber,
           coalesce(nullif(up1.c0, ''), up2.c0) AS heading,
           g.c0 AS patientdetails, g.c4 AS patientdob, g.c6 AS policynumber, g.c12 AS claimdetails, g.c14 AS claimage,
           regexp_replace(regexp_extract(g.c12, '^{_CLAIM_PATTERN}'), '{_WHITESPACE_PATTERN}', '', 'g') AS claim_id,
           try_cast(regexp_extract({trim("g.c14")}, '^[0-9]{{1,9}}$') AS INTEGER) AS age_days,
           coalesce(regexp_matches(g.c0, '^{_PATIENT_PATTERN}'), false) AS ispatientpatternmatch,
           unnest(CASE WHEN regexp_matches(g.c0, '^{_PATIENT_PATTERN}') THEN
               regexp_extract(g.c0, '^{_PATIENT_PATTERN}', ['firstname', 'lastname', 'ssn', 'patientid', 'otherdetails']) END)
    FROM grid g
    LEFT JOIN grid up1 ON up1.source_file = g.source_file AND up1.row_idx = g.row_idx - 1
    LEFT JOIN grid up2 ON up2.source_file = g.source_file AND up2.row_idx = g.row_idx - 2
    WHERE regexp_matches(g.c12, '^{_CLAIM_PATTERN}')),
lines AS (
    SELECT g.source_file, h.rownumber, g.row_idx, c0 AS dos, c1 AS cpt, coalesce(c2, '') AS mods, c14 AS reportingcode
    FROM grid g ASOF LEFT JOIN headers h ON h.source_file = g.source_file AND g.row_idx >= h.rownumber
    WHERE regexp_full_match(c0, '{_DATE_PATTERN}')),
ranges AS (
    SELECT g.source_file, h.rownumber, g.row_idx, g.c9 AS dosrange,
           coalesce(g.c4, up.c4) AS renderingprovider, coalesce(g.c0, up.c0) AS location
    FROM grid g ASOF LEFT JOIN headers h ON h.source_file = g.source_file AND g.row_idx >= h.rownumber
    LEFT JOIN grid up ON up.source_file = g.source_file AND up.row_idx = g.row_idx - 1
    WHERE regexp_full_match(g.c9, '{_WHITESPACE_PATTERN}?{_DATE_PATTERN}{_WHITESPACE_PATTERN}?-{_WHITESPACE_PATTERN}?{_DATE_PATTERN}{_WHITESPACE_PATTERN}?')),
claims AS (
    SELECT h.*, r.row_idx AS dosrangerownumber, dosrange, renderingprovider, location
    FROM headers h LEFT JOIN ranges r USING (source_file, rownumber)
    QUALIFY row_number() OVER (PARTITION BY source_file, rownumber ORDER BY r.row_idx) = 1)
"""

_MATCH_FLAGS_CTE = f"""
mentions AS (
    SELECT source_file, row_idx, coalesce(regexp_matches(cells[1], '{_PATIENT_PATTERN}'), false) AS has_patient,
           coalesce(regexp_matches(cells[13], '{_CLAIM_PATTERN}'), false) AS has_claim
    FROM report_rows)
"""

FLATTEN_CLAIM_REPORT = f"""
WITH {REPORT_CTES}
SELECT source_file, rownumber, heading AS insurancedetails, patientdetails, patientdob, policynumber, claimage,
       ispatientpatternmatch, claimdetails, firstname, lastname, ssn, patientid, otherdetails,
       cpt, mods, dos, reportingcode, cptrownumber, dosrangerownumber, dosrange, renderingprovider, location
FROM headers LEFT JOIN (
    SELECT source_file, rownumber, cpt, mods, dos, reportingcode, row_idx AS cptrownumber,
           dosrangerownumber, dosrange, renderingprovider, location
    FROM lines JOIN claims USING (source_file, rownumber)) USING (source_file, rownumber)
"""

CLAIM_HEADERS = (
    f"WITH {REPORT_CTES} SELECT * EXCLUDE (report_date, next_rownumber) FROM headers"
)

SERVICE_LINES = f"WITH {REPORT_CTES} SELECT * EXCLUDE (rownumber) FROM lines"

RANGE_ROWS = f"WITH {REPORT_CTES} SELECT * EXCLUDE (rownumber) FROM ranges"

CLAIM_REGISTER = f"""
WITH {REPORT_CTES}
SELECT source_file, rownumber, next_rownumber, claim_id, heading, age_days,
       (SELECT count(*) FROM lines WHERE source_file = h.source_file AND rownumber = h.rownumber) AS service_lines,
       (SELECT count(*) FROM ranges WHERE source_file = h.source_file AND rownumber = h.rownumber) AS range_rows
FROM headers h
"""

AUDIT_REPORT_COUNTS = f"""
WITH {_MATCH_FLAGS_CTE}
SELECT source_file, count(*) FILTER (has_patient) AS patient_rows, count(*) FILTER (has_claim) AS claim_rows,
       patient_rows = claim_rows AS counts_match
FROM mentions GROUP BY source_file
"""

AUDIT_REPORT_MISMATCHES = f"""
WITH {_MATCH_FLAGS_CTE}
SELECT source_file, row_idx + 1 AS rownumber, CASE WHEN has_patient THEN 'claim' ELSE 'patient' END AS missing
FROM mentions WHERE has_patient <> has_claim
"""

UNATTACHED_REPORT_ROWS = f"""
WITH {REPORT_CTES}
SELECT source_file, row_idx, 'line' AS row_kind, 'before_first_claim' AS reason, dos AS cell_text
FROM lines WHERE rownumber IS NULL
UNION ALL
SELECT source_file, row_idx, 'range',
       CASE WHEN rownumber IS NULL THEN 'before_first_claim'
            WHEN NOT EXISTS (FROM lines WHERE source_file = r.source_file AND rownumber = r.rownumber)
                THEN 'claim_without_lines'
            WHEN row_idx <> dosrangerownumber THEN 'later_range' END AS reason,
       r.dosrange
FROM ranges r LEFT JOIN claims USING (source_file, rownumber) WHERE reason IS NOT NULL
"""


def _parse_date(expr: str) -> str:
    return rf"try_cast(regexp_replace({expr}, '(..)/(..)/(..)', '20\3-\1-\2') AS DATE)"


SERVICE_DATE_FAULTS = f"""
WITH {REPORT_CTES},
dated AS (
    SELECT *, {_parse_date("dos")} AS day, regexp_extract_all(dosrange, '{_DATE_PATTERN}') AS ends,
           {_parse_date("ends[1]")} AS first_day, {_parse_date("ends[2]")} AS last_day
    FROM lines JOIN claims USING (source_file, rownumber))
SELECT source_file, row_idx, claim_id, dos, dosrange,
       CASE WHEN day IS NULL THEN 'bad_date'
            WHEN dosrange IS NULL THEN 'no_range'
            WHEN first_day IS NULL OR last_day IS NULL OR first_day > last_day THEN 'bad_range'
            WHEN day < first_day OR day > last_day THEN 'outside_range' END AS fault
FROM dated WHERE fault IS NOT NULL
"""

RESENT_REPORTS = """
WITH files AS (
    SELECT source_file, list((row_idx, cells) ORDER BY row_idx) AS content FROM report_rows
    WHERE array_to_string(cells, '') <> '' GROUP BY source_file)
SELECT source_file,
       first_value(source_file) OVER (PARTITION BY content ORDER BY length(source_file), source_file) AS original_file,
       len(content) AS filled_rows
FROM files QUALIFY source_file <> original_file
"""

CLAIM_AGING_BY_INSURER = f"""
WITH {REPORT_CTES},
counted AS (
    SELECT report_date, age_days,
           (SELECT min(insurance_id) FROM insurers
            WHERE lower({trim("insurer_name")}) = lower({trim_to_null("heading")})) AS insurance_id
    FROM headers WHERE report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_date, claim_id ORDER BY source_file, rownumber) = 1)
SELECT report_date, insurance_id,
       CASE WHEN age_days > 120 THEN 'over 120' WHEN age_days > 90 THEN '91-120' WHEN age_days > 60 THEN '61-90'
            WHEN age_days > 30 THEN '31-60' WHEN age_days >= 0 THEN '0-30' ELSE 'unknown' END AS age_band,
       count(*) AS claims
FROM counted GROUP BY ALL
"""

CLAIM_TURNOVER = f"""
WITH {REPORT_CTES},
files AS (SELECT DISTINCT source_file, report_date FROM grid WHERE report_date IS NOT NULL),
sets AS (
    SELECT regexp_replace(source_file, '_[^_]*$', '') AS office, report_date, list_distinct(list(claim_id)) AS ids
    FROM files LEFT JOIN headers USING (source_file, report_date) GROUP BY ALL),
paired AS (
    SELECT *, lag(report_date) OVER earlier AS previous_date, coalesce(lag(ids) OVER earlier, []) AS previous_ids
    FROM sets WINDOW earlier AS (PARTITION BY office ORDER BY report_date)),
compared AS (SELECT *, len(list_intersect(ids, previous_ids)) AS carried FROM paired)
SELECT office, report_date, previous_date, len(ids) AS open_claims, len(ids) - carried AS new_claims,
       carried AS carried_claims, len(previous_ids) - carried AS closed_claims
FROM compared
"""

TOP_PROCEDURES_PER_PROVIDER = f"""
WITH {REPORT_CTES},
counted AS (
    SELECT {trim_to_null("renderingprovider")} AS provider, {trim_to_null("cpt")} AS code, count(DISTINCT claim_id) AS claims
    FROM lines JOIN claims USING (source_file, rownumber) GROUP BY ALL)
SELECT provider, row_number() OVER (PARTITION BY provider ORDER BY claims DESC, code)::INTEGER AS rank_no,
       code AS cpt, claims
FROM counted WHERE provider IS NOT NULL AND code IS NOT NULL QUALIFY rank_no <= 5
"""

DUPLICATE_BILLED_SERVICES = f"""
WITH {REPORT_CTES}
SELECT {trim("patientid")} AS patientid, dos, {trim("cpt")} AS cpt, {trim("mods")} AS mods,
       count(DISTINCT claim_id) AS claims, min(claim_id) AS first_claim_id, max(claim_id) AS last_claim_id
FROM lines JOIN headers USING (source_file, rownumber)
WHERE ispatientpatternmatch AND {trim("cpt")} <> ''
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT claim_id) > 1
"""

CLAIM_COVERAGE_CHECK = f"""
WITH {REPORT_CTES}
SELECT source_file, rownumber, claim_id, count(map_id) AS policies,
       CASE WHEN any_value({trim_to_null("policynumber")}) IS NULL THEN 'no_number'
            WHEN count(map_id) = 0 THEN 'unknown_policy'
            WHEN bool_or(lower({trim_to_null("insurer_name")}) = lower({trim("heading")})) THEN 'confirmed'
            ELSE 'insurer_differs' END AS coverage
FROM headers
LEFT JOIN patient_insurance ON lower({trim_to_null("policy_no")}) = lower({trim("policynumber")})
LEFT JOIN insurers USING (insurance_id)
GROUP BY source_file, rownumber, claim_id
"""

UPSERT_CURRENT_CLAIMS = f"""
WITH {REPORT_CTES}
SELECT claim_id, min(report_date) OVER (PARTITION BY claim_id) AS first_reported, report_date AS last_reported,
       source_file, rownumber, heading, policynumber, age_days
FROM headers WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY report_date DESC, source_file DESC, rownumber DESC) = 1
"""
