"""DuckDB reference SQL for the feed queries."""

from claimloom.plans.duckdb_sql import trim_to_null, trim

# CTEs for `spec`, `fields` (one row per record and field) and `eligibility` (that feed's accepted records).
FEED_RELATIONS = rf"""
spec AS (
    SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY row_idx) AS field_no, cells[1] AS columnname,
           cells[2] AS datatype, cells[3] IS NOT DISTINCT FROM 'False' AS required, cells[4] AS tablecolumn
    FROM load_sheets WHERE sheet = 'file1'),
records AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1) AS raw
    FROM feed_lines JOIN (SELECT feed, count(*) AS width FROM spec GROUP BY feed) USING (feed)
    WHERE line_no > 1 AND {trim("line_text")} <> ''),
fields AS (
    SELECT feed, source_file, line_no, field_no, width, columnname, datatype, required,
           nullif(CASE WHEN raw[field_no] LIKE '"%"' THEN replace(raw[field_no][2:-2], '\"', '"')
                       ELSE raw[field_no] END, '') AS field_text,
           CASE WHEN datatype = 'IntegerType'
                THEN try_cast(regexp_extract(field_text, '^[+-]?[0-9]+$') AS INTEGER)::VARCHAR
                ELSE field_text END AS value
    FROM (SELECT *, unnest(generate_series(1, greatest(width, len(raw)))) AS field_no FROM records)
    LEFT JOIN spec USING (feed, field_no)),
judged AS (
    SELECT feed, source_file, line_no, list(value ORDER BY field_no) AS v,
           count(*) FILTER (required AND value IS NULL) = 0 AS accepted
    FROM fields GROUP BY ALL),
eligibility AS (
    SELECT v[1] AS policy_no, v[2] AS account, try_cast(v[3] AS INTEGER) AS insurance_id, v[4] AS group_no,
           try_cast(v[6] AS INTEGER) AS ordinal, try_cast(v[7] AS INTEGER) AS copay_cents, v[8] AS member_name,
           source_file, line_no
    FROM judged WHERE feed = 'eligibility' AND accepted)
"""

CSV_FEED_FAULTS = f"""
WITH {FEED_RELATIONS}
SELECT source_file, line_no, field_no::INTEGER AS field_no, columnname,
       CASE WHEN field_no > width THEN 'extra_field'
            WHEN required AND field_text IS NULL THEN 'missing_required'
            WHEN field_text IS NOT NULL AND value IS NULL THEN 'bad_integer' END AS fault,
       field_text
FROM fields WHERE fault IS NOT NULL
"""

LOAD_ALL_FEEDS = f"""
WITH RECURSIVE {FEED_RELATIONS},
kept AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY field_no) AS step
    FROM spec WHERE tablecolumn IS DISTINCT FROM 'notapplicable'),
renaming(feed, step, names) AS (
    SELECT feed, 0::BIGINT, list(columnname ORDER BY field_no) FROM kept GROUP BY feed
    UNION ALL
    SELECT k.feed, k.step,
           [if(n = columnname AND {trim("tablecolumn")} <> '', tablecolumn, n) FOR n IN names]
    FROM renaming r JOIN kept k ON k.feed = r.feed AND k.step = r.step + 1),
targets AS (SELECT feed, arg_max(names, step) AS names FROM renaming GROUP BY feed),
parameters AS (
    SELECT feed, list(cells[1]) AS given, first(cells[2] ORDER BY row_idx) FILTER (cells[1] = 'tablename') AS tablename
    FROM load_sheets WHERE sheet = 'server' GROUP BY feed),
types AS (
    SELECT feed, bool_and(coalesce(datatype IN ('StringType', 'IntegerType'), false)) AS known FROM spec GROUP BY feed),
outcomes AS (
    SELECT *, CASE
        WHEN list_has_all(given, ['server', 'user', 'password', 'databasename', 'tablename', 'port']) IS NOT TRUE
            THEN 'missing_parameter'
        WHEN known IS NOT TRUE THEN 'bad_spec'
        WHEN list_unique(names) < len(names) THEN 'name_clash' ELSE 'loaded' END AS outcome
    FROM (SELECT feed FROM feed_lines UNION SELECT feed FROM load_sheets)
    LEFT JOIN parameters USING (feed) LEFT JOIN types USING (feed) LEFT JOIN targets USING (feed)),
loads AS (
    SELECT feed, tablename, array_to_string(names, ',') AS target_columns,
           count(*) FILTER (accepted) AS loaded_rows, count(*) FILTER (NOT accepted) AS rejected_rows
    FROM outcomes LEFT JOIN judged USING (feed) WHERE outcome = 'loaded' GROUP BY ALL)
SELECT feed, outcome, loads.* EXCLUDE (feed) FROM outcomes LEFT JOIN loads USING (feed)
"""

ADD_MISSING_POLICIES = f"""
WITH {FEED_RELATIONS},
existing AS (SELECT DISTINCT upper({trim_to_null("policy_no")}) AS policy_no FROM patient_insurance),
added AS (SELECT upper({trim_to_null("policy_no")}) AS policy_no FROM eligibility EXCEPT FROM existing)
FROM (SELECT *, 'existing' AS origin FROM existing UNION ALL SELECT *, 'added' FROM added) WHERE policy_no IS NOT NULL
"""

UPSERT_POLICY_FEED = f"""
WITH {FEED_RELATIONS}
SELECT * FROM eligibility
QUALIFY row_number() OVER (PARTITION BY insurance_id, policy_no ORDER BY source_file DESC, line_no DESC) = 1
"""
