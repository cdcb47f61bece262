-- Terms that the statements in the packages' sql folders may use.
WITH loaded AS NOT MATERIALIZED (
    SELECT *, false AS is_revision FROM ledger_raw
    UNION ALL
    SELECT *, true FROM ledger_revisions
),
cleaned AS NOT MATERIALIZED (
    SELECT *,
           try_cast(regexp_extract(regexp_replace(fiscal_year, '\.0+$', ''),
                                   '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS year,
           try_cast(regexp_extract(regexp_replace(accounting_period, '\.0+$', ''),
                                   '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS period,
           CASE WHEN isfinite(posted_total_amt) AND abs(posted_total_amt) < 1e15
                THEN posted_total_amt::VARCHAR::DECIMAL(18, 2) END AS amount
    FROM loaded
),
postings AS NOT MATERIALIZED (SELECT * FROM cleaned WHERE NOT is_revision),
served AS NOT MATERIALIZED (SELECT * FROM postings WHERE year BETWEEN 2020 AND 2050),
spending AS NOT MATERIALIZED (SELECT * FROM served WHERE ledger = 'ACTUALS'),
delivered AS (
    SELECT DISTINCT * FROM cleaned
    QUALIFY is_revision = max(is_revision) OVER (PARTITION BY source_file, retrieved_at)
),
latest_delivered AS (
    SELECT * FROM delivered
    QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY source_file)
),
described AS (
    SELECT unnest(['agencynbr', 'fund_code', 'class_fld', 'deptid', 'account',
                   'operating_unit', 'activity']) AS code_column,
           unnest([agencynbr, fund_code, class_fld, deptid, account,
                   operating_unit, activity]) AS code,
           unnest([agencyname, funddescr, classdescr, deptdescr, acctdescr,
                   operunitdescr, actvdescr]) AS description,
           retrieved_at, year, period, amount
    FROM postings
),
cells AS (
    SELECT source_file, line_no, column_name, value,
           value IS NULL OR (column_name = 'posted_total_amt' AND value LIKE '%nan') AS is_null,
           is_null OR NOT regexp_matches(value, '[^\t-\r\x85\pZ]') AS is_missing
    FROM (SELECT * REPLACE (posted_total_amt::VARCHAR AS posted_total_amt) FROM ledger_raw)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (source_file, retrieved_at, line_no)))
    )
),
ledger_columns AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS column_no,
           column_name IN ('pgmdescr', 'operunitdescr', 'rsubcatdescr', 'rsubcat', 'rcatdescr',
                           'rcat', 'resdescr', 'restype', 'actvdescr', 'cf1descr', 'cf2descr',
                           'projdescr', 'productdescr') AS on_fixed_list
    FROM (DESCRIBE SELECT * EXCLUDE (source_file, retrieved_at, line_no) FROM ledger_raw)
),
responses AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
                   THEN json_extract(body, '$.result.resources') END AS resources,
           coalesce(json_type(resources) = 'ARRAY', false) AS is_usable
    FROM (SELECT *, true AS is_current FROM catalog_responses
          UNION
          SELECT *, false FROM catalog_history)
),
entries AS (
    SELECT is_current, dataset_id, fetched_at, entry_no::INTEGER AS entry_no,
           json_extract_string(entry, '$.resource_id') AS resource_id,
           json_extract_string(entry, '$.name') AS resource_name,
           json_extract_string(entry, '$.url') AS url,
           json_extract_string(entry, '$.last_modified') AS last_modified
    FROM (SELECT *, unnest(json_extract(resources, '$[*]')) AS entry,
                 unnest(range(json_array_length(resources)::BIGINT)) AS entry_no
          FROM responses WHERE is_usable)
),
csv_entries AS (SELECT * FROM entries WHERE resource_id IS NOT NULL AND url ILIKE '%.csv'),
listed AS (
    SELECT * FROM csv_entries WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY dataset_id DESC, entry_no DESC) = 1
),
classified AS (
    SELECT l.*,
           CASE WHEN s.resource_id IS NULL THEN 'new'
                WHEN l.last_modified IS NOT DISTINCT FROM s.last_modified THEN 'unchanged'
                ELSE 'updated' END AS change_status
    FROM listed l LEFT JOIN ingest_state s ON l.resource_id = s.resource_id
),
fetchable AS (
    SELECT l.*, octet_length(p.body) AS size_bytes, sha256(p.body) AS sha256
    FROM listed l JOIN portal_files p ON l.url = p.url
    WHERE p.http_status = 200 AND p.body IS NOT NULL
      AND resource_name NOT IN ('', '.', '..') AND NOT contains(resource_name, '/')
)
