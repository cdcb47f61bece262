WITH names AS (
    SELECT unnest(['agencynbr', 'fund_code', 'class_fld', 'deptid', 'account',
                   'operating_unit', 'program_code', 'project_id']) AS name,
           unnest(range(1, 9)) AS place
),
directions AS (
    SELECT a.name AS from_column, b.name AS to_column, a.place AS from_place, b.place AS to_place
    FROM names a JOIN names b ON a.name != b.name
),
seen AS (
    SELECT from_place, to_place, codes[from_place] AS from_value, codes[to_place] AS to_value,
           count(*) AS n
    FROM (SELECT *, unnest(range(1, 9)) AS to_place
          FROM (SELECT [agencynbr, fund_code, class_fld, deptid, account,
                        operating_unit, program_code, project_id] AS codes,
                       unnest(range(1, 9)) AS from_place
                FROM ledger_raw))
    GROUP BY ALL
),
per_value AS (
    SELECT from_place, to_place, sum(n) AS total, max(n) AS commonest, count(*) AS targets
    FROM seen
    WHERE regexp_matches(from_value, '[^\t-\r\x85\pZ]')
      AND regexp_matches(to_value, '[^\t-\r\x85\pZ]')
    GROUP BY from_place, to_place, from_value
)
SELECT from_column, to_column,
       coalesce(sum(total), 0)::BIGINT AS row_count,
       count(total) AS value_count,
       count(*) FILTER (targets > 1) AS conflicting_values,
       coalesce(sum(total - commonest), 0)::BIGINT AS violating_rows,
       1 - violating_rows / nullif(row_count, 0) AS strength
FROM directions LEFT JOIN per_value USING (from_place, to_place)
GROUP BY from_column, to_column
