WITH missing AS (
    SELECT column_name, count(*) FILTER (is_missing) AS n, bool_and(is_missing) AS is_empty
    FROM ledger_columns LEFT JOIN cells USING (column_name)
    GROUP BY 1
),
conflicts AS (
    SELECT code_column FROM described
    GROUP BY code_column, code HAVING count(DISTINCT description) > 1
),
codes AS (
    SELECT column_name, if(is_missing, NULL, value) AS code, count(*) AS n
    FROM cells WHERE column_name IN ('class_fld', 'deptid', 'account')
    GROUP BY ALL
)
SELECT 'missing' AS check_name, column_name, NULL::VARCHAR AS example, n FROM missing
UNION ALL
SELECT 'empty_column', column_name, NULL, n FROM missing WHERE is_empty
UNION ALL
SELECT 'conflict', name, NULL, (SELECT count(*) FROM conflicts WHERE code_column = name)
FROM unnest(['agencynbr', 'fund_code', 'class_fld', 'deptid', 'account',
             'operating_unit', 'activity']) AS audited(name)
UNION ALL
SELECT 'non_integer', column_name, code, n FROM codes
WHERE code IS NULL OR NOT regexp_full_match(code, '[\t-\r ]*[+-]?[0-9]+(_[0-9]+)*[\t-\r ]*')
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY code NULLS FIRST) <= 5
