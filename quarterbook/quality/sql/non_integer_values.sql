SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY code NULLS FIRST))::INTEGER
           AS example_no,
       code, row_count
FROM (
    SELECT column_name, if(is_missing, NULL, value) AS code, count(*) AS row_count
    FROM cells WHERE column_name IN ('class_fld', 'deptid', 'account')
    GROUP BY ALL
)
WHERE code IS NULL OR NOT regexp_full_match(code, '[\t-\r ]*[+-]?[0-9]+(_[0-9]+)*[\t-\r ]*')
QUALIFY example_no <= 5
