SELECT *, coalesce(regexp_full_match(code, '[\t-\r ]*[+-]?[0-9]+(_[0-9]+)*[\t-\r ]*'), false)
           AS is_integer
FROM (
    SELECT column_name, if(is_missing, NULL, value) AS code, count(*) AS row_count
    FROM cells WHERE column_name IN ('class_fld', 'deptid', 'account')
    GROUP BY ALL
)
