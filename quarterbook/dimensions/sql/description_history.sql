WITH monthly AS (
    SELECT code_column, code, year * 100 + period AS month, description
    FROM described
    WHERE code_column NOT IN ('operating_unit', 'activity')
      AND year BETWEEN 2020 AND 2050 AND period BETWEEN 1 AND 12
      AND regexp_matches(code, '[^\t-\r\x85\pZ]') AND regexp_matches(description, '[^\t-\r\x85\pZ]')
    GROUP BY code_column, code, month, description
    QUALIFY row_number() OVER (PARTITION BY code_column, code, month
                               ORDER BY count(*) DESC, description) = 1
),
changes AS (
    SELECT * FROM monthly
    QUALIFY description IS DISTINCT FROM
            lag(description) OVER (PARTITION BY code_column, code ORDER BY month)
)
SELECT code_column, code, (row_number() OVER w)::INTEGER AS version_no, description,
       month AS valid_from, lead(month) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY code_column, code ORDER BY month)
