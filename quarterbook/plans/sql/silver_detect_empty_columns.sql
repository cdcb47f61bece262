WITH verdicts AS (
    SELECT *, column_name != 'fiscal_year' AND column_name IN (
               SELECT column_name FROM cells GROUP BY 1 HAVING bool_and(is_missing)
           ) AS dropped
    FROM ledger_columns
)
SELECT column_name, dropped, on_fixed_list,
       if(dropped, row_number() OVER (PARTITION BY dropped ORDER BY column_no), NULL)::INTEGER
           AS manifest_line
FROM verdicts
