WITH dated AS (
    SELECT source_file, year, (period + 2) // 3 AS fiscal_quarter, amount,
           nullif(regexp_extract(source_file, '(?i)FY[0-9]{2}_QTR[1-4]'), '') AS label
    FROM served WHERE period BETWEEN 1 AND 12
)
SELECT source_file, year AS fiscal_year, fiscal_quarter,
       (2000 + label[3:4]::INTEGER - year) * 4 + label[9]::INTEGER - fiscal_quarter AS lag_quarters,
       count(*) AS row_count, coalesce(sum(amount), 0) AS total_amount
FROM dated
WHERE lag_quarters != 0
GROUP BY ALL
