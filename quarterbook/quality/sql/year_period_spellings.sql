SELECT 'fiscal_year' AS column_name, fiscal_year AS written, count(*) AS row_count, year AS cleaned
FROM postings GROUP BY ALL
UNION ALL
SELECT 'accounting_period', accounting_period, count(*), period FROM postings GROUP BY ALL
