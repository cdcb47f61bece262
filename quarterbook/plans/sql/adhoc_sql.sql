SELECT fiscal_year, agencynbr, program_code, count(*) AS row_count,
       coalesce(sum(try_cast(posted_total_amt::VARCHAR AS DECIMAL(17, 2))), 0) AS total_amount
FROM silver_ledger
WHERE fiscal_year BETWEEN 2020 AND 2050 AND ledger = 'ACTUALS'
GROUP BY ALL
