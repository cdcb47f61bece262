SELECT * FROM silver_ledger WHERE fiscal_year IN (2020, 2021)
