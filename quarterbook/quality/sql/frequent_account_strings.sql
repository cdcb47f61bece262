SELECT agencynbr, fund_code, account, count(*) AS row_estimate,
       (SELECT count(*) FROM ledger_raw) AS total_rows
FROM ledger_raw
GROUP BY agencynbr, fund_code, account
HAVING row_estimate * 5000 >= (SELECT count(*) FROM ledger_raw)
