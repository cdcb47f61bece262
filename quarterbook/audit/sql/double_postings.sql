SELECT year AS fiscal_year, period AS accounting_period, agencynbr, fund_code, deptid, account,
       amount, count(DISTINCT rowid) AS posting_count, min(rowid) AS first_rowid,
       (amount * (posting_count - 1))::DECIMAL(38, 2) AS excess_amount
FROM spending
WHERE amount > 0 AND regexp_matches(rowid, '[^\t-\r\x85\pZ]')
GROUP BY year, period, agencynbr, fund_code, deptid, account, amount
HAVING posting_count > 1
