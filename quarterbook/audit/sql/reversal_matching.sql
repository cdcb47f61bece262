WITH numbered AS (
    SELECT source_file, line_no, year, amount,
           dense_rank() OVER (ORDER BY year, ledger, agencynbr, fund_code, deptid, account,
                                       abs(amount)) AS entry,
           row_number() OVER (PARTITION BY year, ledger, agencynbr, fund_code, deptid, account,
                                           amount
                              ORDER BY period NULLS LAST, source_file, line_no) AS turn
    FROM (SELECT DISTINCT * FROM served WHERE amount != 0)
)
SELECT d.source_file AS debit_file, d.line_no AS debit_line,
       c.source_file AS credit_file, c.line_no AS credit_line, d.year AS fiscal_year, d.amount
FROM numbered d JOIN numbered c USING (entry, turn)
WHERE d.amount > 0 AND c.amount < 0
