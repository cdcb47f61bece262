WITH debits AS (
    SELECT DISTINCT source_file, line_no, account, amount
    FROM postings WHERE ledger = 'ACTUALS' AND amount > 0
),
quartiles AS (
    SELECT account, list(amount ORDER BY amount)[(count(*) + 3) // 4] AS lower_quartile,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM debits GROUP BY account HAVING count(*) >= 20
)
SELECT * FROM debits JOIN quartiles USING (account)
WHERE amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
