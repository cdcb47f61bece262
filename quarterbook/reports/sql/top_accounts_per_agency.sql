WITH accounts AS (
    SELECT year AS fiscal_year, agencynbr, account, sum(amount) AS total_amount
    FROM spending GROUP BY ALL HAVING total_amount > 0
)
SELECT fiscal_year, agencynbr, (row_number() OVER ranked)::INTEGER AS spend_rank,
       account, total_amount,
       total_amount::DOUBLE / (sum(total_amount) OVER whole)::DOUBLE AS spend_share,
       (sum(total_amount) OVER ranked)::DOUBLE / (sum(total_amount) OVER whole)::DOUBLE
           AS cumulative_share
FROM accounts
WINDOW whole AS (PARTITION BY fiscal_year, agencynbr),
       ranked AS (PARTITION BY fiscal_year, agencynbr
                  ORDER BY total_amount DESC, account NULLS LAST)
QUALIFY spend_rank <= 10
