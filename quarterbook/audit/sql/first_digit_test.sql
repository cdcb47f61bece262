WITH counted AS (
    SELECT agencynbr, leading_digit::INTEGER AS leading_digit,
           count(*) FILTER (abs(amount)::VARCHAR LIKE leading_digit || '%') AS row_count,
           row_count / count(*) AS observed_share, log10(1 + 1 / leading_digit) AS expected_share
    FROM (SELECT agencynbr, amount, unnest(range(1, 10)) AS leading_digit
          FROM postings WHERE ledger = 'ACTUALS' AND abs(amount) >= 10)
    GROUP BY agencynbr, leading_digit
)
SELECT *, avg(abs(observed_share - expected_share)) OVER (PARTITION BY agencynbr) AS mean_deviation
FROM counted
