WITH running AS (
    SELECT *, (abs(amount)::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
           sum(cents) OVER (PARTITION BY year ORDER BY source_file, line_no) AS so_far,
           sum(cents) OVER (PARTITION BY year) AS whole
    FROM (SELECT DISTINCT source_file, line_no, year, amount FROM spending WHERE amount != 0)
)
SELECT source_file, line_no, year AS fiscal_year, amount,
       (200 * so_far // whole - 200 * (so_far - cents) // whole)::INTEGER AS hits
FROM running
WHERE hits > 0
