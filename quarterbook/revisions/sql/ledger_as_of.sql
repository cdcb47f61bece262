WITH known AS (
    SELECT *
    FROM (SELECT *, make_date(unnest(range(2022, 2027)), 7, 1) AS as_of_date FROM delivered)
    WHERE retrieved_at < as_of_date
    QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY as_of_date, source_file)
)
SELECT as_of_date, year AS fiscal_year, count(DISTINCT source_file) AS file_count,
       count(*) AS row_count, coalesce(sum(amount), 0) AS total_amount
FROM known
WHERE year BETWEEN 2020 AND 2050
GROUP BY ALL
