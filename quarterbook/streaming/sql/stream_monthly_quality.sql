SELECT date_trunc('month', retrieved_at)::DATE AS month_start,
       count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       count(*) FILTER (year IS NULL OR year NOT BETWEEN 2020 AND 2050) AS bad_year_rows,
       count(*) FILTER (period IS NULL) AS bad_period_rows,
       count(*) FILTER (amount IS NULL) AS no_amount_rows
FROM (SELECT DISTINCT * FROM postings)
GROUP BY ALL
