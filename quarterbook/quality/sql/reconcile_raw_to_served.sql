SELECT source_file, count(*) AS raw_rows,
       count(*) FILTER (year BETWEEN 2020 AND 2050) AS served_rows,
       count(*) FILTER (year IS NULL) AS null_year_rows,
       raw_rows - served_rows - null_year_rows AS out_of_range_rows,
       count(*) FILTER (amount IS NULL) AS no_amount_rows,
       coalesce(sum(amount), 0) AS raw_amount,
       coalesce(sum(amount) FILTER (year BETWEEN 2020 AND 2050), 0) AS served_amount,
       raw_amount - served_amount AS hidden_amount
FROM postings
GROUP BY source_file
