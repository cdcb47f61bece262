SELECT year AS fiscal_year, regexp_extract(source_file, 'QTR([0-9])', 1) AS extracted_quarter,
       agencynbr, count(*) AS row_count, coalesce(sum(amount), 0) AS total_amount
FROM served
GROUP BY ALL
