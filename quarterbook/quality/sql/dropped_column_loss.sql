SELECT source_file, column_name,
       count(*) FILTER (NOT is_missing) AS lost_values,
       count(DISTINCT value) FILTER (NOT is_missing) AS distinct_count,
       min(value) FILTER (NOT is_missing) AS example,
       count(*) AS file_rows
FROM cells JOIN ledger_columns USING (column_name)
WHERE on_fixed_list
GROUP BY ALL
HAVING lost_values > 0
