WITH files AS (
    SELECT source_file, column_name, count(*) AS file_rows, count(*) FILTER (is_missing) AS gaps,
           sum(file_rows) OVER (PARTITION BY column_name) - file_rows AS other_rows,
           sum(gaps) OVER (PARTITION BY column_name) - gaps AS other_gaps
    FROM cells GROUP BY source_file, column_name
)
SELECT source_file, column_name, file_rows,
       gaps / file_rows AS file_rate, other_gaps / other_rows AS other_rate
FROM files
WHERE 5 * abs(gaps * other_rows - other_gaps * file_rows) > file_rows * other_rows
