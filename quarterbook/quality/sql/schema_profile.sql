SELECT column_name, column_no,
       if(column_name = 'posted_total_amt', 'double', 'string') AS data_type,
       count(line_no) AS row_count,
       count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (is_missing AND NOT is_null) AS blank_count,
       count(*) FILTER (NOT is_missing) AS filled_count,
       (row_number() OVER (ORDER BY count(*) FILTER (is_missing) DESC, column_name))::INTEGER
           AS missing_rank
FROM ledger_columns LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_no
