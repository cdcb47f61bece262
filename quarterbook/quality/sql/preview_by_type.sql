WITH taken AS (
    SELECT source_file, line_no, (row_number() OVER (ORDER BY source_file, line_no))::INT AS row_no
    FROM (SELECT DISTINCT source_file, line_no FROM ledger_raw)
    QUALIFY row_no <= 2
)
SELECT DISTINCT row_no, column_name,
       if(column_name = 'posted_total_amt', 'numeric', 'text') AS type_group,
       if(type_group = 'text', value, NULL) AS text_value,
       if(type_group = 'numeric', value, NULL)::DOUBLE AS number_value
FROM cells JOIN taken USING (source_file, line_no)
