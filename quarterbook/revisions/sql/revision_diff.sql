WITH steps AS (
    SELECT *, lag(retrieved_at) OVER (PARTITION BY source_file ORDER BY retrieved_at) AS previous_at
    FROM (SELECT DISTINCT source_file, retrieved_at FROM delivered)
    QUALIFY previous_at IS NOT NULL
),
keyed AS (
    SELECT source_file, retrieved_at, rowid, posted_total_amt,
           list_value(UNPACK(COLUMNS(* EXCLUDE (source_file, retrieved_at, line_no, is_revision,
                                                year, period, amount))::VARCHAR)) AS content
    FROM delivered
    WHERE regexp_matches(rowid, '[^\t-\r\x85\pZ]')
    QUALIFY row_number() OVER (PARTITION BY source_file, retrieved_at, rowid ORDER BY line_no) = 1
),
earlier AS (
    SELECT k.* REPLACE (s.retrieved_at AS retrieved_at)
    FROM keyed k JOIN steps s ON k.source_file = s.source_file AND k.retrieved_at = s.previous_at
),
later AS (SELECT * FROM keyed SEMI JOIN steps USING (source_file, retrieved_at))
SELECT source_file, retrieved_at, rowid,
       CASE WHEN a.content IS NULL THEN 'added'
            WHEN b.content IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       (SELECT string_agg(column_name, ',' ORDER BY column_no) FROM ledger_columns
        WHERE a.content IS NOT NULL AND b.content IS NOT NULL
          AND a.content[column_no] IS DISTINCT FROM b.content[column_no]) AS changed_columns,
       a.posted_total_amt AS old_amount, b.posted_total_amt AS new_amount
FROM earlier a FULL JOIN later b USING (source_file, retrieved_at, rowid)
WHERE a.content IS DISTINCT FROM b.content
