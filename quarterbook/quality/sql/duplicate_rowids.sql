SELECT rowid, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       count(DISTINCT content) AS version_count, min(source_file) AS first_file
FROM (SELECT rowid, source_file,
             row(*COLUMNS(* EXCLUDE (source_file, retrieved_at, line_no))) AS content
      FROM ledger_raw)
WHERE regexp_matches(rowid, '[^\t-\r\x85\pZ]')
GROUP BY rowid
HAVING row_count > 1
