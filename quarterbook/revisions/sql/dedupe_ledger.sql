SELECT * EXCLUDE (content, own_line), count(*) OVER (PARTITION BY content, own_line) AS copies
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (source_file, retrieved_at, line_no))) AS content,
             if(regexp_matches(rowid, '[^\t-\r\x85\pZ]'), NULL, (source_file, line_no)) AS own_line
      FROM ledger_raw)
QUALIFY row_number() OVER (PARTITION BY content, own_line
                           ORDER BY retrieved_at, source_file, line_no) = 1
