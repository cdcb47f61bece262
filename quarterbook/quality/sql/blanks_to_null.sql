SELECT source_file, retrieved_at, line_no,
       CASE WHEN regexp_matches(COLUMNS(* EXCLUDE (source_file, retrieved_at, line_no))::VARCHAR,
                                '[^\t-\r\x85\pZ]')
            THEN COLUMNS(* EXCLUDE (source_file, retrieved_at, line_no)) END
FROM ledger_raw
