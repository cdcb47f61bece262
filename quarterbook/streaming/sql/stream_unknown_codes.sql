SELECT code_column, code, count(*) AS row_count,
       min(retrieved_at) AS first_seen, max(retrieved_at) AS last_seen,
       first(source_file ORDER BY retrieved_at, source_file) AS first_file
FROM (UNPIVOT (SELECT DISTINCT * FROM ledger_revisions)
      ON agencynbr, fund_code, class_fld, deptid, account INTO NAME code_column VALUE code)
ANTI JOIN (UNPIVOT silver_ledger
           ON agencynbr, fund_code, class_fld, deptid, account INTO NAME code_column VALUE code)
    USING (code_column, code)
WHERE regexp_matches(code, '[^\t-\r\x85\pZ]')
GROUP BY ALL
