WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS size
    FROM (SELECT DISTINCT source_file, rowid FROM ledger_raw)
    WHERE regexp_matches(rowid, '[^\t-\r\x85\pZ]')
)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_rowids,
       shared_rowids / least(a.size, b.size) AS containment,
       shared_rowids / (a.size + b.size - shared_rowids) AS jaccard
FROM members a JOIN members b ON a.rowid = b.rowid AND a.source_file < b.source_file
GROUP BY file_a, file_b, a.size, b.size
HAVING shared_rowids * 10 >= least(a.size, b.size)
