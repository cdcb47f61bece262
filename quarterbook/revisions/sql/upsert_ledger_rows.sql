WITH keyed AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (source_file, retrieved_at, line_no, is_revision))) AS content,
           row_number() OVER (PARTITION BY rowid ORDER BY retrieved_at DESC, source_file DESC,
                                                          line_no DESC, is_revision DESC) AS age
    FROM loaded WHERE regexp_matches(rowid, '[^\t-\r\x85\pZ]')
),
starting AS (
    SELECT rowid, first(content ORDER BY age) AS content FROM keyed WHERE NOT is_revision GROUP BY 1
)
SELECT k.* EXCLUDE (is_revision, content, age),
       CASE WHEN s.rowid IS NULL THEN 'inserted'
            WHEN s.content IS DISTINCT FROM k.content THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM keyed k LEFT JOIN starting s ON k.rowid = s.rowid
WHERE age = 1
