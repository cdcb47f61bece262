SELECT file_name, sha256(body) AS sha256, octet_length(body) AS size_bytes,
       count(*) OVER (PARTITION BY body) AS copies,
       first(file_name) OVER (PARTITION BY body ORDER BY modified_at DESC, file_name DESC)
           AS kept_file,
       file_name != kept_file AS redundant
FROM raw_files
WHERE octet_length(body) > 0 AND file_name[1] NOT IN ('_', '.')
QUALIFY copies > 1
