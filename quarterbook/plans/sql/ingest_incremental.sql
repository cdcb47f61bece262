SELECT c.resource_id, c.resource_name AS file_name, change_status,
       CASE WHEN change_status = 'unchanged' THEN 'skipped'
            WHEN sha256 IS NULL THEN 'failed'
            ELSE 'landed' END AS outcome,
       size_bytes, sha256
FROM classified c
LEFT JOIN fetchable f ON c.resource_id = f.resource_id AND change_status != 'unchanged'
