SELECT 'unlisted' AS finding, resource_id AS subject, resource_name AS file_name
FROM ingest_state ANTI JOIN listed USING (resource_id)
UNION ALL
SELECT 'file_missing', resource_id, resource_name
FROM ingest_state ANTI JOIN raw_files ON resource_name = file_name
UNION ALL
SELECT 'shared_name', resource_id, resource_name
FROM ingest_state QUALIFY count(resource_name) OVER (PARTITION BY resource_name) > 1
UNION ALL
SELECT 'stale_item', resource_id, s.resource_name
FROM ingest_state s JOIN listed l USING (resource_id)
WHERE s.last_modified IS NOT DISTINCT FROM l.last_modified
  AND (s.resource_name IS DISTINCT FROM l.resource_name OR s.url IS DISTINCT FROM l.url)
UNION ALL
SELECT 'unrecorded', resource_id, resource_name
FROM listed ANTI JOIN ingest_state USING (resource_id)
UNION ALL
SELECT 'orphan_file', file_name, file_name
FROM raw_files ANTI JOIN ingest_state ON resource_name = file_name
