WITH steps AS (
    SELECT dataset_id, fetched_at,
           lead(fetched_at) OVER (PARTITION BY dataset_id ORDER BY fetched_at) AS next_at
    FROM responses WHERE is_usable AND NOT is_current
),
later AS (
    SELECT dataset_id, fetched_at, resource_id, last_modified, true AS is_listed
    FROM csv_entries WHERE NOT is_current
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY dataset_id, fetched_at, resource_id)
),
earlier AS (
    SELECT dataset_id, next_at AS fetched_at, resource_id, last_modified, is_listed
    FROM later JOIN steps USING (dataset_id, fetched_at) WHERE next_at IS NOT NULL
)
SELECT dataset_id, fetched_at, resource_id,
       CASE WHEN a.is_listed IS NULL THEN 'new'
            WHEN b.is_listed IS NULL THEN 'removed'
            WHEN a.last_modified IS DISTINCT FROM b.last_modified THEN 'updated' END AS change_type,
       a.last_modified AS old_modified, b.last_modified AS new_modified
FROM earlier a FULL JOIN later b USING (dataset_id, fetched_at, resource_id)
WHERE change_type IS NOT NULL
