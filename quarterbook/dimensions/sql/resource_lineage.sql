WITH RECURSIVE sightings AS (SELECT * FROM csv_entries WHERE NOT is_current),
labels AS (
    SELECT DISTINCT resource_id, unnest(['name ' || resource_name, 'url ' || url]) AS label
    FROM sightings
),
reach(resource_id, other_id) AS (
    SELECT resource_id, resource_id FROM sightings
    UNION
    SELECT r.resource_id, b.resource_id
    FROM reach r JOIN labels a ON r.other_id = a.resource_id JOIN labels b ON a.label = b.label
)
SELECT *, count(*) OVER (PARTITION BY lineage_id) AS lineage_size,
       first(resource_id) OVER (PARTITION BY lineage_id ORDER BY last_seen DESC, resource_id DESC)
           AS current_id
FROM (SELECT resource_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
      FROM sightings GROUP BY 1)
JOIN (SELECT resource_id, min(other_id) AS lineage_id FROM reach GROUP BY 1) USING (resource_id)
