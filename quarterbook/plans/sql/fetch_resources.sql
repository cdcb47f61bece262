SELECT l.resource_id, l.url, size_bytes, sha256,
       CASE WHEN sha256 IS NOT NULL THEN NULL
            WHEN coalesce(l.resource_name, '') IN ('', '.', '..') OR contains(l.resource_name, '/')
                THEN 'its name is not a plain file name'
            WHEN http_status != 200 THEN 'HTTP Error ' || http_status
            ELSE 'no answer' END AS error
FROM listed l
LEFT JOIN fetchable f ON l.resource_id = f.resource_id
LEFT JOIN portal_files p ON l.url = p.url
