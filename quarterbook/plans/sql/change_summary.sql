SELECT r.dataset_id,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN NOT is_usable THEN 'bad_envelope'
            ELSE 'ok' END AS response_status,
       count(*) FILTER (change_status = 'new') AS new_count,
       count(*) FILTER (change_status = 'updated') AS updated_count,
       count(*) FILTER (change_status = 'unchanged') AS unchanged_count,
       count(change_status) AS total_count
FROM responses r LEFT JOIN classified c ON r.dataset_id = c.dataset_id
WHERE r.is_current
GROUP BY ALL
