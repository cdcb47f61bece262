SELECT code_column, code,
       list(description ORDER BY first_seen, description)[1] AS first_description,
       list(description ORDER BY first_seen, description)[2] AS second_description,
       list(first_seen ORDER BY first_seen)[2] AS conflict_at, count(*) AS description_count
FROM (SELECT code_column, code, description, min(retrieved_at) AS first_seen
      FROM described WHERE code IS NOT NULL AND description IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING description_count > 1
