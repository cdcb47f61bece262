SELECT code_column, code, count(DISTINCT description) AS description_count
FROM described
GROUP BY ALL
HAVING description_count > 1
