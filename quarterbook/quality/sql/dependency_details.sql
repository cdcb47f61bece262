SELECT code_column, code, description, count(*) AS row_count
FROM described
WHERE code IS NOT NULL AND description IS NOT NULL
GROUP BY code_column, code, description
QUALIFY count(*) OVER (PARTITION BY code_column, code) > 1
