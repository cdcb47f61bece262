SELECT code_column, description, count(*) AS code_count, sum(n)::BIGINT AS row_count,
       first(code ORDER BY n DESC, code) AS main_code
FROM (SELECT code_column, code, description, count(*) AS n FROM described GROUP BY ALL)
WHERE regexp_matches(code, '[^\t-\r\x85\pZ]') AND regexp_matches(description, '[^\t-\r\x85\pZ]')
GROUP BY ALL
HAVING code_count > 1
