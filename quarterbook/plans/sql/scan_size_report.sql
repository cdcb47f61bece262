SELECT try_cast(regexp_extract(object_key, '^silver/FISCAL_YEAR=([+-]?[0-9]+)/', 1) AS INTEGER)
           AS fiscal_year,
       count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes < 134217728) AS small_files,
       total_bytes > 1073741824 AS over_budget,
       coalesce(fiscal_year BETWEEN 2020 AND 2050, false) AS served
FROM store_objects
WHERE regexp_full_match(object_key, 'silver/FISCAL_YEAR=[^/]*/[^/_.][^/]*\.parquet')
GROUP BY 1
