WITH steps AS (
    SELECT *, year * 12 + period
              - lag(year * 12 + period) OVER (PARTITION BY project_id ORDER BY year, period) AS step
    FROM spending WHERE period BETWEEN 1 AND 12 AND regexp_matches(project_id, '[^\t-\r\x85\pZ]')
)
SELECT project_id, min(year * 100 + period) AS first_month, max(year * 100 + period) AS last_month,
       count(DISTINCT year * 100 + period)::INTEGER AS active_months,
       greatest(max(step) - 1, 0) AS longest_pause,
       count(DISTINCT agencynbr) AS agency_count, coalesce(sum(amount), 0) AS total_amount
FROM steps
GROUP BY project_id
