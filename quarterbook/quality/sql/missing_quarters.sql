WITH covered AS (
    SELECT dataset_id, (2000 + label[3:4]::INTEGER) * 4 + label[9]::INTEGER - 1 AS quarter
    FROM (SELECT dataset_id,
                 regexp_extract(resource_name, '(?i)FY[0-9]{2}[_ ]QTR[1-4]') AS label
          FROM listed)
    WHERE label != ''
),
spanned AS (
    SELECT dataset_id, unnest(range(min(quarter), max(quarter))) AS quarter
    FROM covered GROUP BY dataset_id
)
SELECT dataset_id, (quarter // 4)::INTEGER AS fiscal_year,
       (quarter % 4 + 1)::INTEGER AS fiscal_quarter
FROM spanned ANTI JOIN covered USING (dataset_id, quarter)
