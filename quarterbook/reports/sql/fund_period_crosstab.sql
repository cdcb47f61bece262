SELECT year AS fiscal_year, fund_code, class_fld,
       coalesce(sum(amount) FILTER (period = 1), 0) AS p01,
       coalesce(sum(amount) FILTER (period = 2), 0) AS p02,
       coalesce(sum(amount) FILTER (period = 3), 0) AS p03,
       coalesce(sum(amount) FILTER (period = 4), 0) AS p04,
       coalesce(sum(amount) FILTER (period = 5), 0) AS p05,
       coalesce(sum(amount) FILTER (period = 6), 0) AS p06,
       coalesce(sum(amount) FILTER (period = 7), 0) AS p07,
       coalesce(sum(amount) FILTER (period = 8), 0) AS p08,
       coalesce(sum(amount) FILTER (period = 9), 0) AS p09,
       coalesce(sum(amount) FILTER (period = 10), 0) AS p10,
       coalesce(sum(amount) FILTER (period = 11), 0) AS p11,
       coalesce(sum(amount) FILTER (period = 12), 0) AS p12,
       coalesce(sum(amount) FILTER (period IS NULL OR period NOT BETWEEN 1 AND 12), 0)
           AS other_amount,
       coalesce(sum(amount), 0) AS total_amount
FROM spending
GROUP BY ALL
