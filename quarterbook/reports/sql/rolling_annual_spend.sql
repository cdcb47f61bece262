WITH active AS (
    SELECT agencynbr, deptid, year * 12 + period - 1 AS month, amount
    FROM spending WHERE period BETWEEN 1 AND 12
),
months AS (
    SELECT agencynbr, deptid, month, coalesce(sum(amount), 0) AS month_amount
    FROM (SELECT * FROM active
          UNION ALL
          SELECT agencynbr, deptid, unnest(range(min(month), max(month))), NULL
          FROM active GROUP BY agencynbr, deptid)
    GROUP BY ALL
)
SELECT agencynbr, deptid, (month // 12)::INTEGER AS fiscal_year,
       (month % 12 + 1)::INTEGER AS accounting_period, month_amount,
       sum(month_amount) OVER w AS trailing_amount, (count(*) OVER w)::INTEGER AS months_covered
FROM months
WINDOW w AS (PARTITION BY agencynbr, deptid ORDER BY month RANGE 11 PRECEDING)
