WITH lines AS (
    SELECT (3 - bit_count(grouping(year, agencynbr, deptid)))::INTEGER AS rollup_level,
           year AS fiscal_year, agencynbr, deptid,
           count(*) AS row_count, coalesce(sum(amount), 0) AS total_amount
    FROM spending
    GROUP BY ROLLUP (year, agencynbr, deptid)
    HAVING row_count > 0
)
SELECT c.*, c.total_amount::DOUBLE / nullif(p.total_amount, 0)::DOUBLE AS parent_share
FROM lines c
LEFT JOIN lines p
  ON p.rollup_level = c.rollup_level - 1
 AND p.fiscal_year IS NOT DISTINCT FROM if(c.rollup_level > 1, c.fiscal_year, NULL)
 AND p.agencynbr IS NOT DISTINCT FROM if(c.rollup_level > 2, c.agencynbr, NULL)
