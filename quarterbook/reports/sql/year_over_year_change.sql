SELECT compared AS fiscal_year, agencynbr, account,
       coalesce(sum(amount) FILTER (year = compared), 0) AS total_amount,
       coalesce(sum(amount) FILTER (year < compared), 0) AS prior_amount,
       (total_amount - prior_amount)::DOUBLE / nullif(abs(prior_amount), 0)::DOUBLE AS change_ratio,
       CASE WHEN min(year) = compared THEN 'started'
            WHEN max(year) < compared THEN 'stopped'
            ELSE 'continued' END AS presence
FROM (SELECT year AS compared FROM spending INTERSECT SELECT year + 1 FROM spending)
JOIN spending ON year BETWEEN compared - 1 AND compared
GROUP BY compared, agencynbr, account
