WITH standards AS (
    SELECT agencynbr, first(agencyname ORDER BY n DESC, agencyname) AS standard
    FROM (SELECT agencynbr, agencyname, count(*) AS n FROM ledger_raw GROUP BY ALL)
    WHERE regexp_matches(agencynbr, '[^\t-\r\x85\pZ]')
      AND regexp_matches(agencyname, '[^\t-\r\x85\pZ]')
    GROUP BY agencynbr
)
SELECT source_file, line_no, agencynbr, agencyname, coalesce(standard, agencyname) AS standard_name,
       standard_name IS DISTINCT FROM agencyname AS changed
FROM ledger_raw LEFT JOIN standards USING (agencynbr)
