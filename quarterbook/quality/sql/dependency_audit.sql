SELECT code_column, description_column,
       count(*) FILTER (descriptions > 0) AS described_codes,
       count(*) FILTER (descriptions > 1) AS conflicting_codes,
       conflicting_codes = 0 AS passes
FROM (VALUES ('agencynbr', 'agencyname'), ('fund_code', 'funddescr'), ('class_fld', 'classdescr'),
             ('deptid', 'deptdescr'), ('account', 'acctdescr'),
             ('operating_unit', 'operunitdescr'), ('activity', 'actvdescr'))
    AS audited(code_column, description_column)
LEFT JOIN (SELECT code_column, count(DISTINCT description) AS descriptions
           FROM described GROUP BY code_column, code) USING (code_column)
GROUP BY code_column, description_column
