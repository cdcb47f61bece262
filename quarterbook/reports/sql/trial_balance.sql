WITH periods AS (
    SELECT year AS fiscal_year, ledger, agencynbr, fund_code, account, period AS accounting_period,
           coalesce(sum(amount) FILTER (amount > 0), 0) AS debits,
           coalesce(-sum(amount) FILTER (amount < 0), 0) AS credits
    FROM served WHERE period IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (debits, credits),
       coalesce(sum(debits - credits) OVER (
           PARTITION BY fiscal_year, ledger, agencynbr, fund_code, account
           ORDER BY accounting_period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ), 0) AS opening_balance,
       debits, credits, opening_balance + debits - credits AS closing_balance
FROM periods
