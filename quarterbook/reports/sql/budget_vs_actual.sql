WITH running AS (
    SELECT *,
           coalesce(sum(amount) FILTER (ledger = 'ACTUALS') OVER (
               PARTITION BY year, agencynbr, fund_code ORDER BY period NULLS LAST), 0) AS spent,
           coalesce(sum(amount) FILTER (ledger = 'BUDGET') OVER (
               PARTITION BY year, agencynbr, fund_code), 0) AS budget
    FROM served WHERE ledger IN ('BUDGET', 'ACTUALS', 'ENCUMBRANCE')
)
SELECT year AS fiscal_year, agencynbr, fund_code,
       coalesce(sum(amount) FILTER (ledger = 'BUDGET'), 0) AS budget_amount,
       coalesce(sum(amount) FILTER (ledger = 'ACTUALS'), 0) AS actual_amount,
       coalesce(sum(amount) FILTER (ledger = 'ENCUMBRANCE'), 0) AS encumbered_amount,
       budget_amount - actual_amount - encumbered_amount AS available_amount,
       min(period) FILTER (ledger = 'ACTUALS' AND spent > budget) AS overrun_period
FROM running
GROUP BY year, agencynbr, fund_code
