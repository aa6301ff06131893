-- Each year's change in revenue, by what households did.
WITH years AS (
    SELECT household_id, fiscal_year, amount, min(fiscal_year) OVER (PARTITION BY household_id) AS first_fy
    FROM household_fiscal_totals
), pairs AS (
    SELECT coalesce(y.fiscal_year, p.fiscal_year + 1) AS fiscal_year,
           CASE WHEN y.amount IS NULL THEN 'Lapsed'
                WHEN p.amount IS NULL THEN if(y.fiscal_year = y.first_fy, 'New', 'Reactivated')
                ELSE ['Downgraded', 'Steady', 'Upgraded'][sign(y.amount - p.amount) + 2]
           END AS movement,
           coalesce(p.amount, 0) AS earlier, coalesce(y.amount, 0) AS later
    FROM years y
    FULL JOIN years p ON p.household_id = y.household_id AND p.fiscal_year = y.fiscal_year - 1
)
SELECT fiscal_year, movement, count(*) AS households, sum(earlier)::DECIMAL(28, 2) AS prior_amount,
       sum(later)::DECIMAL(28, 2) AS current_amount, sum(later - earlier)::DECIMAL(28, 2) AS amount_change
FROM pairs
WHERE fiscal_year <= 2025
GROUP BY ALL
