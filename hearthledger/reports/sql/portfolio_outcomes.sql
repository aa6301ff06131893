-- Revenue, upgrades, lapses and reactivations per representative and year.
WITH held AS (
    SELECT household_id, staff_id, unnest(range(2022, 2027))::INT AS fiscal_year
    FROM household_assignments
    WHERE household_id <> ' '
), years AS (
    SELECT *, min(fiscal_year) OVER (PARTITION BY household_id) AS first_fy FROM household_fiscal_totals
)
SELECT staff_id, h.fiscal_year, count(*) AS households, count(y.amount) AS givers,
       coalesce(sum(y.amount), 0)::DECIMAL(28, 2) AS amount,
       count(*) FILTER (y.first_fy = h.fiscal_year) AS acquired,
       count(*) FILTER (y.first_fy < h.fiscal_year AND p.amount IS NULL) AS reactivated,
       count(*) FILTER (y.amount > p.amount) AS upgraded,
       count(*) FILTER (y.amount < p.amount) AS downgraded,
       count(*) FILTER (y.amount IS NULL AND p.amount IS NOT NULL) AS lapsed
FROM held h
LEFT JOIN years y ON y.household_id = h.household_id AND y.fiscal_year = h.fiscal_year
LEFT JOIN years p ON p.household_id = h.household_id AND p.fiscal_year = h.fiscal_year - 1
GROUP BY staff_id, h.fiscal_year
