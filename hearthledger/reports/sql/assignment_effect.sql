-- The change in giving around a first assignment, against the nearest households that were never assigned.
WITH firsts AS (
    SELECT DISTINCT ON (household_id) household_id, staff_id, year(start_dt + INTERVAL 6 MONTH)::INT AS assigned_fy
    FROM assignment_periods ORDER BY household_id, start_dt NULLS FIRST, staff_id NULLS LAST
), changes AS (
    SELECT a.household_id, a.fiscal_year + 1 AS assigned_fy, a.amount AS prior_amount,
           coalesce(b.amount, 0)::DECIMAL(28, 2) AS later_amount
    FROM household_fiscal_totals a
    LEFT JOIN household_fiscal_totals b ON b.household_id = a.household_id AND b.fiscal_year = a.fiscal_year + 2
), never AS (
    SELECT * FROM changes ANTI JOIN firsts USING (household_id)
), nearest AS (
    SELECT t.household_id, staff_id, t.assigned_fy, t.prior_amount, t.later_amount,
           p.later_amount - p.prior_amount AS change
    FROM changes t JOIN firsts USING (household_id, assigned_fy) LEFT JOIN never p ON p.assigned_fy = t.assigned_fy
    WHERE t.assigned_fy <= 2024
    QUALIFY rank() OVER (PARTITION BY t.household_id ORDER BY abs(t.prior_amount - p.prior_amount)) = 1
)
SELECT * EXCLUDE (change), count(change) AS peers, avg(change) AS peer_change,
       any_value(later_amount - prior_amount)::DOUBLE - avg(change) AS effect
FROM nearest GROUP BY ALL
