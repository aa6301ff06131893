-- The level alerts raised once all gifts have arrived.
WITH years AS (
    SELECT household_id, fiscal_year, sum(designation_amt) AS amount
    FROM eligible_gift_lines
    WHERE designation_amt > 0 AND gift_dt >= DATE '1996-01-01' AND household_id <> ' '
    GROUP BY ALL
)
SELECT household_id, fiscal_year, giving_level, staff_id
FROM years
JOIN (VALUES ('Mid-level', 1000), ('Major', 10000)) levels(giving_level, threshold) ON amount >= threshold
LEFT JOIN household_assignments USING (household_id)
