-- Givers and their retention by recognised party, credited donor and household.
WITH givers AS (
    SELECT 'household' AS basis, fiscal_year, household_id AS giver FROM household_gifts
    UNION SELECT 'donor', fiscal_year, donor_id FROM household_gifts
    UNION
    SELECT 'recognised', fiscal_year,
           CASE WHEN emplid NOT IN ('', ' ') THEN emplid WHEN ext_org_id NOT IN ('', ' ') THEN ext_org_id END
    FROM household_gifts
    JOIN gift_recognition USING (session_no, gift_no)
), years AS (
    SELECT g.basis, g.fiscal_year, count(*) AS givers, count(p.giver) AS retained
    FROM givers g
    LEFT JOIN givers p ON p.basis = g.basis AND p.giver = g.giver AND p.fiscal_year = g.fiscal_year - 1
    WHERE g.giver IS NOT NULL
    GROUP BY g.basis, g.fiscal_year
)
SELECT y.*, y.retained / p.givers AS retention_rate
FROM years y
LEFT JOIN years p ON p.basis = y.basis AND p.fiscal_year = y.fiscal_year - 1
