-- Gifts on which the central gift table and the lifecycle table disagree.
WITH gifts AS (
    SELECT gift_id, household_id, lifecycle_id, gift_dt, coalesce(sum(designation_amt), 0)::DECIMAL(28, 2) AS amount
    FROM gift_household_lifecycle
    GROUP BY ALL
)
SELECT gift_id, g.household_id, lifecycle_id, gift_dt, s.lifecycle_status,
       CASE WHEN coalesce(g.household_id, ' ') = ' ' THEN 'no_household'
            WHEN s.lifecycle_status IS NULL THEN 'no_lifecycle_row'
            WHEN s.lifecycle_status = 'No Giving History' THEN 'no_giving_history'
            WHEN s.lifecycle_status = 'New Donor' AND first_gift_fy < year(gift_dt + INTERVAL 6 MONTH)
                THEN 'new_but_gave_before'
       END AS problem,
       amount
FROM gifts g
LEFT JOIN household_first_gift USING (household_id)
LEFT JOIN lifecycle_status s USING (lifecycle_id)
WHERE problem IS NOT NULL
