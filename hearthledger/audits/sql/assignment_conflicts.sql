-- Households that several representatives hold at once.
WITH claims AS (
    SELECT household_id, staff_id, count(*) OVER (PARTITION BY household_id) AS representatives,
           string_agg(DISTINCT purpose_cd, ',' ORDER BY purpose_cd) AS purposes, min(start_dt) AS since_dt
    FROM assignment_periods
    WHERE end_dt IS NULL AND staff_id IS NOT NULL AND household_id <> ' '
    GROUP BY household_id, staff_id
)
SELECT c.*, c.staff_id IS NOT DISTINCT FROM a.staff_id AS chosen
FROM claims c
JOIN household_assignments a USING (household_id)
WHERE representatives > 1
