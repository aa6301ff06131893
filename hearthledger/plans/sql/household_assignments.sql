-- Each household's one active assignment.
SELECT DISTINCT ON (household_id) household_id, staff_id, purpose_cd
FROM assignment_periods
WHERE end_dt IS NULL
ORDER BY household_id, purpose_cd, staff_id NULLS LAST
