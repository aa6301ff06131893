-- The bucket of every giving household in the five reported years.
SELECT household_id, fiscal_year, lifecycle_status, household_deceased, lifecycle_id, sort_order
FROM lifecycle_years
WHERE anchor_fy - target_fy BETWEEN 0 AND 4
