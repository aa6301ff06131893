-- The bucket of every giving household in each year since 1996, from its first gift on.
SELECT household_id, target_fy, fiscal_year, lifecycle_status, household_deceased, lifecycle_id, sort_order
FROM lifecycle_years
WHERE household_id IS NOT NULL AND target_fy BETWEEN greatest(1996, first_gift_fy) AND anchor_fy
