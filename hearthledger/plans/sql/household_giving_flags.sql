-- Per household and reported year, when it first gave and in which look-back years it gave.
SELECT household_id, target_fy, first_gift_fy, gave_last_year, gave_two_years_ago, gave_three_to_five
FROM lifecycle_years
WHERE anchor_fy - target_fy BETWEEN 0 AND 4
