-- Each household's bucket in the running year, once all gifts have arrived.
SELECT household_id, first_gift_fy, max(gift_dt) AS last_gift_dt, y.lifecycle_status,
       bool_or(h.fiscal_year = target_fy) AS gave_this_year
FROM lifecycle_years y
JOIN lifecycle_history h USING (household_id)
WHERE target_fy = 2026
GROUP BY ALL
