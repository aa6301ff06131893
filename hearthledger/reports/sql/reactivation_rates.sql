-- Lapsed households won back each year, by cohort and portfolio.
SELECT target_fy AS fiscal_year, first_gift_fy AS cohort_fy, staff_id, count(*) AS lapsed_households,
       count(t.amount) AS reactivated, coalesce(sum(t.amount), 0)::DECIMAL(28, 2) AS amount,
       count(t.amount) / count(*) AS reactivation_rate
FROM lifecycle_years l
LEFT JOIN household_assignments USING (household_id)
LEFT JOIN household_fiscal_totals t ON t.household_id = l.household_id AND t.fiscal_year = l.target_fy
WHERE anchor_fy - target_fy BETWEEN 0 AND 4 AND l.household_id <> ' ' AND household_deceased = 'No'
  AND l.lifecycle_status IN ('Recently Lapsed', 'Lapsed', 'Long Lapsed')
GROUP BY target_fy, first_gift_fy, staff_id
