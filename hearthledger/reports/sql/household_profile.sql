-- One wide row per giving household.
WITH totals AS (
    SELECT household_id, count(*) AS gifts, sum(amount) AS lifetime,
           sum(amount) FILTER (fiscal_year = 2025) AS last_year, sum(amount) FILTER (fiscal_year = 2026) AS this_year,
           min(gift_dt) AS first_gift_dt, max(gift_dt) AS last_gift_dt, max(amount) AS largest_gift
    FROM household_gifts
    GROUP BY household_id
), habits AS (
    SELECT household_id, gift_source AS usual_source
    FROM household_gifts
    GROUP BY household_id, gift_source
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY count(*) DESC, gift_source) = 1
)
SELECT household_id, constituent_type, donor_category, giving_level, i.monthly_partner, i.autogiver,
       members, territory, staff_id, l.lifecycle_status, household_deceased, coalesce(gifts, 0) AS gifts,
       coalesce(lifetime, 0)::DECIMAL(28, 2) AS lifetime_amount,
       coalesce(last_year, 0)::DECIMAL(28, 2) AS last_year_amount,
       coalesce(this_year, 0)::DECIMAL(28, 2) AS this_year_amount,
       first_gift_dt, last_gift_dt, largest_gift, usual_source
FROM household_info i
LEFT JOIN household_attributes USING (household_id)
LEFT JOIN household_assignments USING (household_id)
LEFT JOIN (SELECT * FROM lifecycle_years WHERE target_fy = anchor_fy) l USING (household_id)
LEFT JOIN totals USING (household_id)
LEFT JOIN habits USING (household_id)
WHERE household_id <> ' '
