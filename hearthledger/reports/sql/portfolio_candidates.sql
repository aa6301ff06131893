-- Major and mid-level households without a representative, ranked.
WITH candidates AS (
    SELECT household_id, giving_level, constituent_type, territory,
           coalesce(sum(amount) FILTER (fiscal_year >= 2022), 0)::DECIMAL(28, 2) AS recent_amount,
           max(gift_dt) AS last_gift_dt
    FROM household_info
    LEFT JOIN household_attributes USING (household_id)
    LEFT JOIN household_gifts USING (household_id)
    ANTI JOIN household_assignments USING (household_id)
    WHERE household_id <> ' ' AND giving_level <> 'General' AND last_death_fy IS NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY giving_level <> 'Major', recent_amount DESC, household_id) AS priority
FROM candidates
