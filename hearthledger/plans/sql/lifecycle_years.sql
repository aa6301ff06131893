-- Flags and bucket of every household with history, for each year that any job asks about.
WITH anchor AS (
    SELECT anchor_fy FROM reporting_anchors WHERE as_of = DATE '2025-11-15'
), targets AS (
    SELECT anchor_fy, unnest(range(least(1996, anchor_fy - 4), 2027))::INT AS target_fy FROM anchor
), flags AS (
    SELECT household_id, anchor_fy, target_fy,
           min(fiscal_year) AS first_gift_fy,
           bool_or(target_fy - fiscal_year = 1) AS gave_last_year,
           bool_or(target_fy - fiscal_year = 2) AS gave_two_years_ago,
           bool_or(target_fy - fiscal_year IN (3, 4, 5)) AS gave_three_to_five
    FROM (SELECT DISTINCT household_id, fiscal_year FROM lifecycle_history), targets
    GROUP BY ALL
), deaths AS (
    SELECT household_id, max(coalesce(dt_of_death, DATE '9999-12-31')) AS last_death
    FROM household_members
    JOIN crm_personal_data USING (emplid)
    GROUP BY household_id
), placed AS (
    SELECT *,
           CASE WHEN first_gift_fy = target_fy THEN 4
                WHEN first_gift_fy = target_fy - 1 THEN 2
                WHEN gave_last_year AND NOT gave_two_years_ago THEN 3
                WHEN gave_last_year THEN 1
                WHEN gave_two_years_ago THEN 5
                WHEN gave_three_to_five THEN 6
                WHEN first_gift_fy < target_fy - 5 THEN 7
                ELSE 8
           END AS sort_order
    FROM flags
    LEFT JOIN deaths USING (household_id)
)
SELECT *,
       printf('%d-%02d', target_fy - 1, target_fy % 100) AS fiscal_year,
       printf('%s-%02d', coalesce(household_id, ''), target_fy % 100) AS lifecycle_id,
       ['Key Multi-Year', 'New Last Year', 'Reactivated Last Year', 'New Donor',
        'Recently Lapsed', 'Lapsed', 'Long Lapsed', 'No Giving History'][sort_order] AS lifecycle_status,
       if(last_death < make_date(target_fy - 1, 7, 1), 'Yes', 'No') AS household_deceased
FROM placed
