-- Channels, appeals and designations by the giver's lifecycle bucket.
WITH classified AS (
    SELECT g.*, year(gift_dt + INTERVAL 6 MONTH)::INT AS fiscal_year,
           coalesce(s.lifecycle_status, 'Unclassified') AS lifecycle_status
    FROM gift_household_lifecycle g
    LEFT JOIN lifecycle_status s USING (lifecycle_id)
), dimensions AS (
    SELECT *, 'gift_source' AS dimension, gift_source AS dimension_value FROM classified
    UNION ALL SELECT *, 'motivation_cd', motivation_cd FROM classified
    UNION ALL SELECT *, 'designation', designation FROM classified
)
SELECT dimension, dimension_value, fiscal_year, lifecycle_status, count(DISTINCT gift_id) AS gifts,
       count(DISTINCT gift_id) FILTER (first_time_gift = 'Yes') AS first_gifts,
       count(DISTINCT household_id) AS households, coalesce(sum(designation_amt), 0)::DECIMAL(28, 2) AS amount
FROM dimensions
GROUP BY ALL
