-- Expected households per bucket over the next ten years.
WITH RECURSIVE statuses AS (
    SELECT unnest(['Key Multi-Year', 'New Last Year', 'Reactivated Last Year', 'New Donor',
                   'Recently Lapsed', 'Lapsed', 'Long Lapsed']) AS status
), chances AS MATERIALIZED (
    SELECT status, coalesce(to_status, status) AS next_status,
           coalesce(sum(households) / sum(sum(households)) OVER (PARTITION BY status), 1) AS chance
    FROM statuses
    LEFT JOIN lifecycle_movement ON from_status = status
    GROUP BY status, to_status
), counts AS MATERIALIZED (
    SELECT status,
           count(*) FILTER (target_fy = anchor_fy) AS present,
           count(*) FILTER (anchor_fy - target_fy BETWEEN 1 AND 4 AND status = 'New Donor') / 4 AS intake
    FROM statuses
    LEFT JOIN lifecycle_years l ON l.lifecycle_status = status AND household_id <> ' '
    GROUP BY status
), projected AS (
    SELECT 0 AS years_ahead, status, present::DOUBLE AS expected FROM counts
    UNION ALL
    SELECT years_ahead + 1, c.status, sum(if(next_status = c.status, expected * chance, 0)) + c.intake
    FROM projected p
    JOIN chances USING (status), counts c
    WHERE years_ahead < 10
    GROUP BY years_ahead, c.status, c.intake
)
SELECT years_ahead, status AS lifecycle_status, expected AS expected_households FROM projected
