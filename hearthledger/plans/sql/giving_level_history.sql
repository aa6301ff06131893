-- The periods for which each household held each giving level.
WITH running AS (
    SELECT household_id, gift_dt, sum(amount) OVER (PARTITION BY household_id, fiscal_year ORDER BY gift_dt) AS amount
    FROM household_gifts
    WHERE gift_dt >= DATE '1996-01-01'
), peaks AS (
    SELECT household_id, gift_dt, max(amount) OVER (PARTITION BY household_id ORDER BY gift_dt) AS peak FROM running
), starts AS (
    SELECT household_id, if(peak >= 10000, 'Major', if(peak >= 1000, 'Mid-level', 'General')) AS giving_level,
           min(gift_dt) AS valid_from
    FROM peaks
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER periods - 1 AS valid_to, lead(valid_from) OVER periods IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY household_id ORDER BY valid_from)
