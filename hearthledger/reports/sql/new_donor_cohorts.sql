-- New households per fiscal quarter, their first gifts and how soon they gave again.
WITH firsts AS (
    SELECT f.*,
           (SELECT min(g.gift_dt) FROM household_gifts g
            WHERE g.household_id = f.household_id AND g.gift_dt > f.gift_dt) - f.gift_dt AS wait
    FROM household_gifts f
    WHERE gift_seq = 1
)
SELECT fiscal_year AS cohort_fy, ((month(gift_dt) + 5) % 12 // 3 + 1)::INT AS cohort_quarter,
       count(*) AS households, sum(amount)::DECIMAL(28, 2) AS first_gift_amount,
       median(amount::DOUBLE) AS median_first_gift,
       count(*) FILTER (wait <= 90) AS again_in_90_days, count(*) FILTER (wait <= 365) AS again_in_365_days
FROM firsts
GROUP BY ALL
