-- Recency, frequency and amount of every giving household, each scored from 1 to 5.
WITH measures AS (
    SELECT household_id, (DATE '2025-11-15' - max(gift_dt))::INT AS recency_days, count(*) AS gifts,
           sum(amount)::DECIMAL(28, 2) AS amount
    FROM household_gifts
    GROUP BY household_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY gifts) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS monetary_score
FROM measures
