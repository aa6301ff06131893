-- The days on which a household's giving over the past 365 days reached a level.
WITH days AS (
    SELECT household_id, gift_dt, sum(amount) AS amount FROM household_gifts GROUP BY ALL
), spans AS (
    SELECT d.household_id, d.gift_dt,
           coalesce(sum(e.amount) FILTER (d.gift_dt - e.gift_dt >= 1), 0)::DECIMAL(28, 2) AS previous_amount,
           (sum(e.amount) FILTER (d.gift_dt - e.gift_dt <= 364))::DECIMAL(28, 2) AS trailing_amount
    FROM days d
    JOIN days e ON e.household_id = d.household_id AND d.gift_dt - e.gift_dt BETWEEN 0 AND 365
    GROUP BY d.household_id, d.gift_dt
)
SELECT household_id, gift_dt, giving_level, previous_amount, trailing_amount,
       (row_number() OVER (PARTITION BY household_id, giving_level ORDER BY gift_dt))::INT AS crossing_no
FROM spans
JOIN (VALUES ('Mid-level', 1000), ('Major', 10000)) levels(giving_level, threshold)
  ON previous_amount < threshold AND trailing_amount >= threshold
