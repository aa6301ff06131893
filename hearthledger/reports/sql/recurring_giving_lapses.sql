-- Flagged recurring givers against their gifts.
WITH checked AS (
    SELECT household_id, monthly_partner, autogiver, max(gift_dt) AS last_gift_dt,
           count(DISTINCT month(gift_dt)) FILTER (gift_dt BETWEEN DATE '2024-11-01' AND DATE '2025-10-31')::INT
               AS months_given,
           coalesce(sum(amount) FILTER (gift_dt BETWEEN DATE '2024-11-01' AND DATE '2025-10-31'), 0)::DECIMAL(28, 2)
               AS amount_12m,
           if(max(gift_dt) >= DATE '2025-11-01', 0, date_diff('month', max(gift_dt), DATE '2025-10-01'))::INT
               AS missed_months
    FROM household_attributes
    LEFT JOIN household_gifts USING (household_id)
    WHERE 'Yes' IN (monthly_partner, autogiver)
    GROUP BY household_id, monthly_partner, autogiver
)
SELECT *,
       CASE WHEN last_gift_dt IS NULL THEN 'Never Gave' WHEN missed_months = 0 THEN 'Current'
            WHEN missed_months <= 2 THEN 'Late' ELSE 'Stopped' END AS standing
FROM checked
