-- Gifts by the representative who held the household on the day of the gift.
WITH credited AS (
    SELECT DISTINCT ON (session_no, gift_no) g.*, staff_id, purpose_cd
    FROM household_gifts g
    LEFT JOIN assignment_periods p
           ON p.household_id = g.household_id
          AND gift_dt BETWEEN coalesce(start_dt, gift_dt) AND coalesce(end_dt, gift_dt)
    ORDER BY session_no, gift_no, purpose_cd, staff_id NULLS LAST
)
SELECT fiscal_year, staff_id, purpose_cd, count(*) AS gifts, count(DISTINCT household_id) AS households,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM credited
GROUP BY fiscal_year, staff_id, purpose_cd
