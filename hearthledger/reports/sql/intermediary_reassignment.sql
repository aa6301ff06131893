-- Per fund or company, how much of its giving is credited to the people behind it.
WITH organisations AS (
    SELECT DISTINCT session_no, gift_no, ext_org_id FROM gift_recognition WHERE sa_id_type = 'O' AND ext_org_id <> ' '
)
SELECT ext_org_id, fiscal_year, count(*) AS gifts, sum(g.amount)::DECIMAL(28, 2) AS amount,
       count(*) FILTER (sa_id_type = 'P') AS reassigned_gifts,
       coalesce(sum(g.amount) FILTER (sa_id_type = 'P'), 0)::DECIMAL(28, 2) AS reassigned_amount,
       count(DISTINCT g.household_id) FILTER (sa_id_type = 'P') AS households_behind
FROM household_gifts g
JOIN credited_gifts USING (session_no, gift_no)
JOIN organisations USING (session_no, gift_no)
GROUP BY ext_org_id, fiscal_year
