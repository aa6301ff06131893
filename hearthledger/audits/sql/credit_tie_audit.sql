-- Gifts on which several households have an equal claim.
WITH strongest AS (
    SELECT session_no, gift_no,
           coalesce(household_id, if(emplid NOT IN ('', ' '), emplid, ext_org_id)) AS claimant
    FROM gift_recognition
    LEFT JOIN household_members USING (emplid)
    QUALIFY rank() OVER (
        PARTITION BY session_no, gift_no
        ORDER BY recognition_pct IS DISTINCT FROM 100, sa_id_type DESC NULLS FIRST, recognition_type NULLS LAST) = 1
)
SELECT session_no, gift_no, gift_dt, amount, household_id, count(DISTINCT claimant) AS tied_households
FROM household_gifts
JOIN strongest USING (session_no, gift_no)
WHERE claimant NOT IN ('', ' ')
GROUP BY ALL
HAVING tied_households > 1
