-- The one party and household that each recognised gift is credited to.
WITH chosen AS (
    SELECT DISTINCT ON (session_no, gift_no)
           session_no, gift_no, sa_id_type, emplid,
           if(emplid NOT IN ('', ' '), emplid, nullif(ext_org_id, '')) AS donor_id
    FROM gift_recognition
    ORDER BY session_no, gift_no, recognition_pct IS DISTINCT FROM 100, sa_id_type DESC NULLS FIRST,
             recognition_type NULLS LAST, emplid NULLS LAST, ext_org_id NULLS LAST
)
SELECT session_no, gift_no, sa_id_type, donor_id, coalesce(household_id, donor_id) AS household_id
FROM gift_details
JOIN chosen USING (session_no, gift_no)
LEFT JOIN household_members USING (emplid)
