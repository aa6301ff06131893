-- Each household's first recorded gift.
SELECT DISTINCT ON (household_id)
       household_id, gift_dt AS first_gift_dt, gift_no AS first_gift_no, session_no AS first_session_no,
       fiscal_year AS first_gift_fy, donor_id
FROM eligible_gift_lines
WHERE household_id IS NOT NULL
ORDER BY household_id, gift_dt NULLS LAST, gift_no, session_no
