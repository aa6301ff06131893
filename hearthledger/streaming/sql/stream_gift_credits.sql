-- The credit of every gift, once all gifts and recognition rows have arrived.
SELECT session_no, gift_no, gift_dt, gift_amt, c.sa_id_type, donor_id, household_id, count(*) AS recognition_rows
FROM credited_gifts c
JOIN gift_details USING (session_no, gift_no)
JOIN gift_recognition USING (session_no, gift_no)
GROUP BY ALL
