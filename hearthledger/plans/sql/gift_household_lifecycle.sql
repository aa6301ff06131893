-- The central gift table: distinct recent posted lines with household, channel and first-gift flag.
SELECT DISTINCT
       concat(session_no, '-', gift_no) AS gift_id, donor_id, household_id,
       printf('%s-%02d', coalesce(household_id, ''), fiscal_year % 100) AS lifecycle_id,
       sa_id_type, gift_amt AS total_gift_amount, gift_type, pledge_gift_no, gift_dt, av_post_dt, tender_type,
       gift_source, designation, intv_cd, designation_pct, designation_amt, motivation_cd, designation_type,
       av_fasb_type, station_group, nullif(primary_station, ' ') AS primary_station,
       if(gift_dt = first_gift_dt AND gift_no = first_gift_no, 'Yes', 'No') AS first_time_gift
FROM counted_lines
JOIN gift_sessions USING (session_no)
LEFT JOIN tx_data USING (session_no, gift_no)
LEFT JOIN (SELECT household_id, first_gift_dt, first_gift_no FROM household_first_gift) USING (household_id)
WHERE sess_status = 'P' AND av_post_dt IS NOT NULL
  AND gift_dt >= (SELECT window_start FROM reporting_anchors WHERE as_of = DATE '2025-11-15')
