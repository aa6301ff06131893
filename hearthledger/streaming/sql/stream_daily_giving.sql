-- Daily giving by tender type, once all gifts have arrived.
SELECT gift_dt, tender_type, count(*) AS gifts, sum(gift_amt_entry)::DECIMAL(28, 2) AS amount,
       max(gift_amt_entry) AS largest_gift,
       coalesce(sum(gift_amt_entry) FILTER (sess_status = 'P' AND av_post_dt IS NOT NULL), 0)::DECIMAL(28, 2)
           AS posted_amount
FROM gift_details
LEFT JOIN gift_sessions USING (session_no)
WHERE adjustment_flg = 'N' AND business_unit = 'ORG' AND institution = 'ORG' AND gift_amt_entry > 0
GROUP BY ALL
