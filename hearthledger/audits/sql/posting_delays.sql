-- How long each fiscal year's gifts took to be posted.
WITH timed AS (
    SELECT year(gift_dt + INTERVAL 6 MONTH)::INT AS fiscal_year, gift_dt, gift_amt_entry,
           if(sess_status = 'P', av_post_dt, NULL) AS posted_dt
    FROM gift_details
    LEFT JOIN gift_sessions USING (session_no)
    WHERE adjustment_flg = 'N' AND business_unit = 'ORG' AND institution = 'ORG' AND gift_amt_entry > 0
      AND gift_dt <= DATE '2025-11-15'
)
SELECT fiscal_year, count(*) AS gifts, count(*) - count(posted_dt) AS unposted_gifts,
       quantile_cont(posted_dt - gift_dt, 0.5) AS median_days, quantile_cont(posted_dt - gift_dt, 0.95) AS p95_days,
       count(*) FILTER (posted_dt > make_date(fiscal_year, 6, 30)) AS gifts_after_close,
       coalesce(sum(gift_amt_entry) FILTER (posted_dt > make_date(fiscal_year, 6, 30)), 0)::DECIMAL(28, 2)
           AS amount_after_close
FROM timed
GROUP BY fiscal_year
