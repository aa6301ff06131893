-- Every ledger gift: in the central gift table, or left out for a named reason.
WITH reported AS (
    SELECT gift_id, sum(designation_amt) AS amount FROM gift_household_lifecycle GROUP BY gift_id
), outcomes AS (
    SELECT year(gift_dt + INTERVAL 6 MONTH)::INT AS fiscal_year, gift_amt, amount,
           CASE WHEN (business_unit = 'ORG' AND institution = 'ORG') IS NOT TRUE THEN 'other_unit'
                WHEN adjustment_flg IS DISTINCT FROM 'N' THEN 'adjusted'
                WHEN (gift_amt_entry > 0) IS NOT TRUE THEN 'no_amount'
                WHEN (session_no, gift_no) NOT IN (SELECT (session_no, gift_no) FROM gift_recognition) THEN 'no_credit'
                WHEN (session_no, gift_no) NOT IN (SELECT (session_no, gift_no) FROM eligible_gift_lines)
                    THEN 'excluded_account'
                WHEN sess_status IS DISTINCT FROM 'P' OR av_post_dt IS NULL THEN 'unposted'
                WHEN gift_id IS NULL THEN 'outside_window'
                ELSE 'reported'
           END AS outcome
    FROM gift_details
    LEFT JOIN gift_sessions USING (session_no)
    LEFT JOIN reported ON gift_id = concat(session_no, '-', gift_no)
)
SELECT fiscal_year, outcome, count(*) AS gifts, coalesce(sum(gift_amt), 0)::DECIMAL(28, 2) AS ledger_amount,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS reported_amount
FROM outcomes
GROUP BY ALL
