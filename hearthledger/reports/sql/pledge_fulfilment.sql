-- Pledges and their payments.
WITH own AS (
    SELECT * FROM gift_details WHERE adjustment_flg = 'N' AND business_unit = 'ORG' AND institution = 'ORG'
), pledges AS (
    SELECT DISTINCT ON (gift_no) gift_no AS pledge_no, gift_dt AS pledge_dt, gift_amt AS pledged
    FROM own
    WHERE gift_type = 'PL'
    ORDER BY gift_no, session_no DESC
), paying AS (
    SELECT pledge_gift_no AS pledge_no, gift_dt, gift_amt_entry,
           sum(gift_amt_entry) OVER (PARTITION BY pledge_gift_no ORDER BY gift_dt NULLS LAST) AS so_far
    FROM own
    WHERE pledge_gift_no IS NOT NULL AND gift_amt_entry > 0
)
SELECT pledge_no AS pledge_gift_no, pledge_dt, pledged, count(gift_amt_entry) AS payments,
       coalesce(sum(gift_amt_entry), 0)::DECIMAL(28, 2) AS paid,
       min(gift_dt) FILTER (so_far >= pledged) AS fulfilled_dt,
       CASE WHEN count(pledges.pledge_no) = 0 THEN 'No Pledge' WHEN paid >= pledged THEN 'Fulfilled' ELSE 'Open' END
           AS pledge_status
FROM pledges
FULL JOIN paying USING (pledge_no)
GROUP BY pledge_no, pledge_dt, pledged
