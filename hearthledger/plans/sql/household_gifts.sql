-- Every known household's received gifts, in sequence.
WITH gifts AS (
    SELECT session_no, gift_no, donor_id, household_id, gift_dt, fiscal_year,
           coalesce(sum(designation_amt), 0)::DECIMAL(28, 2) AS amount
    FROM eligible_gift_lines
    WHERE household_id <> ' ' AND gift_dt <= DATE '2025-11-15'
    GROUP BY ALL
), channels AS (
    SELECT session_no, gift_no, min(gift_source) AS gift_source FROM tx_data WHERE gift_source <> ' ' GROUP BY ALL
)
SELECT gifts.*,
       coalesce(gift_source, 'Unknown') AS gift_source,
       row_number() OVER history AS gift_seq,
       (gift_dt - lag(gift_dt) OVER history)::INT AS days_since_previous,
       (sum(amount) OVER history)::DECIMAL(28, 2) AS lifetime_amount
FROM gifts
LEFT JOIN channels USING (session_no, gift_no)
WINDOW history AS (PARTITION BY household_id ORDER BY gift_dt, gift_no, session_no)
