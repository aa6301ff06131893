-- Gifts whose lines do not add up or are repeated.
WITH every_line AS (
    SELECT session_no, gift_no, count(*) AS n, coalesce(sum(des_pct_amt), 0) AS amount,
           coalesce(sum(designation_pct), 0) AS pct
    FROM gift_designations
    GROUP BY ALL
), different_lines AS (
    SELECT session_no, gift_no, count(*) AS n, coalesce(sum(des_pct_amt), 0) AS amount
    FROM (SELECT DISTINCT * FROM gift_designations)
    GROUP BY ALL
)
SELECT session_no, gift_no, gift_amt, e.n AS line_count, e.amount::DECIMAL(28, 2) AS line_amount,
       pct::DECIMAL(18, 2) AS line_pct, e.n - d.n AS repeated_lines,
       (e.amount - d.amount)::DECIMAL(28, 2) AS repeated_amount
FROM gift_details
JOIN every_line e USING (session_no, gift_no)
JOIN different_lines d USING (session_no, gift_no)
WHERE gift_amt IS DISTINCT FROM e.amount OR pct <> 100 OR e.n > d.n
