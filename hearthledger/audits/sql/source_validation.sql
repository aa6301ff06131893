-- Source faults that would multiply, drop or misplace gifts.
SELECT 'gift_without_session' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (session_no NOT IN (SELECT session_no FROM gift_sessions)) AS rows_failed
FROM gift_details
UNION ALL
SELECT 'gift_without_credit', count(*),
       count(*) FILTER ((session_no, gift_no) NOT IN (SELECT (session_no, gift_no) FROM gift_recognition))
FROM gift_details
UNION ALL
SELECT 'gift_without_line', count(*),
       count(*) FILTER ((session_no, gift_no) NOT IN (SELECT (session_no, gift_no) FROM gift_designations))
FROM gift_details
UNION ALL
SELECT 'gift_date_missing', count(*), count(*) FILTER (gift_dt IS NULL) FROM gift_details
UNION ALL
SELECT 'gift_date_future', count(*), count(*) FILTER (gift_dt > DATE '2025-11-15') FROM gift_details
UNION ALL
SELECT 'credit_without_gift', count(*),
       count(*) FILTER ((session_no, gift_no) NOT IN (SELECT (session_no, gift_no) FROM gift_details))
FROM gift_recognition
UNION ALL
SELECT 'credit_unknown_person', count(*),
       count(*) FILTER (emplid NOT IN ('', ' ') AND emplid NOT IN (SELECT emplid FROM crm_personal_data))
FROM gift_recognition
UNION ALL
SELECT 'line_without_gift', count(*),
       count(*) FILTER ((session_no, gift_no) NOT IN (SELECT (session_no, gift_no) FROM gift_details))
FROM gift_designations
UNION ALL
SELECT 'line_without_account', count(*),
       count(*) FILTER (designation IS NULL OR designation NOT IN (SELECT designation FROM account_master))
FROM gift_designations
UNION ALL
SELECT 'repeated_account', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY designation) AS copies FROM account_master)
UNION ALL
SELECT 'repeated_tx', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY session_no, gift_no) AS copies FROM tx_data)
