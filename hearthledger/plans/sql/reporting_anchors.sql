-- For each run date, the latest posted gift and the reporting period that follows from it.
WITH posted AS (
    SELECT DISTINCT gift_dt FROM gift_details JOIN gift_sessions USING (session_no) WHERE av_post_dt IS NOT NULL
), latest AS (
    SELECT run::DATE AS as_of, (SELECT max(gift_dt) FROM posted WHERE gift_dt <= run::DATE) AS max_gift_dt
    FROM generate_series(DATE '2024-07-01', DATE '2025-11-15', INTERVAL 1 DAY) runs(run)
)
SELECT as_of, max_gift_dt,
       year(max_gift_dt + INTERVAL 6 MONTH)::INT AS anchor_fy,
       make_date(year(max_gift_dt) - if(strftime(max_gift_dt, '%m-%d') >= '07-20', 4, 5), 7, 1) AS window_start
FROM latest
