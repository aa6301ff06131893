-- Revenue and giving households to date on every day, against the same day a year earlier.
WITH days AS (
    SELECT d::DATE AS report_dt, year(d + INTERVAL 6 MONTH) AS fiscal_year
    FROM generate_series(DATE '2020-07-01', DATE '2025-11-15', INTERVAL 1 DAY) calendar(d)
), to_date AS (
    SELECT report_dt,
           coalesce(sum(amount) FILTER (gift_dt = report_dt), 0)::DECIMAL(28, 2) AS day_amount,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS ytd_amount,
           count(DISTINCT household_id) AS ytd_households
    FROM days d
    LEFT JOIN household_gifts g ON g.fiscal_year = d.fiscal_year AND g.gift_dt <= d.report_dt
    GROUP BY report_dt
)
SELECT t.*, p.ytd_amount AS prior_ytd_amount, p.ytd_households AS prior_ytd_households
FROM to_date t
JOIN to_date p ON p.report_dt = t.report_dt - INTERVAL 1 YEAR
