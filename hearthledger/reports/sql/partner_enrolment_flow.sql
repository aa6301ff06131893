-- Households that are in, join and leave each recurring programme per month, and what they give.
WITH months AS (
    SELECT code, month_start::DATE AS month_start
    FROM unnest(['MPP', 'AGD']) codes(code),
         range(DATE '1995-12-01', DATE '2025-11-01', INTERVAL 1 MONTH) m(month_start)
), enrolled AS (
    SELECT DISTINCT code, month_start, household_id
    FROM crm_person_codes JOIN household_members USING (emplid) JOIN months USING (code)
    WHERE code_set = 'INVOLVEMENT' AND household_id IS NOT NULL
      AND coalesce(start_dt <= last_day(month_start), true) AND coalesce(last_day(month_start) <= end_dt, true)
), compared AS (
    SELECT * FROM (SELECT *, true AS is_in FROM enrolled)
    FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start), true AS was_in FROM enrolled)
    USING (code, month_start, household_id)
), given AS (
    SELECT household_id, date_trunc('month', gift_dt)::DATE AS month_start, true AS is_in, sum(amount) AS amount
    FROM household_gifts GROUP BY ALL
)
SELECT code, month_start, count(is_in) AS enrolled, count(is_in) FILTER (was_in IS NULL) AS joined,
       count(was_in) FILTER (is_in IS NULL) AS departed, count(amount) AS givers,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM months LEFT JOIN compared USING (code, month_start) LEFT JOIN given USING (household_id, month_start, is_in)
WHERE month_start >= DATE '1996-01-01'
GROUP BY ALL
