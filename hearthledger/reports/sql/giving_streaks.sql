-- Each household's runs of consecutive giving years.
WITH numbered AS (
    SELECT household_id, fiscal_year,
           fiscal_year - row_number() OVER (PARTITION BY household_id ORDER BY fiscal_year) AS run
    FROM household_fiscal_totals
), runs AS (
    SELECT household_id, min(fiscal_year) AS first_fy, max(fiscal_year) AS last_fy, count(*)::INT AS length,
           min(fiscal_year) - lag(max(fiscal_year)) OVER (PARTITION BY household_id ORDER BY run) - 1 AS gap
    FROM numbered
    GROUP BY household_id, run
)
SELECT household_id, sum(length)::INT AS years_given, count(*)::INT AS streaks, max(length) AS longest_streak,
       last(first_fy ORDER BY length, first_fy) AS longest_start_fy,
       coalesce(max(length) FILTER (last_fy IN (2025, 2026)), 0) AS current_streak,
       coalesce(max(gap), 0) AS longest_gap
FROM runs
GROUP BY household_id
