-- Each yearly cohort over its life.
WITH lives AS (
    SELECT household_id, min(fiscal_year) AS cohort_fy, unnest(range(min(fiscal_year), 2027))::INT AS life_year
    FROM household_gifts
    GROUP BY household_id
), years AS (
    SELECT cohort_fy, life_year - cohort_fy AS years_since, amount,
           bool_and(amount IS NOT NULL) OVER (PARTITION BY l.household_id ORDER BY life_year) AS unbroken
    FROM lives l
    LEFT JOIN household_fiscal_totals t ON t.household_id = l.household_id AND t.fiscal_year = l.life_year
), curve AS (
    SELECT cohort_fy, years_since, count(*) AS cohort_households, count(amount) AS active_households,
           count(*) FILTER (unbroken) AS unbroken_households, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM years
    GROUP BY cohort_fy, years_since
)
SELECT *, (sum(amount) OVER (PARTITION BY cohort_fy ORDER BY years_since))::DOUBLE / cohort_households
              AS value_per_household
FROM curve
