-- Living households by territory and age, and how many of them give or have a representative.
WITH ages AS (
    SELECT household_id, max(age) // 10 * 10 AS age_decade
    FROM person_summary
    WHERE age >= 0 AND dt_of_death IS NULL
    GROUP BY household_id
)
SELECT territory, age_decade, count(*) AS households, count(t.amount) AS givers,
       coalesce(sum(t.amount), 0)::DECIMAL(28, 2) AS amount, count(purpose_cd) AS assigned,
       count(t.amount) / count(*) AS penetration
FROM household_attributes
LEFT JOIN ages USING (household_id)
LEFT JOIN household_assignments USING (household_id)
LEFT JOIN (SELECT * FROM household_fiscal_totals WHERE fiscal_year = 2025) t USING (household_id)
WHERE last_death_fy IS NULL
GROUP BY territory, age_decade
