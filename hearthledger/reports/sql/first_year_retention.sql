-- How many new households gave again the next year, by acquiring channel and by portfolio.
WITH acquired AS (
    SELECT g.fiscal_year AS cohort_fy, gift_source, staff_id, y1.amount AS first_amount, y2.amount AS second_amount
    FROM household_gifts g
    JOIN household_fiscal_totals y1 USING (household_id, fiscal_year)
    LEFT JOIN household_assignments USING (household_id)
    LEFT JOIN household_fiscal_totals y2 ON y2.household_id = g.household_id AND y2.fiscal_year = g.fiscal_year + 1
    WHERE gift_seq = 1 AND g.fiscal_year <= 2024
), dimensions AS (
    SELECT *, 'gift_source' AS dimension, gift_source AS dimension_value FROM acquired
    UNION ALL SELECT *, 'staff_id', staff_id FROM acquired
)
SELECT cohort_fy, dimension, dimension_value, count(*) AS households, count(second_amount) AS retained,
       count(second_amount) / count(*) AS retention_rate,
       sum(first_amount)::DECIMAL(28, 2) AS first_year_amount,
       coalesce(sum(second_amount), 0)::DECIMAL(28, 2) AS second_year_amount
FROM dimensions
GROUP BY ALL
