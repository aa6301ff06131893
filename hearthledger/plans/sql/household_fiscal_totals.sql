-- Each household's giving per fiscal year, with that year's level and the year before's.
WITH years AS (
    SELECT household_id, fiscal_year, count(*) AS gifts, sum(amount)::DECIMAL(28, 2) AS amount,
           max(amount) AS largest_gift,
           if(sum(amount) >= 10000, 'Major', if(sum(amount) >= 1000, 'Mid-level', 'General')) AS year_level
    FROM household_gifts
    GROUP BY household_id, fiscal_year
)
SELECT y.*, earlier.year_level AS previous_level
FROM years y
LEFT JOIN years earlier ON earlier.household_id = y.household_id AND earlier.fiscal_year = y.fiscal_year - 1
