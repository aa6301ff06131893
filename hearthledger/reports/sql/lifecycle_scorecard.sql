-- Size, growth, participation and revenue of each lifecycle bucket per year.
WITH buckets AS (
    SELECT fiscal_year, s.lifecycle_status,
           count(DISTINCT lifecycle_id) AS households,
           count(DISTINCT lifecycle_id) FILTER (household_deceased = 'Yes') AS deceased,
           count(DISTINCT lifecycle_id) FILTER (gift_id IS NOT NULL) AS giving_households,
           count(DISTINCT gift_id) AS gifts,
           coalesce(sum(designation_amt), 0)::DECIMAL(28, 2) AS amount
    FROM lifecycle_status s
    LEFT JOIN gift_household_lifecycle USING (lifecycle_id)
    GROUP BY ALL
)
SELECT b.*, b.giving_households / b.households AS participation,
       if(b.fiscal_year = (SELECT min(fiscal_year) FROM buckets), NULL, b.households - coalesce(earlier.households, 0))
           AS household_growth
FROM buckets b
LEFT JOIN buckets earlier
       ON earlier.lifecycle_status = b.lifecycle_status
      AND left(earlier.fiscal_year, 4)::INT = left(b.fiscal_year, 4)::INT - 1
