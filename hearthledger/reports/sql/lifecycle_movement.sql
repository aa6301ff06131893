-- Households moving between lifecycle buckets from one year to the next.
WITH moves AS (
    SELECT b.fiscal_year AS to_fiscal_year, a.lifecycle_status AS from_status, b.lifecycle_status AS to_status,
           count(*) AS households,
           count(*) FILTER (a.household_deceased = 'No' AND b.household_deceased = 'Yes') AS newly_deceased
    FROM lifecycle_status a
    JOIN lifecycle_status b
      ON a.household_id = b.household_id AND left(a.fiscal_year, 4)::INT + 1 = left(b.fiscal_year, 4)::INT
    WHERE a.household_id <> ' '
    GROUP BY ALL
)
SELECT *, households / sum(households) OVER (PARTITION BY to_fiscal_year, from_status) AS share FROM moves
