-- How much each year's revenue depends on its largest households.
WITH ranked AS (
    SELECT fiscal_year, amount AS given, row_number() OVER largest_first AS place,
           sum(amount) OVER largest_first AS so_far,
           count(*) OVER (PARTITION BY fiscal_year) AS n, sum(amount) OVER (PARTITION BY fiscal_year) AS revenue
    FROM household_fiscal_totals
    WHERE amount > 0
    WINDOW largest_first AS (PARTITION BY fiscal_year ORDER BY amount DESC, household_id)
)
SELECT fiscal_year, n AS households, revenue::DECIMAL(28, 2) AS amount,
       (sum(given) FILTER (place <= ceil(n / 100)))::DOUBLE / revenue AS top_1_percent_share,
       (sum(given) FILTER (place <= ceil(n / 10)))::DOUBLE / revenue AS top_10_percent_share,
       min(place) FILTER (so_far * 5 >= revenue * 4) AS households_for_80_percent,
       sum(given * (n + 1 - 2 * place))::DOUBLE / n / revenue AS gini
FROM ranked
GROUP BY fiscal_year, n, revenue
