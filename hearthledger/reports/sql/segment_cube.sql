-- Households and last year's revenue for every combination of four attributes.
WITH described AS (
    SELECT household_id, constituent_type AS kind, donor_category AS category, giving_level AS level,
           coalesce(l.lifecycle_status, 'Unclassified') AS status, monthly_partner, t.amount AS given
    FROM household_info
    LEFT JOIN (SELECT * FROM lifecycle_years WHERE target_fy = anchor_fy) l USING (household_id)
    LEFT JOIN (SELECT * FROM household_fiscal_totals WHERE fiscal_year = 2025) t USING (household_id)
    WHERE household_id <> ' '
)
SELECT coalesce(kind, 'All') AS constituent_type, coalesce(category, 'All') AS donor_category,
       coalesce(level, 'All') AS giving_level, coalesce(status, 'All') AS lifecycle_status,
       count(*) AS households, count(*) FILTER (monthly_partner = 'Yes') AS monthly_partners, count(given) AS givers,
       coalesce(sum(given), 0)::DECIMAL(28, 2) AS amount, median(given::DOUBLE) AS median_amount
FROM described
GROUP BY CUBE (kind, category, level, status)
HAVING count(*) > 0
