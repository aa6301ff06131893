-- One row per giving household with its type, category, level, flags, postal code and source.
WITH years AS (
    SELECT household_id,
           sum(designation_amt) FILTER (gift_dt >= DATE '1996-01-01' AND household_id IS NOT NULL) AS amount,
           bool_or(sa_id_type = 'P') AS person,
           bool_or(sa_id_type = 'O' AND designation_type = 'RU') AS underwriter
    FROM eligible_gift_lines
    GROUP BY household_id, fiscal_year
), givers AS (
    SELECT household_id,
           if(bool_or(person), 'Person', if(bool_or(underwriter), 'Radio Underwriter', 'Organization'))
               AS constituent_type,
           if(max(amount) >= 10000, 'Major', if(max(amount) >= 1000, 'Mid-level', 'General')) AS giving_level
    FROM years
    GROUP BY household_id
), organisations AS (
    SELECT ext_org_id AS household_id, left(min(postal), 5) AS postal FROM org_addresses GROUP BY ext_org_id
)
SELECT household_id, constituent_type, donor_category, giving_level,
       coalesce(monthly_partner, 'No') AS monthly_partner,
       coalesce(autogiver, 'No') AS autogiver,
       nullif(concat(a.postal, o.postal), '') AS postal,
       source_code
FROM givers
LEFT JOIN household_donor_category USING (household_id)
LEFT JOIN household_attributes a USING (household_id)
LEFT JOIN organisations o USING (household_id)
