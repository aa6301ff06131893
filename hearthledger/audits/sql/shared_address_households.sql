-- Separate households that live at one address.
WITH spelled AS (
    SELECT s.postal, household_id,
           string_split(trim(regexp_replace(
               translate(address1, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
               '[ \t\r\n,.]+', ' ', 'g'), ' '), ' ') AS words
    FROM person_summary s
    JOIN crm_personal_data USING (emplid)
    WHERE s.dt_of_death IS NULL AND regexp_full_match(s.postal, '[0-9]{5}') AND household_id IS NOT NULL
), residents AS (
    SELECT postal, household_id,
           array_to_string(list_append(array_pop_back(words),
               CASE words[-1] WHEN 'AVENUE' THEN 'AVE' WHEN 'COURT' THEN 'CT' WHEN 'DRIVE' THEN 'DR'
                              WHEN 'LANE' THEN 'LN' WHEN 'ROAD' THEN 'RD' WHEN 'STREET' THEN 'ST'
                              ELSE words[-1] END), ' ') AS street
    FROM spelled
    WHERE words[-1] <> ''
)
SELECT postal, street, household_id, count(*) AS people,
       count(*) OVER (PARTITION BY postal, street) AS households_at_address
FROM residents
GROUP BY postal, street, household_id
QUALIFY households_at_address > 1
