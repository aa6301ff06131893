-- One addressee per household that gave in the last two years but not yet in this one.
WITH latest AS (
    SELECT DISTINCT ON (household_id) * FROM household_gifts ORDER BY household_id, gift_seq DESC
), addressees AS (
    SELECT DISTINCT ON (household_id) household_id, emplid, postal
    FROM person_summary
    WHERE dt_of_death IS NULL AND regexp_full_match(postal, '[0-9]{5}')
    ORDER BY household_id, emplid
), objectors AS (
    SELECT household_id
    FROM crm_person_codes
    JOIN household_members USING (emplid)
    WHERE code_set = 'SERVICE' AND regexp_full_match(code, ' *[Dd][Nn][MmSs] *')
      AND (end_dt IS NULL OR end_dt < start_dt OR end_dt >= DATE '2025-11-15')
)
SELECT household_id, emplid, postal, if(fiscal_year = 2025, 'last_year', 'year_before') AS segment,
       gift_dt AS last_gift_dt, amount AS last_amount
FROM latest
JOIN addressees USING (household_id)
ANTI JOIN objectors USING (household_id)
WHERE fiscal_year IN (2024, 2025)
