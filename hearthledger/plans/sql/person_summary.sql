-- One row per person with household key, usable address, territory, age and code lists.
WITH addressed AS (
    SELECT * REPLACE (
        if(address1 = ' ' AND state = ' ', state_other, state) AS state,
        left(if(address1 = ' ' AND postal = ' ', postal_other, postal), 5) AS postal,
        if(address1 = ' ' AND country = ' ', country_other, country) AS country)
    FROM crm_personal_data
)
SELECT emplid, household_id, state, postal, country,
       if(regexp_full_match(territory_code, '[0-9]{1,9}'), try_cast(territory_code AS INT), NULL) AS territory,
       birthdate,
       round(((2025 - year(birthdate)) * 12 + 11 - month(birthdate) + (15 - day(birthdate)) / 31) / 12)::INT AS age,
       sex AS gender, mar_status AS marital_status, spouse_emplid, dt_of_death,
       constituent_types, service_indicators, involvement_codes, source_code
FROM addressed
JOIN household_members USING (emplid)
JOIN person_code_lists USING (emplid)
LEFT JOIN zip_territories ON zip = postal
