-- What each household inherits from its members.
WITH involved AS (
    SELECT emplid, code FROM crm_person_codes WHERE code_set = 'INVOLVEMENT' AND end_dt IS NULL
)
SELECT household_id,
       count(*) AS members,
       if(bool_or(emplid IN (SELECT emplid FROM involved WHERE code = 'MPP')), 'Yes', 'No') AS monthly_partner,
       if(bool_or(emplid IN (SELECT emplid FROM involved WHERE code = 'AGD')), 'Yes', 'No') AS autogiver,
       first(postal ORDER BY emplid) FILTER (postal IS NOT NULL) AS postal,
       first(source_code ORDER BY emplid) FILTER (source_code IS NOT NULL) AS source_code,
       first(territory ORDER BY emplid) FILTER (territory IS NOT NULL) AS territory,
       if(bool_and(dt_of_death IS NOT NULL), year(max(dt_of_death) + INTERVAL 6 MONTH), NULL)::INT AS last_death_fy
FROM person_summary
WHERE household_id IS NOT NULL
GROUP BY household_id
