-- Every person with their spouse and household key.
WITH paired AS (
    SELECT p.emplid,
           (SELECT min(r.emplid_related)
            FROM crm_relationships r
            WHERE r.emplid = p.emplid AND r.eff_status = 'A' AND r.people_relation IN ('SP', 'WI', 'LP')
           ) AS spouse_emplid
    FROM crm_personal_data p
)
SELECT emplid,
       spouse_emplid,
       nullif(ltrim(array_to_string(list_sort([emplid, spouse_emplid]), '-'), ' -'), '') AS household_id
FROM paired
