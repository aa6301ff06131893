-- All portfolio assignments, ended or not, with their household.
SELECT coalesce(household_id, nullif(ext_org_id, '')) AS household_id, staff_id, purpose_cd, start_dt, end_dt
FROM crm_staff_assignments
LEFT JOIN household_members USING (emplid)
WHERE purpose_cd IN ('GEN', 'MAJ', 'MGP', 'MID', 'PG')
