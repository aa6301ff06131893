-- Household keys of 2024-06-30 against the present ones.
WITH old_spouses AS (
    SELECT emplid, min(emplid_related) AS spouse
    FROM crm_relationships
    WHERE eff_status = if(status_dt > DATE '2024-06-30', 'I', 'A') AND people_relation IN ('SP', 'WI', 'LP')
    GROUP BY emplid
), keys AS (
    SELECT nullif(ltrim(array_to_string(list_sort([emplid, spouse]), '-'), ' -'), '') AS old_household_id,
           household_id AS new_household_id
    FROM household_members
    LEFT JOIN old_spouses USING (emplid)
), marked AS (
    SELECT *,
           count(DISTINCT new_household_id) OVER (PARTITION BY old_household_id) > 1 AS split,
           count(DISTINCT old_household_id) OVER (PARTITION BY new_household_id) > 1 AS merged
    FROM keys
)
SELECT old_household_id, new_household_id, count(*) AS people,
       CASE WHEN split AND merged THEN 'regrouped' WHEN split THEN 'split' WHEN merged THEN 'merged' ELSE 'renamed' END
           AS change_kind
FROM marked
WHERE old_household_id <> new_household_id
GROUP BY ALL
