-- Groups of people tied by chains of spouse links.
WITH RECURSIVE links AS (
    SELECT emplid AS a, emplid_related AS b
    FROM crm_relationships
    WHERE eff_status = 'A' AND people_relation IN ('SP', 'WI', 'LP')
      AND emplid IN (SELECT emplid FROM crm_personal_data) AND emplid_related IN (SELECT emplid FROM crm_personal_data)
), ties AS MATERIALIZED (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached AS (
    SELECT emplid, emplid AS other FROM crm_personal_data
    UNION
    SELECT emplid, b FROM reached JOIN ties ON a = other
)
SELECT r.emplid, min(other) AS group_id, count(*) AS group_size, count(DISTINCT household_id) AS household_keys
FROM reached r
JOIN household_members m ON m.emplid = r.other
GROUP BY r.emplid
