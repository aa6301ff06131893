-- The nearest major household of every household, through active links of any kind.
WITH RECURSIVE links AS (
    SELECT a.household_id AS a, b.household_id AS b
    FROM crm_relationships r
    JOIN household_members a ON a.emplid = r.emplid
    JOIN household_members b ON b.emplid = r.emplid_related
    WHERE eff_status = 'A' AND a.household_id <> b.household_id
), neighbours AS MATERIALIZED (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), known AS (
    SELECT DISTINCT household_id FROM household_members WHERE household_id IS NOT NULL
), reached(household_id, hops, nearest_major) USING KEY (household_id) AS (
    SELECT household_id, 0, household_id
    FROM known
    JOIN household_info USING (household_id)
    WHERE giving_level = 'Major'
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_major)
    FROM reached
    JOIN neighbours ON a = household_id
    WHERE b NOT IN (SELECT household_id FROM recurring.reached)
    GROUP BY b
)
SELECT household_id, hops, nearest_major FROM known LEFT JOIN reached USING (household_id)
