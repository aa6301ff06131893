-- Spouse links that fail to put two people into one household.
WITH links AS (
    SELECT emplid, emplid_related, count(*) AS link_rows
    FROM crm_relationships
    WHERE eff_status = 'A' AND people_relation IN ('SP', 'WI', 'LP')
    GROUP BY ALL
)
SELECT l.emplid, l.emplid_related,
       CASE WHEN a.emplid IS NULL THEN 'unknown_owner'
            WHEN coalesce(l.emplid_related, '') IN ('', ' ') THEN 'missing_spouse'
            WHEN l.emplid = l.emplid_related THEN 'self_link'
            WHEN b.emplid IS NULL THEN 'unknown_spouse'
            WHEN back.emplid IS NULL THEN 'one_sided'
            WHEN a.household_id IS DISTINCT FROM b.household_id THEN 'split_household'
       END AS problem,
       l.link_rows, a.household_id
FROM links l
LEFT JOIN household_members a ON a.emplid = l.emplid
LEFT JOIN household_members b ON b.emplid = l.emplid_related
LEFT JOIN links back ON back.emplid = l.emplid_related AND back.emplid_related = l.emplid
WHERE problem IS NOT NULL
