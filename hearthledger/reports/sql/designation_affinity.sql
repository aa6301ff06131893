-- Pairs of funds that the same households support.
WITH support AS (
    SELECT DISTINCT household_id, designation FROM eligible_gift_lines WHERE household_id <> ' ' AND designation <> ' '
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY designation) AS supporters FROM support
)
SELECT a.designation AS designation_a, b.designation AS designation_b,
       a.supporters AS households_a, b.supporters AS households_b, count(*) AS households_both,
       count(*) * (SELECT count(DISTINCT household_id) FROM support) / (a.supporters * b.supporters) AS lift
FROM sized a
JOIN sized b ON a.household_id = b.household_id AND a.designation < b.designation
GROUP BY a.designation, b.designation, a.supporters, b.supporters
