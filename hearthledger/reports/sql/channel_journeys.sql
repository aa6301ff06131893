-- Moves between giving channels from one gift of a household to the next.
WITH moves AS (
    SELECT p.gift_source AS from_source, g.gift_source AS to_source, count(*) AS moves,
           count(DISTINCT g.household_id) AS households, sum(g.amount)::DECIMAL(28, 2) AS amount,
           median(g.days_since_previous::DOUBLE) AS median_days
    FROM household_gifts g
    LEFT JOIN household_gifts p ON p.household_id = g.household_id AND p.gift_seq = g.gift_seq - 1
    GROUP BY p.gift_source, g.gift_source
)
SELECT *, m.moves / sum(m.moves) OVER (PARTITION BY from_source) AS share FROM moves m
