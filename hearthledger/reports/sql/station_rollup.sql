-- Giving per radio station, station group and in total.
WITH lines AS (
    SELECT g.*, year(gift_dt + INTERVAL 6 MONTH)::INT AS fiscal_year, constituent_type
    FROM gift_household_lifecycle g
    LEFT JOIN household_info USING (household_id)
    WHERE station_group <> ' '
)
SELECT fiscal_year,
       CASE grouping(station_group, primary_station) WHEN 0 THEN 'station' WHEN 1 THEN 'group' ELSE 'all' END AS grain,
       station_group, primary_station, count(DISTINCT gift_id) AS gifts, count(DISTINCT household_id) AS households,
       coalesce(sum(designation_amt), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(designation_amt) FILTER (constituent_type = 'Radio Underwriter'), 0)::DECIMAL(28, 2)
           AS underwriter_amount
FROM lines
GROUP BY fiscal_year, ROLLUP (station_group, primary_station)
