-- One row per gift of the channel feed, once all deliveries have arrived.
WITH delivered AS (
    SELECT session_no, gift_no, nullif(nullif(gift_source, ' '), '') AS gift_source,
           nullif(nullif(station_group, ' '), '') AS station_group,
           nullif(nullif(primary_station, ' '), '') AS primary_station
    FROM tx_data
), counted AS (
    SELECT session_no, gift_no, count(*) AS deliveries,
           count(DISTINCT [gift_source, station_group, primary_station]) AS versions
    FROM delivered
    GROUP BY ALL
)
SELECT DISTINCT ON (session_no, gift_no) *
FROM delivered
JOIN counted USING (session_no, gift_no)
ORDER BY session_no, gift_no, gift_source NULLS LAST, station_group NULLS LAST, primary_station NULLS LAST
