-- Departures and arrivals per station and UTC hour, with the net change.
WITH ends AS (
    SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour, 1 AS dep, 0 AS arr
    FROM {clean_trips} AS a
    UNION ALL
    SELECT end_station_id, date_trunc('hour', ended_at), 0, 1 FROM {clean_trips} AS b
)
SELECT station_id, hour, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM ends GROUP BY station_id, hour
