-- Departures, arrivals, net and running net per station and day.
WITH ends AS (
    SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS day, 1 AS dep, 0 AS arr
    FROM {clean_trips} AS a
    UNION ALL
    SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM {clean_trips} AS b
), daily AS (
    SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
    FROM ends GROUP BY 1, 2
)
SELECT station_id, day, departures, arrivals, arrivals - departures AS net,
       CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_net
FROM daily
