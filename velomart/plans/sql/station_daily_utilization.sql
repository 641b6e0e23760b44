-- Per station and day: snapshots, mean fill ratio, empty and full snapshots, bike range.
SELECT station_id, dt, count(*) AS snapshots,
       avg(CASE WHEN num_bikes_available + num_docks_available <> 0
                THEN num_bikes_available / (num_bikes_available + num_docks_available) END) AS mean_fill,
       count(*) FILTER (WHERE num_bikes_available = 0) AS empty_snapshots,
       count(*) FILTER (WHERE num_docks_available = 0) AS full_snapshots,
       min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes
FROM {clean_status} AS s
GROUP BY station_id, dt
