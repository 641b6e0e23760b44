-- Bikes available per station and UTC hour.
SELECT station_id, date_trunc('hour', last_updated) AS hour, count(*) AS snapshots,
       avg(num_bikes_available) AS mean_bikes, min(num_bikes_available) AS min_bikes,
       max(num_bikes_available) AS max_bikes, min(num_docks_available) AS min_docks
FROM {clean_status} AS s
GROUP BY 1, 2
