-- Hourly availability windows over silver status, every late row counted.
SELECT station_id, date_trunc('hour', last_updated) AS window_start,
       date_trunc('hour', last_updated) + INTERVAL 1 HOUR AS window_end,
       count(*) AS reports, avg(num_bikes_available) AS mean_bikes, min(num_docks_available) AS min_docks
FROM {clean_status} AS s
GROUP BY 1, 2, 3
