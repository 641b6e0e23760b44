-- Trips and mean duration per start id, end id and start month.
SELECT start_station_id, end_station_id, CAST(year(started_at) AS INTEGER) AS trip_year,
       CAST(month(started_at) AS INTEGER) AS trip_month, count(*) AS trips,
       avg(duration_sec) AS avg_duration_sec
FROM {clean_trips} AS t
GROUP BY 1, 2, 3, 4
