-- The hundred silver trips with the least (started_at, ride_id).
SELECT ride_id, started_at, ended_at, start_station_id, end_station_id, duration_sec, dt
FROM {clean_trips} AS t
ORDER BY started_at, ride_id
LIMIT 100
