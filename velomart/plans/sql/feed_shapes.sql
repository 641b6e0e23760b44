-- Row and column counts of each raw feed.
SELECT 'status_polls' AS table_name, count(*) AS rows, 5 AS columns FROM status_polls
UNION ALL SELECT 'station_feed', count(*), 5 FROM station_feed
UNION ALL SELECT 'station_changes', count(*), 7 FROM station_changes
UNION ALL SELECT 'weather_current', count(*), 4 FROM weather_current
UNION ALL SELECT 'weather_hourly', count(*), 4 FROM weather_hourly
UNION ALL SELECT 'trip_records', count(*), 14 FROM trip_records
