-- Rows loaded into each staging table: the silver row counts.
SELECT 'stg_stations_raw' AS table_name, (SELECT count(*) FROM {clean_stations} AS a) AS rows_loaded,
       false AS partitioned
UNION ALL SELECT 'stg_status_raw', (SELECT count(*) FROM {clean_status} AS b), true
UNION ALL SELECT 'stg_weather_raw', (SELECT count(*) FROM {clean_weather} AS c), true
UNION ALL SELECT 'stg_trips_raw', (SELECT count(*) FROM {clean_trips} AS d), true
