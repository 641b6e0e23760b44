-- The six declared mart checks.
WITH dim AS (SELECT * FROM {dim_stations} AS d),
fs AS (SELECT * FROM {stg_status} AS f),
ft AS (SELECT * FROM {fct_trips_monthly} AS t),
v AS (
    SELECT 'dim_stations' AS table_name, 'station_id' AS column_name, 'unique' AS check_name,
           (SELECT count(*) FROM (SELECT station_id FROM dim WHERE station_id IS NOT NULL
                                  GROUP BY station_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'dim_stations', 'station_id', 'not_null', (SELECT count(*) FROM dim WHERE station_id IS NULL)
    UNION ALL SELECT 'fct_station_status', 'station_id', 'not_null', (SELECT count(*) FROM fs WHERE station_id IS NULL)
    UNION ALL SELECT 'fct_station_status', 'dt', 'not_null', (SELECT count(*) FROM fs WHERE dt IS NULL)
    UNION ALL SELECT 'fct_trips_monthly', 'start_station_name', 'not_null',
                     (SELECT count(*) FROM ft WHERE start_station_name IS NULL)
    UNION ALL SELECT 'fct_trips_monthly', 'total_trips', 'not_null', (SELECT count(*) FROM ft WHERE total_trips IS NULL)
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM v
