-- Raw trips typed: instants, doubles, whole-second duration, start day; source file kept.
WITH typed AS (
    SELECT ride_id, rideable_type,
           TRY_CAST(regexp_extract(started_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') AS TIMESTAMP) AS started_at,
           TRY_CAST(regexp_extract(ended_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') AS TIMESTAMP) AS ended_at,
           start_station_name, start_station_id, end_station_name, end_station_id,
           TRY_CAST(start_lat AS DOUBLE) AS start_lat, TRY_CAST(start_lng AS DOUBLE) AS start_lng,
           TRY_CAST(end_lat AS DOUBLE) AS end_lat, TRY_CAST(end_lng AS DOUBLE) AS end_lng,
           member_casual, source_file
    FROM trip_records
)
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
       CAST(floor(epoch_us(ended_at) / 1000000) AS BIGINT)
         - CAST(floor(epoch_us(started_at) / 1000000) AS BIGINT) AS duration_sec,
       CAST(started_at AS DATE) AS dt, source_file
FROM typed
