-- Raw trip rows the cleaner drops, with the first failing rule.
WITH typed AS (
    SELECT ride_id, source_file, started_at, ended_at, start_station_id, end_station_id,
           TRY_CAST(regexp_extract(started_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') AS TIMESTAMP) AS s, TRY_CAST(regexp_extract(ended_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$') AS TIMESTAMP) AS e
    FROM trip_records
), reasons AS (
    SELECT ride_id, source_file, started_at, ended_at,
           CASE WHEN start_station_id IS NULL OR start_station_id = '' THEN 'missing_start_id'
                WHEN end_station_id IS NULL OR end_station_id = '' THEN 'missing_end_id'
                WHEN s IS NULL OR e IS NULL THEN 'missing_time'
                WHEN CAST(floor(epoch_us(e) / 1000000) AS BIGINT)
                     - CAST(floor(epoch_us(s) / 1000000) AS BIGINT) <= 0 THEN 'non_positive_duration'
           END AS reason
    FROM typed
)
SELECT * FROM reasons WHERE reason IS NOT NULL
